"""Alignment of two tokenizers' tokens through sparse incidence matrices over a text's bytes.

Row i of a tokenizer's matrix marks the bytes that its token i covers. The
product of one matrix with the other's transpose holds, for every pair of
tokens that overlap, how many bytes they share. Bytes at which tokens of both
end cut the text into groups; a second pair of matrices marks each token's
group, and their product links all tokens that share one.
"""

from __future__ import annotations

import functools
import itertools
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamworks.llm import byte_tokens
from streamworks.llm.batches import byte_slices, release_memory

LINK = pa.struct([("a", pa.int32()), ("b", pa.int32())])
_SEPARATORS = ",|;"
_JOINTS = re.compile(r"(?<=\S) (?=\S)")
#: Characters of the parts whose ids a worker remembers; a full memory is emptied.
_REMEMBERED = 800_000
#: Bytes of text aligned at once; their matrices take some hundred times as much.
_ALIGNED = 1 << 18


class Csr(NamedTuple):
    """A sparse matrix of counts: row i holds ``columns[starts[i]:starts[i + 1]]``, with their ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def transposed(self) -> "Csr":
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        rows, values = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), self.values
        if (self.columns[1:] < self.columns[:-1]).any():
            order = np.argsort(self.columns, kind="stable")
            rows, values = rows[order], values[order]
        return Csr(starts, rows, values, len(self.starts) - 1)


def multiply(left: Csr, right: Csr) -> Csr:
    """The product, row by row: each entry (i, k) of ``left`` adds its multiple of row k of ``right`` to row i."""
    opens = right.starts[left.columns]
    sizes = right.starts[left.columns + 1] - opens
    ends = np.cumsum(sizes)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(opens - ends + sizes, sizes)
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    columns, values = right.columns[taken], np.repeat(left.values, sizes) * right.values[taken]
    cells = rows * right.width + columns
    if (cells[1:] < cells[:-1]).any():
        order = np.argsort(cells, kind="stable")
        cells, rows, columns, values = cells[order], rows[order], columns[order], values[order]
    first = np.flatnonzero(np.diff(cells, prepend=-1))  # entries of one cell are neighbours now
    if len(first):
        values = np.add.reduceat(values, first)
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows[first], minlength=len(left.starts) - 1))])
    return Csr(starts, columns[first], values, right.width)


def byte_incidence(sizes: np.ndarray) -> Csr:
    """Tokens laid end to end by bytes: token i covers the ``sizes[i]`` bytes that follow those of token i - 1."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Csr(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int32), int(starts[-1]))


class Alignment(NamedTuple):
    """Overlap links ``(a, b, shared)`` of token places, which of them end together, and each token's group."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray
    together: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray

    def group_links(self) -> Csr:
        """Row i marks the B tokens that share the group of A token i."""
        count = int(self.a_group[-1]) + 1 if len(self.a_group) else 0
        return multiply(_membership(self.a_group, count), _membership(self.b_group, count).transposed())


def _membership(groups: np.ndarray, count: int) -> Csr:
    return Csr(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int32), count)


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align two cuts of the same bytes, given by their tokens' sizes in bytes, none of them 0."""
    left, right = byte_incidence(a_sizes), byte_incidence(b_sizes)
    overlaps = multiply(left, right.transposed())
    a, b = np.repeat(np.arange(len(a_sizes)), np.diff(overlaps.starts)), overlaps.columns
    a_ends, b_ends = left.starts[1:], right.starts[1:]
    together = a_ends[a] == b_ends[b]
    return Alignment(a, b, overlaps.values, together, _closed_before(a[together], len(a_sizes)),
                     _closed_before(b[together], len(b_sizes)))


def _closed_before(last: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` tokens the number of groups whose last token, one of ``last``, is before it."""
    closed = np.zeros(count + 1, np.int64)
    closed[last + 1] = 1
    return np.cumsum(closed)[:-1]


class PieceTokenizer:
    """A sentence-piece file, which puts the space before a text itself.

    No piece may hold a space behind another character, so a text splits before
    each single space between visible characters. The parts are encoded once
    and remembered.
    """

    def __init__(self, path: str):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._pieces = [bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        if any(b" " in piece.lstrip(b" ") for piece in self._pieces):
            raise ValueError(f"{path} has pieces that reach over a space")
        self.lengths = np.array([*map(len, self._pieces)], np.int64)
        self._known: dict[str, bytes] = {}
        self._altered: set[str] = set()
        self._held = 0

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text; none for an empty one and where the pieces' bytes are not those of the text."""
        known, altered, piece = self._known, self._altered, self._pieces.__getitem__
        if self._held > _REMEMBERED:
            self.forget()
        split = [_JOINTS.split(t) for t in texts]
        new = list(set().union(*split).difference(known))
        self._held += sum(map(len, new))
        for part, ids in zip(new, self._model.encode(new, num_threads=1)):
            known[part] = array("i", ids).tobytes()
            if b"".join(map(piece, ids)) != f" {part}".encode():
                altered.add(part)
        return [b"".join(map(known.__getitem__, s)) if t and altered.isdisjoint(s) else b""
                for t, s in zip(texts, split)]

    def forget(self) -> None:
        """Free the remembered parts."""
        self._known.clear()
        self._altered.clear()
        self._held = 0


@functools.cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a file, read once per process."""
    return PieceTokenizer(path)


def _behind_a_space(model: byte_tokens.ByteTokenizer, texts: list[str]) -> list[bytes]:
    """Packed ids of each text with a space before it; none for an empty one."""
    return [model.encode_plain(f" {t}") if t else b"" for t in texts]


def _decimals(size: int) -> list[str]:
    """Every id with each separator behind it."""
    return [f"{i}{s}" for i in range(size) for s in _SEPARATORS]


def aligned_documents(docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentence-piece model (B) in every whole text.

    Returns ``(row, id, n_a, n_b, n_groups, links, groups)``, one row per input
    row, numbered by ``row``: ``links`` are the id pairs of overlapping tokens
    that end together, ``groups`` lists each group's ids like
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a tokenizer
    alters, have no tokens, no links and empty ``groups``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_model, b_model = byte_tokens.load(a_path), piece_tokenizer(b_path)
        decimals = _decimals(max(len(a_model.lengths), len(b_model.lengths)))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in byte_slices(batch, "text", _ALIGNED):
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield _aligned_batch(part.column("id"), row, texts, a_model, b_model, decimals)
                row += len(texts)
        b_model.forget()
        release_memory()

    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return named.mapInArrow(run, f"row long, id {named.schema['id'].dataType.simpleString()}, n_a long, n_b long, "
                                 "n_groups long, links array<struct<a int, b int>>, groups string")


def _aligned_batch(ids: pa.Array, row: int, texts: list[str], a_model: byte_tokens.ByteTokenizer,
                   b_model: PieceTokenizer, decimals: list[str]) -> pa.RecordBatch:
    """All texts of a batch aligned as one, since both tokenizers end a token at the end of each text."""
    both = [(a, b) if a and b else (b"", b"") for a, b in zip(_behind_a_space(a_model, texts), b_model.encode_all(texts))]
    a, b = (np.frombuffer(b"".join(t[side] for t in both), np.int32).astype(np.int64) for side in (0, 1))
    sizes = np.array([(len(x) // 4, len(y) // 4) for x, y in both], np.int64).reshape(-1, 2).T
    found = align(a_model.lengths[a], b_model.lengths[b])
    linked_a, linked_b = found.a[found.together], found.b[found.together]
    a_bounds, b_bounds = (np.concatenate([[0], np.cumsum(s)]) for s in sizes)
    link_bounds = np.searchsorted(linked_a, a_bounds).astype(np.int32)
    links = pa.StructArray.from_arrays([pa.array(a[linked_a], pa.int32()), pa.array(b[linked_b], pa.int32())],
                                       fields=list(LINK))
    # In a listing, A's tokens of a group come first, then B's; the last of each side closes it.
    a_opens, b_opens = (np.concatenate([[0], last + 1]) for last in (linked_a, linked_b))
    listing = np.empty(len(a) + len(b), np.int64)
    listing[np.arange(len(a)) + b_opens[found.a_group]] = a * len(_SEPARATORS)
    listing[np.arange(len(b)) + a_opens[found.b_group + 1]] = b * len(_SEPARATORS)
    listing[a_opens[1:] + b_opens[:-1] - 1] += 1
    listing[a_opens[1:] + b_opens[1:] - 1] += 2
    bounds, name = (a_bounds + b_bounds).tolist(), decimals.__getitem__
    listed = ["".join(map(name, listing[i:j].tolist()))[:-1] for i, j in itertools.pairwise(bounds)]
    count = len(texts)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(row, row + count)), ids, pa.array(sizes[0]), pa.array(sizes[1]),
         pa.array(np.diff(link_bounds).astype(np.int64)), pa.ListArray.from_arrays(pa.array(link_bounds), links),
         pa.array(listed, pa.string())],
        ["row", "id", "n_a", "n_b", "n_groups", "links", "groups"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each id pair, over all documents: ``(a, b, count, best)``.

    ``best`` marks the pairs with the highest count of their B id, ties
    included. Of two linked tokens one ends in the other, so there are no more
    pairs than the two vocabularies have bytes, whatever the size of the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(
        F.count("*").alias("count"))
    best = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("best", F.col("count") == best)


def rated_documents(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose pair is its B id's best, and ``count_sum`` over its links."""
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    rated = links.join(F.broadcast(counts), ["a", "b"]).groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return aligned.join(rated, "row", "left").withColumns(
        {name: F.coalesce(name, F.lit(0).cast("long")) for name in ("n_best", "count_sum")})
