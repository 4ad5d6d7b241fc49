"""Removal of passages that repeat across or within documents, by recompression.

Recompression shortens a text in rounds: symbols are put on a left or a right
side by their hash, and each left symbol followed by a right one becomes one
symbol, named by the hash of both. A round looks at direct neighbours only, so
equal passages get equal symbols except near their ends. The symbols left
after a few rounds start at places that two equal passages are bound to share;
the words around such a place name it. Places whose name occurs again reveal
repeated passages, and only windows around those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamworks.llm.scratch import Scratch

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_ids(text: bytes | None) -> np.ndarray:
    """A 64-bit id of each word, where words are runs of anything but ASCII white space."""
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(_BASES[0])
    return values ^ (values >> np.uint64(29))


def symbol_starts(ids: np.ndarray, rounds: int) -> np.ndarray:
    """Places at which the symbols start that are left after ``rounds`` rounds of naming pairs.

    Equal neighbours lie on one side and never pair, so each word of a run
    keeps its place.
    """
    symbols, starts = _mixed(ids), np.arange(len(ids))
    for _ in range(rounds):
        right = (symbols >> np.uint64(63)).astype(bool)
        pairs = ~right[:-1] & right[1:]
        named = symbols.copy()
        named[:-1][pairs] = symbols[:-1][pairs] * np.uint64(3) + symbols[1:][pairs]
        kept = np.concatenate([[True], ~pairs])[:len(ids)]
        symbols, starts = _mixed(named[kept]), starts[kept]
    return starts


def window_names(ids: np.ndarray, size: int, base: int = _BASES[0]) -> np.ndarray:
    """A hash of each ``size`` consecutive words, from every start."""
    count = max(0, len(ids) - size + 1)
    names = np.zeros(count, np.uint64)
    for i in range(size):
        names = names * np.uint64(base) + ids[i:i + count]
    return _mixed(names)


def _shared_place(size: int) -> tuple[int, int, int]:
    """Rounds for windows of ``size`` words, and how many words before and from a symbol's start name it.

    After r rounds a symbol spans 2**r words at most, and equal windows agree
    on every start that lies 2**r - 1 words or more from either end. So with
    ``before`` words ahead of it and ``behind`` from it on, at least one agreed
    start fits into any window together with the words that name it.
    """
    rounds = max(0, size.bit_length() - 2)
    span = 2 ** rounds
    before = min(span - 1, size - 2 * span + 2)
    return rounds, before, size - max(span - 1, before - 1 + span)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """Smaller batches, which bound the memory that their windows take."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _first_of_each(keys: list[np.ndarray]) -> np.ndarray:
    """Marks the first row of each key in row order."""
    order = np.lexsort([np.arange(len(keys[0])), *keys])
    same = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    first = np.ones(len(order), bool)
    first[order[1:][same]] = False
    return first


def repeated_windows(docs: DataFrame, scratch: Scratch, size: int = 20) -> DataFrame:
    """Windows of ``size`` words that also start earlier: ``(id, starts array<int>)``.

    ``docs`` has ``(id, text)``. Earlier means a smaller id, or an earlier
    start in the same document. Within each batch only the first of equal rows
    is sent to be compared under its own name; the others are settled on the
    spot and spread over all tasks, so a passage that a third of the documents
    share reaches its task once per batch.
    """
    rounds, before, behind = _shared_place(size)
    around = before + behind

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            names, rows, starts = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                ids = word_ids(text.as_py())
                if len(ids) < size:
                    continue
                found = symbol_starts(ids, rounds) - before
                found = found[(found >= 0) & (found <= len(ids) - around)]
                names.append(window_names(ids, around)[found])
                rows.append(np.full(len(found), row))
                starts.append(found)
            yield from _emitted(batch, [names], rows, starts)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            names, more, rows, starts = [], [], [], []
            for row, (text, found) in enumerate(zip(batch.column("text").cast(pa.binary()), batch.column("starts"))):
                ids = word_ids(text.as_py())
                # A window can repeat only if it holds a revealed place with all the words that name it.
                edges = np.zeros(len(ids) + 2, np.int64)
                at = np.array(found.as_py(), np.int64)
                np.add.at(edges, np.maximum(at - (size - around), 0), 1)
                np.add.at(edges, at + 1, -1)
                chosen = np.flatnonzero(np.cumsum(edges)[:len(ids) - size + 1] > 0)
                names.append(window_names(ids, size)[chosen])
                more.append(window_names(ids, size, _BASES[1])[chosen])
                rows.append(np.full(len(chosen), row))
                starts.append(chosen)
            yield from _emitted(batch, [names, more], rows, starts)

    def _emitted(batch, names, rows, starts) -> Iterator[pa.RecordBatch]:
        if not rows:
            return
        row, start = np.concatenate(rows), np.concatenate(starts)
        keys = [np.concatenate(n) for n in names]
        ids = batch.column("id").to_numpy(zero_copy_only=False)[row]
        order = np.lexsort([start, ids])
        row, start, ids, keys = row[order], start[order], ids[order], [k[order] for k in keys]
        first = _first_of_each(keys)
        twice = np.isin(keys[0], keys[0][~first])
        spread = _mixed(ids.astype(np.uint64) * np.uint64(_BASES[1]) + start.astype(np.uint64))
        keys[0] = np.where(first, keys[0], spread)
        yield pa.RecordBatch.from_arrays(
            [pa.array(k.view(np.int64)) for k in [keys[0], keys[-1]]]
            + [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(~first), pa.array(twice)],
            ["name", "more", "id", "start", "later", "twice"])

    columns = f"name long, more long, id {docs.schema['id'].dataType.simpleString()}, start int, later boolean, twice boolean"
    equal = Window.partitionBy("name", "more")
    revealed = scratch.save(
        docs.mapInArrow(places, columns).withColumn("count", F.count("*").over(equal))
        .where("twice OR count > 1").groupBy("id").agg(F.collect_list("start").alias("starts")))
    return scratch.save(
        docs.join(revealed, "id").mapInArrow(windows, columns)
        .withColumn("first", F.min(F.struct("id", "start")).over(equal))
        .where("later OR first < struct(id, start)").groupBy("id").agg(F.collect_list("start").alias("starts")))


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts earlier.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words that stay,
    joined by one space) to each row of ``docs``; existing columns of these
    names are replaced. Windows are judged on the input. Ids are unique
    integers. Null and empty texts have no words, texts shorter than a window
    stay whole. Of exact copies only the one with the smallest id takes part in
    the comparison; the others repeat it in full.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    added = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*added)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.sha2(F.col(text_column), 256).alias("digest"))
    originals = texts.groupBy("digest").agg(F.min("id").alias("id"))
    copies = scratch.save(texts.select("id", "digest").join(originals.withColumnRenamed("id", "original"), "digest")
                          .where("id != original").select("id"))
    starts = repeated_windows(texts.select("id", "text").join(copies, "id", "left_anti"), scratch, size)
    marks = starts.withColumn("copy", F.lit(False)).union(
        copies.select("id", F.array().cast("array<int>"), F.lit(True)))

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, starts: pa.Array, copied: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, found, copy in zip(texts.cast(pa.binary()), starts, copied):
            words = (text.as_py() or b"").split()
            gone = np.full(len(words), bool(copy.as_py()) and len(words) >= size)
            if found.is_valid and len(found):
                edges = np.zeros(len(words) + 1, np.int64)
                at = np.array(found.as_py(), np.int64)
                edges[at] += 1
                edges[at + size] -= 1
                gone |= np.cumsum(edges)[:-1] > 0
            totals.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]))
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            added)

    joined = docs.join(marks.withColumnRenamed("id", id_column), id_column, "left")
    result = joined.withColumn("cut", cut(text_column, "starts", "copy"))
    return result.select(*docs.columns, *[F.col(f"cut.{c}").alias(c) for c in added])
