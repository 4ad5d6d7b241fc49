"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

The leaves of the tree hold the merge rank of each pair of neighbours in a
word; its root is the leftmost pair of lowest rank. A merge changes three
leaves at most, each in logarithmic time, until the root holds no pair. Short
words, which are most of a text, have their trees side by side in one array
and merge together, one root each at a time.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split into words before merging: contractions, letters,
#: numbers and other signs with an optional leading space, and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and chunks of text whose ids a worker remembers; a full memory is emptied.
_REMEMBERED = 500_000
#: Leaves of the trees that merge together, and trees in one array.
_WIDEST = 32
_TREES = 1 << 14
_NO_PAIR = 1 << 62
#: Marks where a text is split; texts that hold it themselves are split by the pattern alone.
_CUT = "\0"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def merge(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbours, the leftmost of the lowest rank first, until no pair has a rank.

    ``ranks`` gives each pair's ``(rank, merged symbol)``.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    symbols = [*symbols]
    after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
    width = 1 << (count - 1).bit_length()
    none = _NO_PAIR

    def leaf(i: int) -> int:
        """Rank first, then place, so that the least value is the leftmost best pair."""
        found = ranks.get((symbols[i], symbols[after[i]])) if after[i] < count else None
        return found[0] * width + i if found else none

    tree = [none] * width + [leaf(i) for i in range(count)] + [none] * (width - count)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(i: int, value: int) -> None:
        node = width + i
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                return
            tree[node] = least

    while tree[1] != none:
        left = tree[1] % width
        right = after[left]
        symbols[left] = ranks[symbols[left], symbols[right]][1]
        symbols[right] = -1
        after[left] = after[right]
        if after[right] < count:
            before[after[right]] = left
        update(right, none)
        update(left, leaf(left))
        if before[left] >= 0:
            update(before[left], leaf(before[left]))
    return [s for s in symbols if s >= 0]


class PairRanks:
    """Merge ranks as sorted arrays, looked up for many pairs at once."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]]):
        self._base = max((max(*pair, merged) for pair, (_, merged) in ranks.items()), default=0) + 1
        keys = np.array([a * self._base + b for a, b in ranks], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], _NO_PAIR)
        self._ranks = np.append(np.array([r for r, _ in ranks.values()], np.int64)[order], 0)
        self.merged = np.zeros(max((r for r, _ in ranks.values()), default=0) + 1, np.int32)
        for rank, symbol in ranks.values():
            self.merged[rank] = symbol

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Tree leaves for pairs that start at ``place``; symbol -1 is in no pair."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self._base + right, -1)
        found = np.searchsorted(self._keys, keys)
        return np.where(self._keys[found] == keys, self._ranks[found] * width + place, _NO_PAIR)


def merge_together(symbols: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """:func:`merge` for every row of ``symbols``, a table padded with -1 whose width is a power of two.

    Merged-away places hold -1 in the result.
    """
    count, width = symbols.shape
    symbols = np.concatenate([symbols, np.full((count, 1), -1, symbols.dtype)], axis=1)  # a stop behind the last
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
    before = np.tile(np.concatenate([[width], np.arange(width)]), (count, 1))
    tree = np.full((count, 2 * width), _NO_PAIR, np.int64)
    tree[:, width:] = ranks.leaves(symbols[:, :-1], symbols[:, 1:], np.arange(width), width)
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
    while len(rows):
        root = tree[rows, 1]
        left = root % width
        right = after[rows, left]
        beyond, previous = after[rows, right], before[rows, left]
        symbols[rows, left] = ranks.merged[root // width]
        symbols[rows, right] = -1
        after[rows, left] = beyond
        before[rows, beyond] = left
        tree[rows, width + right] = _NO_PAIR
        tree[rows, width + left] = ranks.leaves(symbols[rows, left], symbols[rows, beyond], left, width)
        there = previous < width
        held, places = rows[there], previous[there]
        tree[held, width + places] = ranks.leaves(symbols[held, places], symbols[held, left[there]], places, width)
        for who, leaf in ((rows, right), (rows, left), (held, places)):
            node = width + leaf
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[who, node] = np.minimum(tree[who, 2 * node], tree[who, 2 * node + 1])
        rows = rows[tree[rows, 1] != _NO_PAIR]
    return symbols[:, :-1]


class ByteBpe:
    """Encoder and decoder for one vocabulary file (``tokenizers`` JSON of a byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        byte_ids = {byte: vocabulary[letter] for letter, byte in letters.items()}
        self._byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._ranks = {(vocabulary[a], vocabulary[b]): (i, vocabulary[a + b]) for i, (a, b) in enumerate(pairs)}
        self._pair_ranks = PairRanks(self._ranks)
        self._special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._pieces = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()
                        if token not in self._special_ids}
        self._pieces |= {i: token.encode() for token, i in self._special_ids.items()}
        self._special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self._special_ids, key=len, reverse=True))) + ")")
        self._words = regex.compile(WORDS)
        self._wide_space = re.compile(r"\s\s")
        self._known: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that are encoded alike wherever they stand.

        No word reaches from a visible character over a following space, and a
        line feed between visible characters is a word, so a text without
        neighbouring white space splits before each space and around each line feed.
        """
        if self._special.search(text):
            return [c for part in self._special.split(text)
                    for c in ([part] if part in self._special_ids else self._chunks(part))]
        if _CUT in text or self._wide_space.search(text):
            return self._words.findall(text)
        return text.replace("\n", f"{_CUT}\n{_CUT}").replace(" ", f"{_CUT} ").split(_CUT)

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks that are not remembered yet, and the words they consist of."""
        split: dict[str, list[str]] = {}
        words = {chunk for chunk in chunks if chunk.removeprefix(" ").isalpha()}
        for chunk in chunks - words:
            found = self._words.findall(chunk)
            if len(found) == 1:
                words.add(chunk)
            else:
                split[chunk] = found
        words.update(w for found in split.values() for w in found if w not in self._known)
        by_width: dict[int, list[str]] = {}
        for word in words:
            width = 1 << max(2, (len(word.encode()) - 1).bit_length())
            by_width.setdefault(width if width <= _WIDEST else 0, []).append(word)
        for word in by_width.pop(0, ()):
            symbols = self._byte_ids[list(word.encode())].tolist()
            self._known[word] = np.array(merge(symbols, self._ranks), "<u4").tobytes()
        for width, alike in by_width.items():
            for first in range(0, len(alike), _TREES):
                part = alike[first:first + _TREES]
                data = [word.encode() for word in part]
                table = self._byte_ids[np.frombuffer(b"".join([d.ljust(width) for d in data]), np.uint8)]
                table = np.where(np.arange(width) < np.array([*map(len, data)])[:, None], table.reshape(-1, width), -1)
                merged = merge_together(table, self._pair_ranks)
                ids = merged[merged >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
                self._known.update(zip(part, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        known = self._known.__getitem__
        for chunk, found in split.items():
            self._known[chunk] = b"".join(map(known, found))

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of whole texts, each as unsigned little-endian 32-bit numbers.

        A special token's own string gives its id.
        """
        chunks = [self._chunks(text) for text in texts]
        if len(self._known) >= _REMEMBERED:
            self._known.clear()
        self._known.update((token, np.array([i], "<u4").tobytes()) for token, i in self._special_ids.items())
        self._learn(set().union(*chunks).difference(self._known))
        known = self._known.__getitem__
        return [b"".join(map(known, parts)) for parts in chunks]

    def forget(self) -> None:
        """Free the remembered words, which a reused worker would hold through later jobs."""
        self._known.clear()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._pieces.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def load(path: str) -> ByteBpe:
    """The model of a vocabulary file, read once per process."""
    return ByteBpe(path)


_IDS = pa.list_(pa.int32())


def _encoded(texts: pa.Array, model: ByteBpe) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Texts encoded a few hundred at a time, which bounds memory."""
    for first in range(0, len(texts), 512):
        ids = model.encode_all(t or "" for t in texts.slice(first, 512).to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        values = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)), ids


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column, as ``array<int>``; null texts have none."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([ids for ids, _ in _encoded(texts, load(path))] or [pa.array([], _IDS)])
    return run(text)


def decode(ids: Column, path: str) -> Column:
    """The text of a column of token ids; null counts as none."""
    @F.arrow_udf("string")
    def run(arrays: pa.Array) -> pa.Array:
        model = load(path)
        return pa.array([model.decode(x or ()) for x in arrays.to_pylist()], pa.string())
    return run(ids)


def round_trip(text: Column, path: str) -> Column:
    """``struct<ids array<int>, decoded string>``: the ids and the text decoded from them, encoding once."""
    @F.arrow_udf("ids array<int>, decoded string")
    def run(texts: pa.Array) -> pa.Array:
        model, done = load(path), []
        for ids, packed in _encoded(texts, model):
            decoded = [model.decode(np.frombuffer(x, "<u4").tolist()) for x in packed]
            done.append(pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())],
                                                   ["ids", "decoded"]))
        return pa.concat_arrays(done or [pa.array([], pa.struct([("ids", _IDS), ("decoded", pa.string())]))])
    return run(text)
