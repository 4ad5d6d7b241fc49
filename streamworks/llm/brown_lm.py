"""A class-based bigram language model with classes from exchange clustering.

Exchange clustering assigns the most frequent words to classes: in each round,
every second word moves to the class that best predicts, and is predicted by, the
classes around it. Every other word that occurs a few times then joins the class
that best explains the words before it; these stay in a table, whose size grows
with the corpus. A word's chance is the chance of its class after the previous
word's class times the word's share in its class. Words seen less often and
unknown words form a class of their own, as do all but the most frequent words
where they stand before another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamworks.llm.scratch import Scratch

#: Words with at least this share of all tokens are looked up in every task: 200,000 at most.
_FREQUENT = 5e-6
#: Words with at least this share form the classes: 20,000 at most. All others join one.
_FORMING = 5e-5
#: Words that occur as often as this join a class.
_JOINING = 5
#: Added to every word's count, and to the count of all unknown words together.
_ADDED = 0.1
_REST, _END = 0, 1


def token_ids(text: bytes | None) -> np.ndarray:
    """A 64-bit id of each word, A-Z lower-cased, and of the end of the text (the id of no letters)."""
    words = [*(text or b"").lower().split(), b""]
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


_END_ID = int(token_ids(b"")[0])


def _chunks(batches: Iterator[pa.RecordBatch], size: int = 2048) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for first in range(0, batch.num_rows, size):
            part = batch.slice(first, size)
            yield part, [token_ids(t.as_py()) for t in part.column("text").cast(pa.binary())]


class _Frequent:
    """Sorted ids of frequent words with their counts and places among the clustered words."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, places: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.counts, self.places = ids[order], counts[order], places[order]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id stands, and whether it is there at all."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return at, self.ids[at] == ids

    def kinds(self, ids: np.ndarray, of_word: np.ndarray) -> np.ndarray:
        """The class each id has before another word."""
        at, there = self.find(ids)
        return np.where(there, of_word[self.places[at]], _REST)


def word_counts(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, n)``: how often each token id occurs in ``texts``, summed in each task before it is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _chunks(batches, 1 << 14):
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return scratch.save(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _pair_counts(texts: DataFrame, frequent: _Frequent, width: int, scratch: Scratch) -> DataFrame:
    """``(a, b, n)``: counts of neighbouring places of clustered words; the end stands before each text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _chunks(batches):
            at, known = frequent.find(np.concatenate(found))
            places = np.where(known, frequent.places[at], _REST)
            # Texts follow each other, each closed by an end, so the end also stands before the next text's first word.
            pairs, n = np.unique(np.concatenate([[_END], places[:-1]]) * width + places, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs // width), pa.array(pairs % width), pa.array(n)], ["a", "b", "n"])

    return scratch.save(texts.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")))


def _contexts(pairs: DataFrame, classes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each clustered word, how often each class follows it and precedes it."""
    table = F.broadcast(pairs.sparkSession.createDataFrame(
        pa.table({"place": np.arange(len(classes)), "class": classes})))
    out = []
    for word, other in (("a", "b"), ("b", "a")):
        rows = (pairs.join(table, pairs[other] == table["place"]).groupBy(word, "class")
                .agg(F.sum("n").alias("n")).toArrow())
        context = np.zeros((len(classes), count))
        context[rows[word].to_numpy(), rows["class"].to_numpy()] = rows["n"].to_numpy()
        out.append(context)
    return out[0], out[1]


def exchange(pairs: DataFrame, words: int, count: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign ``words`` clustered words to ``count`` classes: the classes, and the counts of class pairs.

    Places 0 and 1, the rest and the end, keep classes of their own. What
    reaches the driver is one count per clustered word and class.
    """
    classes = np.where(np.arange(words) < 2, np.arange(words), 2 + np.arange(words) % max(1, count - 2))
    for turn in range(rounds + 1):
        after, before = _contexts(pairs, classes, count)
        moves = np.zeros((count, count))
        np.add.at(moves, classes, after)
        if turn == rounds:
            break
        total, own = moves.sum(axis=1), after.sum(axis=1)
        smooth = 0.5
        gain = (after @ np.log((moves + smooth) / (total[:, None] + smooth * count)).T
                + before @ np.log((moves + smooth) / (total[:, None] + smooth * count))
                - own[:, None] * np.log(total + 1))
        # A word's present class is judged without the word itself.
        left = np.maximum(moves[classes] - after, 0) + smooth
        led = np.maximum(moves.T[classes] - before, 0) + smooth
        size = np.maximum(total[classes] - own, 0)
        gain[np.arange(words), classes] = (
            (after * np.log(left / (size + smooth * count)[:, None])).sum(axis=1)
            + (before * np.log(led / (total[None, :] + smooth * count))).sum(axis=1) - own * np.log(size + 1))
        best = 2 + np.argmax(gain[:, 2:], axis=1) if count > 2 else classes
        turned = (np.arange(words) >= 2) & (np.arange(words) % 2 == turn % 2)
        classes = np.where(turned, best, classes)
    return classes, moves


def join_classes(texts: DataFrame, frequent: _Frequent, of_word: np.ndarray, lift: np.ndarray,
                 scratch: Scratch) -> tuple[DataFrame, np.ndarray]:
    """Give every word outside the clustered ones that occurs often enough its best class.

    Returns ``(word, class)`` and, per class before and class joined, how often
    that happens. A word joins a class only if the words before it speak for
    that ten times more than for the rest.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _chunks(batches, 1 << 13):
            ids = np.concatenate(found)
            at, there = frequent.find(ids)
            before = np.concatenate([[_END], frequent.kinds(ids[:-1], of_word)])
            other = ~there | (frequent.places[at] == _REST)
            yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(before[other])], ["word", "before"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                around = batch.column("around")
                starts = around.offsets.to_numpy()[:-1] - around.offsets[0].as_py()
                before, n = (around.flatten().field(i).to_numpy() for i in (0, 1))
                gains = np.add.reduceat(lift[before] * n[:, None], starts)
                gains[:, _REST] += 1
                gains[:, _END] = -np.inf
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(gains.argmax(axis=1)), around],
                                                 ["word", "class", "around"])

    around = "around array<struct<before: long, n: long>>"
    joined = scratch.save(
        texts.mapInArrow(count, "word long, before long").groupBy("word", "before").agg(F.count("*").alias("n"))
        .groupBy("word").agg(F.collect_list(F.struct("before", "n")).alias("around"), F.sum("n").alias("total"))
        .where(F.col("total") >= _JOINING).select("word", "around")
        .mapInArrow(choose, f"word long, class long, {around}").where(F.col("class") != _REST))
    moved = np.zeros_like(lift)
    pairs = (joined.select("class", F.explode("around").alias("a")).groupBy("class", "a.before")
             .agg(F.sum("a.n").alias("n")).toArrow())  # at most one row per pair of classes
    moved[pairs["before"].to_numpy(), pairs["class"].to_numpy()] = pairs["n"].to_numpy()
    return joined.select("word", "class"), moved


def _lifts(moves: np.ndarray, share: np.ndarray, trust: float = 10.0) -> np.ndarray:
    """By how much (log10) each class is likelier after each other one than anywhere."""
    chance = (moves + trust * share) / (moves.sum(axis=1, keepdims=True) + trust)
    return np.log10(np.where(share > 0, chance / np.where(share > 0, share, 1), 1))


def score(docs: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text",
          classes: int = 48, rounds: int = 8) -> DataFrame:
    """Score every text by a model of the rows for which ``trains`` holds.

    Returns ``(id_column, trained, n_tokens, n_known, train_tokens, base_score,
    score, perplexity)``, one row per input row. Scores are log10
    probabilities of the whole text and its end: ``base_score`` from single
    word counts, ``score`` from the class model. Null texts count as empty and
    hold the end alone. Without training rows all words are unknown.
    """
    scratch = Scratch(docs.sparkSession, "brown")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(trains, F.lit(False)).alias("trained"),
                        F.col(text_column).alias("text"))
    learned = texts.where("trained").select("text")
    counts = word_counts(learned, scratch)
    size, known = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where((F.col("n") >= _FREQUENT * size) | (F.col("word") == _END_ID)).toArrow()
    ids, n = (top["word"].to_numpy(), top["n"].to_numpy()) if size else (np.array([_END_ID]), np.array([0]))
    order = np.lexsort([ids, -n, ids != _END_ID])  # the end first, then by falling count
    ids, n = ids[order], n[order]
    width = 1 + max(1, int((n >= _FORMING * size).sum()))
    places = np.arange(1, len(ids) + 1)
    frequent = _Frequent(ids, n, np.where(places < width, places, _REST))

    denominator = size + _ADDED * (known + 1)
    if size:
        of_word, moves = exchange(_pair_counts(learned, frequent, width, scratch), width, classes, rounds)
    else:
        of_word, moves = np.arange(width), np.zeros((classes, classes))
    share = np.bincount(of_word[1:], (n[:width - 1] + _ADDED) / denominator, classes)
    share[_REST] = 1 - share.sum()
    joined, moved = join_classes(learned, frequent, of_word, _lifts(moves, share), scratch)
    counts = scratch.save(counts.join(joined, "word", "left").select("word", "n", F.coalesce("class", F.lit(_REST)).alias("class")))
    moves += moved
    moves[:, _REST] -= moved.sum(axis=1)
    for row in counts.where(F.col("class") != _REST).groupBy("class").agg(F.sum(F.col("n") + _ADDED).alias("n")).collect():
        share[row["class"]] += row["n"] / denominator
        share[_REST] -= row["n"] / denominator
    lift = _lifts(moves, share)
    # Words that every task looks up: at most as many as the least share allows.
    classes_of = counts.where((F.col("class") != _REST) & (F.col("n") >= _FREQUENT * size)).select("word", "class").toArrow()
    target = of_word[frequent.places]
    target[frequent.find(classes_of["word"].to_numpy())[0]] = classes_of["class"].to_numpy()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10((frequent.counts + _ADDED) / denominator)
        for part, found in _chunks(batches):
            sizes, ids = np.array([len(f) for f in found]), np.concatenate(found)
            at, there = frequent.find(ids)
            before = np.concatenate([[_END], frequent.kinds(ids[:-1], of_word)])
            starts, rare = np.cumsum(sizes) - sizes, ~there
            ends = pa.array(np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v[rare])) for v in (ids, before)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("trained"), pa.array(sizes),
                 pa.array(np.add.reduceat((there & (frequent.counts[at] > 0)).astype(np.int64), starts)),
                 pa.array(np.add.reduceat(np.where(there, logs[at], 0.0), starts)),
                 pa.array(np.add.reduceat(np.where(there, lift[before, target[at]], 0.0), starts)), *lists],
                ["id", "trained", "n_tokens", "known", "base", "lift", "words", "befores"])

    kind = texts.schema["id"].dataType.simpleString()
    measured = scratch.save(texts.mapInArrow(
        measure, f"id {kind}, trained boolean, n_tokens long, known long, base double, lift double, "
                 "words array<long>, befores array<long>").withColumn("row", F.monotonically_increasing_id()))
    # One row per pair of classes.
    lifts = F.broadcast(docs.sparkSession.createDataFrame(pa.table({
        "before": np.repeat(np.arange(classes), classes), "class": np.tile(np.arange(classes), classes), "rise": lift.ravel()})))
    rare = (measured.select("row", F.explode(F.arrays_zip("words", "befores")).alias("found"))
            .groupBy("row", F.col("found.words").alias("word"), F.col("found.befores").alias("before"))
            .agg(F.count("*").alias("times")))
    n_here = F.coalesce("n", F.lit(0))
    rest = (rare.join(counts, "word", "left").withColumn("class", F.coalesce("class", F.lit(_REST)))
            .join(lifts, ["before", "class"]).groupBy("row").agg(
                F.sum(F.when(n_here > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                F.sum(F.col("times") * F.log10((n_here + _ADDED) / denominator)).alias("rare_base"),
                F.sum(F.col("times") * F.col("rise")).alias("rare_lift")))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    whole = base + F.col("lift") + F.coalesce("rare_lift", F.lit(0.0))
    return measured.drop("words", "befores").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "trained", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(size).cast("long").alias("train_tokens"),
        base.alias("base_score"), whole.alias("score"),
        F.pow(F.lit(10.0), -whole / F.col("n_tokens")).alias("perplexity"))
