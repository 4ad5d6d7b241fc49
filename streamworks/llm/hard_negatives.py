"""Hard negatives by threshold joins over an inverted index with norm bounds.

For anchor vectors the best-scoring rows of their own label are positives, and
the best rows of other labels inside a window below each positive's score are
its hard negatives. A join finds every pair that reaches a threshold: the
dimensions of a row that its remaining norm proves too weak stay out of the
index, scores add up dimension by dimension, and rows that the remaining norms
keep below the threshold drop out. Thresholds start high and fall until every
window is full or seen whole.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamworks.llm.scratch import Scratch

#: Vector components of one block of rows or anchors.
_BLOCK = 1 << 22
#: Rows and anchors whose scores are held at once, and dimensions that add up together.
_ROWS, _ANCHORS, _DIMENSIONS = 1 << 13, 1 << 8, 16
#: How far below a window's upper end thresholds start and continue, as shares of its height.
_STEPS = (0.5, 0.2, 0.0)

FOUND = pa.schema([("anchor", pa.int64()), ("slot", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


class Index(NamedTuple):
    """Rows whose strongest dimensions come first, and the norm of what follows each part of them."""

    order: np.ndarray
    vectors: np.ndarray
    rest: np.ndarray


def build_index(vectors: np.ndarray) -> Index:
    order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
    sorted_vectors = vectors[:, order]
    return Index(order, sorted_vectors, _rests(sorted_vectors))


def _rests(vectors: np.ndarray) -> np.ndarray:
    """Norms of a vector's dimensions from each part on; the last column is 0."""
    parts = np.stack([np.square(vectors[:, i:i + _DIMENSIONS]).sum(axis=1)
                      for i in range(0, vectors.shape[1], _DIMENSIONS)] + [np.zeros(len(vectors))], axis=1)
    # A little more than the norm makes up for rounding.
    return np.sqrt(np.cumsum(parts[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)


def threshold_join(queries: np.ndarray, index: Index, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair ``(query, row, score)`` whose inner product is at least the query's threshold."""
    queries = queries[:, index.order]
    rests = _rests(queries)
    scores = np.zeros((len(queries), len(index.vectors)))
    summed = np.zeros(len(index.vectors), np.int64)
    alive = np.arange(len(index.vectors))
    parts = rests.shape[1] - 1
    for part in range(parts):
        # What is left of the row cannot reach any threshold by itself: it is not indexed from here on.
        reach = scores[:, alive] + rests[:, part, None] * index.rest[alive, part]
        alive = alive[~(reach < least[:, None]).all(axis=0)]
        if not len(alive):
            break
        dims = slice(part * _DIMENSIONS, (part + 1) * _DIMENSIONS)
        scores[:, alive] += queries[:, dims] @ index.vectors[alive, dims].T
        summed[alive] += 1
    query, place = np.nonzero(scores[:, alive] >= least[:, None])
    row = alive[place]
    return query, row, scores[query, row]


class Slots(NamedTuple):
    """Windows of scores to fill: the query each belongs to and its lowest and highest score."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray


def fill_windows(queries: np.ndarray, query_ids: np.ndarray, query_labels: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, labels: np.ndarray, slots: Slots, same_label: bool, count: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``count`` rows ``(slot, id, score)`` of each window, ties by the smaller id.

    Rows have the query's label or, without ``same_label``, another one; the query's own id is left out.
    """
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    by_query = np.argsort(slots.query, kind="stable")
    bounds = np.searchsorted(slots.query[by_query], np.arange(len(queries) + 1))
    lengths = np.sqrt(np.square(queries).sum(axis=1))
    for first in range(0, len(vectors), _ROWS):
        part = slice(first, first + _ROWS)
        index = build_index(vectors[part])
        ceiling = lengths[slots.query] * index.rest[:, 0].max() + 1
        top, bottom = np.minimum(slots.high, ceiling), np.maximum(slots.low, -ceiling)
        open_slots = top >= bottom
        for step in _STEPS:
            if not open_slots.any():
                break
            # A full window needs nothing below its last score.
            least = np.maximum(bottom + step * (top - bottom), _last_scores(best, len(bottom), count))
            wanted = np.full(len(queries), np.inf)
            np.minimum.at(wanted, slots.query[open_slots], least[open_slots])
            asked = np.flatnonzero(wanted < np.inf)
            query, row, score = threshold_join(queries[asked], index, wanted[asked])
            query, row = asked[query], row + first
            fits = ((labels[row] == query_labels[query]) == same_label) & (ids[row] != query_ids[query])
            query, row, score = query[fits], row[fits], score[fits]
            sizes = (bounds[1:] - bounds[:-1])[query]
            ends = np.cumsum(sizes)
            slot = by_query[np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[query] - ends + sizes, sizes)]
            row, score = np.repeat(row, sizes), np.repeat(score, sizes)
            fits = open_slots[slot] & (score >= least[slot]) & (score >= slots.low[slot]) & (score <= slots.high[slot])
            merged = _best(*(np.concatenate(x) for x in zip(best, (slot[fits], ids[row[fits]], score[fits]))), count)
            closed = open_slots & ((_last_scores(merged, len(bottom), count) >= least) | (least <= bottom))
            best = tuple(np.concatenate(x) for x in zip(*(
                [column[keep[table[0]]] for column in table] for table, keep in ((best, ~closed), (merged, closed)))))
            open_slots &= ~closed
    return best


def _best(slot: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -score, slot))
    ordered = slot[order]
    order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]
    return slot[order], ids[order], score[order]


def _last_scores(best, slots: int, count: int) -> np.ndarray:
    """The last score of each full window, minus infinity for others."""
    last = np.full(slots, np.inf)
    np.minimum.at(last, best[0], best[2])
    return np.where(np.bincount(best[0], minlength=slots) >= count, last, -np.inf)


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           label_column: str = "label") -> DataFrame:
    """``(id, label, vector)`` of the rows with a label and a vector of finite components."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"))


def mine(rows: DataFrame, is_anchor: Column, scratch: Scratch, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90) -> DataFrame:
    """``(anchor, positive, rank, negative, positive_score, negative_score)`` for every anchor in ``rows``.

    ``rows`` are those of :func:`usable`, and scores are inner products; higher
    ones come first, ties by the smaller id. A positive's negatives have a score of ``low`` to
    ``high`` percent of its own. Shorter vectors count as if they ended in zeros. An
    anchor without positives and a positive without negatives have no rows.

    Rows and anchors meet in blocks of bounded size, whatever their labels: a
    row is sent once for each block of anchors, which costs little beside
    scoring it against all of them. Each pair of blocks returns its best rows only.
    """
    rows = scratch.save(rows)
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"),
                    F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = max(size.width, 1)
    tasks = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(tasks, math.ceil(size.rows * width / _BLOCK))
    anchor_blocks = max(1, math.ceil(size.anchors * width / _BLOCK))
    blocks = (row_blocks, anchor_blocks, width)

    anchors = rows.where(is_anchor)
    near = _in_blocks(rows, anchors.withColumn("slots", F.expr(
        "array(struct(id AS slot, double('-inf') AS low, double('inf') AS high))")), blocks, True, positives)
    chosen = scratch.save(_first(near, ["anchor"], positives).select("anchor", "id", "score"))
    windows = chosen.groupBy("anchor").agg(F.collect_list(F.struct(
        F.col("id").alias("slot"), (F.col("score") * low / 100).alias("low"), (F.col("score") * high / 100).alias("high"))).alias("slots"))
    far = _in_blocks(rows, anchors.join(windows.withColumnRenamed("anchor", "id"), "id"), blocks, False, negatives)
    return _first(far, ["anchor", "slot"], negatives).join(
        chosen.select("anchor", F.col("id").alias("slot"), F.col("score").alias("positive_score")), ["anchor", "slot"]).select(
        "anchor", F.col("slot").alias("positive"), "rank", F.col("id").alias("negative"), "positive_score",
        F.col("score").alias("negative_score"))


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` best rows of each key; Spark keeps no more than these of each task before it shuffles."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _in_blocks(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int, int], same_label: bool, count: int) -> DataFrame:
    """``(anchor, slot, id, score)``: each block's best rows for every slot of the anchors."""
    row_blocks, anchor_blocks, width = blocks

    def one(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def search(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        if not len(anchor_table) or not len(row_table):
            return pa.table([pa.array([], t) for t in FOUND.types], schema=FOUND)
        asked = anchor_table.column("slots").combine_chunks()
        counts = np.diff(asked.offsets.to_numpy())
        slot, low, high = (asked.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("slot", "low", "high"))
        queries, vectors = _matrix(anchor_table["vector"], width), _matrix(row_table["row_vector"], width)
        anchor_ids, anchor_labels = anchor_table["id"].to_numpy(), anchor_table["label"].to_numpy()
        ids, labels = row_table["row_id"].to_numpy(), row_table["row_label"].to_numpy()
        bounds, out = np.concatenate([[0], np.cumsum(counts)]), []
        for first in range(0, len(queries), _ANCHORS):
            last = min(first + _ANCHORS, len(queries))
            part, inner = slice(first, last), slice(bounds[first], bounds[last])
            owner = np.repeat(np.arange(last - first), counts[part])
            place, found, score = fill_windows(queries[part], anchor_ids[part], anchor_labels[part], vectors, ids, labels,
                                               Slots(owner, low[inner], high[inner]), same_label, count)
            out.append((anchor_ids[part][owner[place]], slot[inner][place], found, score))
        return pa.table([np.concatenate(column) for column in zip(*out)], schema=FOUND)

    left = anchors.select("id", "label", "vector", "slots", one(anchor_blocks).alias("anchor_block")).withColumn(
        "row_block", every(row_blocks))
    # New names set these columns apart from the anchors', which come from the same table.
    right = rows.select(*[F.col(c).alias(f"row_{c}") for c in ("id", "label", "vector")],
                        one(row_blocks).alias("row_block")).withColumn(
        "anchor_block", every(anchor_blocks))
    keys = ["row_block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "anchor long, slot long, id long, score double")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = column.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out
