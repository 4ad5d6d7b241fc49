"""Exact near-duplicate vectors by dual traversal of a cover tree.

The tree's levels halve the radius at which centres lie apart, and every node
knows how far its vectors reach from its centre. Two trees are walked against
each other level by level: a pair of nodes is dropped when their centres lie
too far apart for any link between them, and counted as a whole when every
vector is bound to link. Vectors are compared only in the leaf pairs that stay.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamworks.llm.components import components
from streamworks.llm.scratch import Scratch

_CENTRES = 32
_SAMPLE = 512
#: Guards the distance bounds against rounding; comparisons themselves are not touched.
_SLACK = 1e-9


def directions(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can link (finite, not zero), and their unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    table = values.reshape(len(column), -1)
    peak = np.abs(table).max(axis=1, initial=0)
    good = np.isfinite(peak) & (peak > 0)
    table = table / np.where(good, peak, 1)[:, None]
    return good, table / np.where(good, np.sqrt((table ** 2).sum(axis=1)), 1)[:, None]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["unit"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _linkable(vectors: DataFrame) -> DataFrame:
    """One row per distinct vector and label that can link: ``(id, unit, copies, node)``."""
    distinct = (vectors.where("label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
                .groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    @F.arrow_udf("array<double>")
    def unit(column: pa.Array) -> pa.Array:
        out: list = [None] * len(column)
        sizes = np.array([len(v) for v in column])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            good, table = directions(column.take(pa.array(rows)))
            for row, fine, vector in zip(rows.tolist(), good, table):
                out[row] = vector if fine else None
        return pa.array(out, pa.list_(pa.float64()))

    return distinct.select("id", unit("vector").alias("unit"), "copies",
                           F.xxhash64("label", F.size("vector")).alias("node")).where("unit IS NOT NULL")


def _centre_finder(radius: float, leaf: int) -> Callable[[pa.Table], pa.Table]:
    """Picks centres at least ``radius`` apart, the farthest vector first, from a node's sampled vectors.

    There are no more of them than make children of about half a leaf.
    """
    def find(sample: pa.Table) -> pa.Table:
        units = _matrix(sample)
        most = min(_CENTRES, max(2, math.ceil(2 * sample["n"][0].as_py() / leaf)))
        chosen, distance = [0], np.linalg.norm(units - units[0], axis=1)
        while len(chosen) < most and distance.max() >= radius:
            chosen.append(int(distance.argmax()))
            distance = np.minimum(distance, np.linalg.norm(units - units[chosen[-1]], axis=1))
        return pa.table({"node": sample["node"].take(pa.array(chosen)), "unit": sample["unit"].take(pa.array(chosen))})

    return find


def _assign(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Each vector of a node goes to its nearest centre."""
    node = points["node"].to_numpy().view(np.uint64)
    if points.num_rows and centres.num_rows:
        nearest = (_matrix(points) @ _matrix(centres).T).argmax(axis=1).astype(np.uint64)
        mixed = (node + nearest + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        node = mixed ^ (mixed >> np.uint64(32))
    return pa.table({"id": points["id"], "unit": points["unit"], "copies": points["copies"],
                     "node": pa.array(node.view(np.int64)), "parent": points["node"]})


_POINTS = "id long, unit array<double>, copies long, node long"


def _reach(points: DataFrame, by: list[str]) -> DataFrame:
    """Centre and covering radius of each group of vectors, from sums and maxima that are built up in parts."""
    size = points.select(F.max(F.size("unit"))).first()[0] or 0
    mean = F.array(*[F.avg(F.get("unit", F.lit(i))) for i in range(size)])
    centres = points.groupBy(*by).agg(mean.alias("all")).withColumn("centre", F.expr("filter(all, x -> x IS NOT NULL)"))
    return (points.join(centres.drop("all"), by)
            .groupBy(*by).agg(F.max(_distance(F.col("unit"), F.col("centre"))).alias("radius"),
                              F.first("centre").alias("centre"), F.min("id").alias("first"), F.sum("copies").alias("total")))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def near_vectors(vectors: DataFrame, similarity: float = 0.93, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label", leaf: int = 4096) -> DataFrame:
    """Link vectors of one label whose cosine is ``similarity`` (above 0) or more.

    Returns ``(id_column, n_links, component_id, kept)``, one row per input
    row: how many other vectors are linked directly, the smallest id reachable
    through links, and whether that is the row's own. Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a
    label, link with nothing; so do vectors of different lengths. Exact copies
    are compared once.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                          F.col(label_column).alias("label"))
    points = scratch.save(_linkable(rows))
    reach = math.sqrt(2 - 2 * similarity) + _SLACK
    tight = (math.sqrt(2 - 2 * similarity) - _SLACK) / 2

    # Grow the tree: nodes that are too large and not tight are split around centres half as far apart each time.
    levels, radius = [], 1.0
    while radius > tight / 2:
        large = points.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > leaf)
        wide = scratch.save(_reach(points.join(large, "node", "left_semi"), ["node"])
                            .where(F.col("radius") > tight).select("node").join(large, "node"))
        if wide.isEmpty():
            break
        sample = (points.join(wide, "node").where(F.expr(f"abs(xxhash64(id) % 1000000) * n < {_SAMPLE} * 1000000"))
                  .groupBy("node").applyInArrow(_centre_finder(radius, leaf), "node long, unit array<double>"))
        # A node's vectors are dealt over several tasks, each with all of its centres.
        parts = f"cast(ceil(n / {4 * leaf}) AS bigint)"
        dealt = points.join(wide, "node").withColumn("part", F.expr(f"pmod(xxhash64(id), {parts})")).drop("n")
        copied = sample.join(wide, "node").select("node", "unit", F.explode(F.expr(f"sequence(0L, {parts} - 1)")).alias("part"))
        moved = dealt.groupBy("node", "part").cogroup(copied.groupBy("node", "part")).applyInArrow(
            _assign, f"{_POINTS}, parent long")
        kept = points.join(wide, "node", "left_anti").select("id", "unit", "copies", "node", F.col("node").alias("parent"))
        split = scratch.save(moved.union(kept))
        levels.append(scratch.save(_reach(split, ["parent", "node"])))
        points, radius = split.drop("parent"), radius / 2

    # Leaves hold a bounded number of vectors each; a tight node may have many.
    sizes = points.groupBy("node").agg(F.ceil(F.count("*") / leaf).alias("leaves"))
    leaves = scratch.save(points.join(sizes, "node").select(
        "id", "unit", "copies", F.col("node").alias("parent"), F.xxhash64("node", F.expr("pmod(xxhash64(id), leaves)")).alias("node")))
    levels.append(scratch.save(_reach(leaves, ["parent", "node"])))

    pairs = levels[0].select(F.col("parent").alias("a"), F.col("parent").alias("b")).distinct()
    for level in levels:
        one, two = (level.select(*[F.col(c).alias(f"{side}_{c}") for c in level.columns]) for side in "ab")
        pairs = (pairs.select("a", "b").join(one, F.col("a") == F.col("a_parent")).join(two, F.col("b") == F.col("b_parent"))
                 .where("a != b OR a_node <= b_node").withColumn("apart", _distance(F.col("a_centre"), F.col("b_centre")))
                 .where(F.col("apart") <= F.col("a_radius") + F.col("b_radius") + reach)
                 .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_first", "b_first", "a_total", "b_total",
                         F.expr(f"a_radius <= {tight} AND b_radius <= {tight} AND apart + a_radius + b_radius <= {2 * tight}")
                         .alias("whole")))
        pairs = scratch.save(pairs)

    blocks = scratch.save(leaves.groupBy("node").applyInArrow(_block, "node long, ids binary, copies binary, units binary"))
    found = scratch.save(_compared(pairs.where("NOT whole"), blocks, similarity))
    whole = pairs.where("whole")
    everyone = whole.select(F.col("a").alias("node"), F.col("b_total").alias("links"), F.col("b_first").alias("other")).union(
        whole.where("a != b").select("b", "a_total", "a_first"))
    of_node = everyone.groupBy("node").agg(F.sum("links").alias("links"), F.min("other").alias("other"))
    in_whole = leaves.join(of_node, "node").select("id", "links", "other")
    counted = (found.select("id", "links").union(in_whole.select("id", "links"))
               .groupBy("id").agg((F.sum("links") - 1).alias("n_links")))
    links = (found.select(F.col("id").alias("a"), F.col("root").alias("b"))
             .union(in_whole.select("id", "other")).union(whole.select("a_first", "b_first")))
    joined = components(links, scratch).withColumnRenamed("id", "first")

    owners = points.select(F.col("id").alias("first")).join(counted.withColumnRenamed("id", "first"), "first").join(
        joined, "first", "left")
    alike = (rows.where("label IS NOT NULL").groupBy("label", "vector").agg(F.min("id").alias("first"))
             .join(owners, "first").drop("first"))
    component = F.coalesce("component_id", "first", "id")
    firsts = alike.join(rows.groupBy("label", "vector").agg(F.min("id").alias("first")), ["label", "vector"])
    return rows.join(firsts, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _block(points: pa.Table) -> pa.Table:
    return pa.table({"node": points["node"][:1], **{
        name: pa.array([values.tobytes()], pa.binary()) for name, values in (
            ("ids", points["id"].to_numpy()), ("copies", points["copies"].to_numpy()), ("units", _matrix(points)))}})


def _compared(pairs: DataFrame, blocks: DataFrame, similarity: float) -> DataFrame:
    """Compare the vectors of leaf pairs: ``(id, links, root)``.

    ``links`` counts linked vectors in the other leaf, a vector itself
    included; ``root`` stands for all vectors that the pair's links connect,
    so no link has to leave the task.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, units = [], [], []
                for side in "ab":
                    of = {c: batch.column(f"{side}_{c}")[row].as_buffer() for c in ("ids", "copies", "units")}
                    ids.append(np.frombuffer(of["ids"], np.int64))
                    copies.append(np.frombuffer(of["copies"], np.int64))
                    units.append(np.frombuffer(of["units"]).reshape(len(ids[-1]), -1))
                close = np.concatenate([units[0][i:i + 512] @ units[1].T >= similarity for i in range(0, len(ids[0]), 512)])
                same = batch.column("a")[row] == batch.column("b")[row]
                roots = _connected(close, *ids)
                for side, links in enumerate([close @ copies[1]] if same else [close @ copies[1], copies[0] @ close]):
                    some = links > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x[some]) for x in (ids[side], links, roots[side])], ["id", "links", "root"])

    one, two = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "ab")
    return (pairs.select("a", "b").join(one, F.col("a") == F.col("a_node")).join(two, F.col("b") == F.col("b_node"))
            .drop("a_node", "b_node").mapInArrow(compare, "id long, links long, root long"))


def _connected(close: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a link table, the id of one row that its links lead to."""
    of_row, of_column = rows.copy(), columns.copy()
    new_row, new_column = np.ones(len(rows), bool), np.ones(len(columns), bool)
    for start in np.flatnonzero(close.any(axis=1)):
        reached = np.array([start]) if new_row[start] else np.array([], np.int64)
        while len(reached):
            of_row[reached], new_row[reached] = rows[start], False
            across = np.flatnonzero(close[reached].any(axis=0) & new_column)
            of_column[across], new_column[across] = rows[start], False
            reached = np.flatnonzero(close[:, across].any(axis=1) & new_row)
    return of_row, of_column
