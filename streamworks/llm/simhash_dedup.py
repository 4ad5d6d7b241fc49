"""SimHash near-duplicates by multi-index hashing.

A document's fingerprint is a 64-bit majority vote of its word shingles'
hashes. Fingerprints are cut into segments; two that differ in few bits agree
almost entirely in one of them, so each fingerprint looks up a small Hamming
ball around every segment in a table keyed by segment value, and the whole
distance of each match is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamworks.llm.components import components
from streamworks.llm.scratch import Scratch

BITS = 64
#: Shingles voted on at once, which bounds the memory that a very long text takes.
_VOTE_ROWS = 1 << 18


def text_fingerprint(text: bytes, width: int = 4) -> int:
    """The fingerprint of one UTF-8 text: each bit is set in over half of its shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased; shingles
    are ``width`` words joined by a space, repeats included. A shorter text has
    its whole word sequence as the only shingle, one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - width + 1)
    spans = zip(starts[:count].tolist(), ends[min(width, len(words)) - 1:].tolist())
    votes = np.zeros(BITS, np.int64)
    for first in range(0, count, _VOTE_ROWS):
        size = min(_VOTE_ROWS, count - first)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for (a, b), _ in zip(spans, range(size))),
                             ">u8", size)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = 4) -> Column:
    """Column form of :func:`text_fingerprint`, as a signed long; null text counts as empty."""
    @F.arrow_udf("long")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", width)
                         for x in texts], pa.int64())
    return vote(text)


def segments(distance: int, count: int) -> list[tuple[int, int, int]]:
    """``count`` segments of a fingerprint as ``(shift, bits, radius)``.

    If two fingerprints exceeded every segment's radius, they would differ in
    the sum of (radius + 1) bits at least; the radii make that sum
    ``distance + 1``, so no pair within ``distance`` is missed.
    """
    count = min(count, distance + 1)
    edges = [BITS * i // count for i in range(count + 1)]
    spare = distance + 1 - count
    radii = [spare // count + (i < spare % count) for i in range(count)]
    return [(low, high - low, radius) for low, high, radius in zip(edges, edges[1:], radii)]


def _ball(bits: int, radius: int) -> list[int]:
    return [sum(1 << i for i in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]


def fingerprint_links(prints: DataFrame, distance: int = 4, segment_count: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose distinct fingerprints differ in ``distance`` bits at most.

    ``prints`` has one row ``(id, fingerprint, group)`` per distinct
    fingerprint; pairs that share a group already count as linked and are left out.
    Both sides hold many rows per fingerprint, which the planner does not count
    when it judges their size, so the join is told not to broadcast one.
    """
    plan = segments(distance, segment_count)

    def keyed(radius_of, own: str) -> DataFrame:
        """One row per value looked up (or stored) for each fingerprint and segment."""
        places = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(shift).alias("shift"),
                                    F.lit((1 << bits) - 1).cast("long").alias("mask"),
                                    F.lit(flips).cast("long").alias("flips"))
                           for i, (shift, bits, radius) in enumerate(plan) for flips in _ball(bits, radius_of(radius))])
        return prints.select("*", F.explode(places).alias("at")).select(
            "at.segment", F.expr("(shiftrightunsigned(fingerprint, at.shift) & at.mask) ^ at.flips").alias("value"),
            F.col("id").alias(own), F.col("fingerprint").alias(f"f{own}"), F.col("group").alias(f"g{own}"))

    table, probes = keyed(lambda radius: 0, "a"), keyed(lambda radius: radius, "b")
    close = F.expr(f"bit_count(fa ^ fb) <= {int(distance)} AND a < b AND ga != gb")
    same = (table["segment"] == probes["segment"]) & (table["value"] == probes["value"])
    return table.join(probes.hint("merge"), same & close).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` bits or fewer.

    Returns ``(id_column, fingerprint, component_id)``, one row per input row:
    the signed 64-bit fingerprint and the smallest id reachable through links.
    Null texts count as empty; texts without words share fingerprint 0 and so
    one group; an empty table gives an empty result. Equal fingerprints are
    compared once. Those one bit apart are joined first, with 64 exact
    look-ups each, so that a large group of near copies meets as one group
    instead of as all of its pairs.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(docs.select(F.col(id_column).alias("id"),
                                      fingerprint(F.col(text_column), width).alias("fingerprint")))
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    flips = F.explode(F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(BITS)]))
    neighbours = distinct.select(F.col("id").alias("a"), "fingerprint", flips.alias("flip")).select(
        "a", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("fingerprint"))
    beside = neighbours.hint("merge").join(distinct.withColumnRenamed("id", "b"), "fingerprint").where("a < b")
    near = components(beside, scratch)
    grouped = scratch.save(distinct.join(near, "id", "left").select(
        "id", "fingerprint", F.coalesce("component_id", "id").alias("group")), replaces=distinct)
    links = fingerprint_links(grouped, distance)
    between = (links.join(grouped.select(F.col("id").alias("a"), F.col("group").alias("ga")), "a")
               .join(grouped.select(F.col("id").alias("b"), F.col("group").alias("gb")), "b")
               .select(F.col("ga").alias("a"), F.col("gb").alias("b")))
    merged = components(between, scratch).withColumnRenamed("id", "group")
    classes = grouped.join(merged, "group", "left").select(
        "fingerprint", F.coalesce("component_id", "group").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")
