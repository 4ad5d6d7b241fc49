"""Ordering within a key without sending a whole key to one task.

``Window.partitionBy(key)`` puts every row of a key into one task; one car or
user may carry a third of a feed. These operators split each key's rows into
chunks of its ordering column, work inside ``(key, chunk)`` partitions and
stitch chunk boundaries together through a per-chunk summary that holds one
row per non-empty chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamworks.session import materialize

#: Column that numbers a key's chunks; rows that come with it keep their chunks.
CHUNK = "_chunk"
#: Rows dealt to one task where each of them may stand for ten more.
_TASK_ROWS = 50_000
#: Stands for no time at all; earlier than every timestamp.
_NEVER = -2**63


def deal(stored: DataFrame, *keys: str, task_rows: int | None = None) -> DataFrame:
    """Rows of a stored table brought together by ``keys``, in tasks whose size does not grow with the table."""
    tasks = max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // (task_rows or _TASK_ROWS)))
    return stored.repartition(tasks, *keys)


def _with_chunk(df: DataFrame, order: str, chunk_seconds: int) -> DataFrame:
    if CHUNK in df.columns:
        return df
    micros = F.unix_micros(F.col(order))
    return df.withColumn(CHUNK, F.floor(micros / F.lit(chunk_seconds * 1_000_000)))


def previous_values(df: DataFrame, key: str, order: str, cols: Sequence[str],
                    prefix: str = "last_", chunk_seconds: int = 3600) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the key's previous row by ``order``.

    The previous row is the one with the greatest ``order`` below the row's
    own, however far back; the first row of a key gets NULLs. ``order`` must be
    a timestamp, distinct within a key.
    """
    chunked = _with_chunk(df, order, chunk_seconds)
    in_chunk = Window.partitionBy(key, CHUNK).orderBy(order)
    prev_order = "_prev_order"
    chunked = chunked.withColumn(prev_order, F.lag(order).over(in_chunk))
    for c in cols:
        chunked = chunked.withColumn(f"_lag_{c}", F.lag(c).over(in_chunk))

    # One row per non-empty chunk: its last row, and the last row of the key's
    # previous non-empty chunk. The lag runs over chunks, not rows.
    tails = chunked.groupBy(key, CHUNK).agg(
        F.max_by(F.struct(*cols), F.col(order)).alias("_tail"))
    tails = tails.withColumn(
        "_prev_tail", F.lag("_tail").over(Window.partitionBy(key).orderBy(CHUNK))
    ).select(key, CHUNK, "_prev_tail")

    joined = chunked.join(tails, [key, CHUNK], "left")
    out = joined
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col(prev_order).isNotNull(), F.col(f"_lag_{c}"))
            .otherwise(F.col(f"_prev_tail.{c}")))
    drop = [CHUNK, prev_order, "_prev_tail"] + [f"_lag_{c}" for c in cols]
    return out.drop(*drop)


def rank_newest_first(df: DataFrame, key: str, order: str, name: str = "recency",
                      chunk_seconds: int = 3600) -> DataFrame:
    """Number each key's rows 1, 2, ... from the greatest ``order`` down, without gaps.

    ``order`` must be a timestamp, distinct within a key.
    """
    chunked = _with_chunk(df, order, chunk_seconds)
    local = F.row_number().over(Window.partitionBy(key, CHUNK).orderBy(F.desc(order)))
    chunked = chunked.withColumn("_local", local)
    sizes = chunked.groupBy(key, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(key).orderBy(F.desc(CHUNK)).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
    out = chunked.join(offsets.select(key, CHUNK, "_before"), [key, CHUNK], "left")
    return out.withColumn(name, (F.col("_before") + F.col("_local")).cast("int")).drop(
        CHUNK, "_local", "_before")


def latest_before(df: DataFrame, order: Sequence[str], time: str, name: str) -> DataFrame:
    """Add ``name``: the latest ``time`` among all rows before this one in ``order``, or NULL.

    Rows are sorted into ranges of equal size, however unevenly they fill the
    time. Each task walks its own range and remembers only the latest time so
    far; one row per range then tells what all earlier ranges hold. The ranges
    are stored once, as computing them again could cut them elsewhere.
    """
    ranged = (df.withColumn("_time", F.coalesce(F.unix_micros(time), F.lit(_NEVER)))
              .repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
              .sortWithinPartitions(*order))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest = _NEVER
        for batch in batches:
            so_far = np.maximum.accumulate(np.concatenate([[latest], batch.column("_time").to_numpy()]))
            latest = so_far[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(so_far[:-1])], [*batch.schema.names, "_in_range"])

    rows = materialize(ranged.mapInArrow(walk, StructType([*ranged.schema.fields, StructField("_in_range", LongType())])))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").agg(F.max("_time").alias("_top")).select(
        "_range", F.max("_top").over(earlier).alias("_earlier"))
    found = F.nullif(F.greatest("_in_range", "_earlier"), F.lit(_NEVER))
    return rows.join(ranges, "_range").withColumn(name, F.timestamp_micros(found)).select(*df.columns, name)


def running_max(df: DataFrame, key: str, order: str, value: str, name: str,
                chunk_seconds: int = 3600) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the key's rows up to and including this one by ``order``."""
    chunked = _with_chunk(df, order, chunk_seconds)
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    tops = chunked.groupBy(key, CHUNK).agg(F.max(value).alias("_top")).select(
        key, CHUNK, F.max("_top").over(earlier).alias("_earlier"))
    in_chunk = F.max(value).over(Window.partitionBy(key, CHUNK).orderBy(order))
    return (chunked.withColumn("_own", in_chunk).join(tops, [key, CHUNK], "left")
            .withColumn(name, F.greatest("_own", "_earlier")).drop(CHUNK, "_own", "_earlier"))
