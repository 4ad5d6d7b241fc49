"""Topic records: positions, payload text and JSON encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamworks.operators.sequence import deal

#: Columns that identify a record of a partitioned topic.
RECORD_POSITION = ("topic", "topic_partition", "topic_offset")

#: JSON timestamp format that keeps microseconds, so a round trip is exact.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Records whose payloads one task can sort in memory.
_TASK_RECORDS = 500_000


def distinct_records(envelope: DataFrame, position: Sequence[str] = RECORD_POSITION) -> DataFrame:
    """One row per record position; a record delivered twice is identical, so any copy serves.

    Nearly all positions differ, so records are brought together before they
    are sorted for their copies, in tasks that need not spill.
    """
    return deal(envelope, *position, task_rows=_TASK_RECORDS).dropDuplicates(list(position))


def record_view(envelope: DataFrame) -> DataFrame:
    """Records as position, broker time and readable text, one per distinct position."""
    return distinct_records(envelope).select(
        "topic", "topic_partition", "topic_offset",
        F.col("publish_ts").alias("record_time"),
        F.col("payload").alias("value"))


def encode_json(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``column`` holding each row as one JSON object keyed by column name.

    Timestamps keep microseconds; NULL fields are omitted from the object.
    """
    return df.withColumn(column, F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"timestampFormat": JSON_TIMESTAMP_FORMAT}))


def decode_json(df: DataFrame, schema, column: str = "value") -> DataFrame:
    """Decode the JSON object in ``column`` into the fields of ``schema``."""
    parsed = F.from_json(F.col(column), schema, {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    return df.select(column, parsed.alias("_r")).select(column, "_r.*")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union same-shaped feeds by column name, keeping duplicates."""
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed)
    return out
