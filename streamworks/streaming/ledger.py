"""Which records of a topic were seen, as ranges of offsets.

A topic partition read without gaps needs one range for each hundred thousand
offsets, however many records it holds, where a set of seen positions needs an entry for each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from streamworks.operators.records import RECORD_POSITION, distinct_records
from streamworks.streaming.snapshots import Snapshots

#: Offsets whose ranges are looked up and merged together, so that a busy partition's work is split.
BLOCK = 100_000
_BLOCK_KEY = ["topic", "topic_partition", "block"]
RANGES = StructType([StructField("topic", StringType()), StructField("topic_partition", IntegerType()),
                     StructField("block", LongType()), StructField("first", LongType()), StructField("last", LongType())])


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The fewest ranges that hold the same offsets; ranges that overlap or touch become one."""
    in_order = Window.partitionBy(*_BLOCK_KEY).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("first") > reached + 1), 1).otherwise(0)
    numbered = ranges.withColumn("opens", opens).withColumn("island", F.sum("opens").over(in_order))
    return numbered.groupBy(*_BLOCK_KEY, "island").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("island")


@dataclass
class RecordLedger:
    """The record positions that a stream has handled, kept under ``path``, a folder of one query.

    Nothing is forgotten, so a record counts once however late it or its repeat
    comes. Records need a topic, partition and offset.
    """

    path: str

    @property
    def seen(self) -> Snapshots:
        return Snapshots(self.path, RANGES)

    def create(self, spark: SparkSession) -> None:
        """Get ready for the first micro-batch; an existing ledger stays."""
        self.seen.create(spark)

    def new_records(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records whose position no earlier batch held, each once."""
        seen = self.seen.before(records.sparkSession, batch_id).groupBy(*_BLOCK_KEY).agg(
            F.collect_list(F.struct("first", "last")).alias("ranges"))
        known = F.exists("ranges", lambda r: F.col("topic_offset").between(r["first"], r["last"]))
        return (_with_block(distinct_records(records)).join(seen, _BLOCK_KEY, "left")
                .where(~F.coalesce(known, F.lit(False))).select(*records.columns))

    def enter(self, records: DataFrame, batch_id: int) -> None:
        """Add the positions of the batch, once its records are handled."""
        offset = F.col("topic_offset")
        added = _with_block(records.select(*RECORD_POSITION)).select(
            *_BLOCK_KEY, offset.alias("first"), offset.alias("last"))
        self.seen.write(merge_ranges(self.seen.before(records.sparkSession, batch_id).unionByName(added)), batch_id)


def _with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.floor(F.col("topic_offset") / BLOCK))
