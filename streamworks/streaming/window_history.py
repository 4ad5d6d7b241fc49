"""Window jumps across micro-batches, from the readings of open windows.

A reading lies in many sliding windows, so the readings are kept from batch to
batch and not their windows. Each batch lists the windows that it closes in
tasks of bounded size, compares them there, and stores only those that jump or
that stand at the ends of a chunk of time. A busy car's windows are so split
over many tasks. Windows close in order of their end, so a car's last window of
the earlier batches comes before all of its windows in this one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from streamworks.operators import telemetry as T
from streamworks.operators.sequence import CHUNK
from streamworks.streaming.snapshots import Snapshots

WINDOW = StructType([StructField("car_id", LongType()), StructField("start", TimestampType()),
                     StructField("end", TimestampType())]
                    + [StructField(n, DoubleType()) for n in T.WINDOW_AVERAGES])
WITH_PREVIOUS = StructType(WINDOW.fields + [StructField(f"last_{n}", DoubleType()) for n in T.WINDOW_AVERAGES])
_MARKED = StructType(WITH_PREVIOUS.fields + [StructField("opens", BooleanType()), StructField("ends", BooleanType())])
_MEASURES = ("gear", "speed", "rpm")
_READING = StructType([StructField("car_id", LongType()), StructField("event_time", TimestampType())]
                      + [StructField(n, IntegerType()) for n in _MEASURES]
                      + [StructField(n, LongType()) for n in ("_first", "_last", CHUNK)])
#: Stands for the time before the first reading; earlier than every timestamp.
_NEVER = -2**62


def _newest(readings: DataFrame) -> int:
    newest = readings.agg(F.max(F.unix_micros("event_time"))).first()[0]
    return _NEVER if newest is None else newest


def _with_last(windows: DataFrame, order: Window, *more) -> DataFrame:
    return windows.select(*WINDOW.fieldNames(), *[F.lag(c).over(order).alias(f"last_{c}") for c in T.WINDOW_AVERAGES],
                          *more)


@dataclass
class WindowHistory:
    """The readings of open windows and each car's last closed window, kept under ``path``, a folder of one query."""

    path: str
    size: str
    slide: str
    lateness: str

    @property
    def _open(self) -> Snapshots:
        return Snapshots(f"{self.path}/open", _READING)

    @property
    def _last(self) -> Snapshots:
        return Snapshots(f"{self.path}/last", WINDOW)

    def create(self, spark: SparkSession) -> None:
        """Get ready for the first micro-batch; an existing history stays."""
        self._open.create(spark)
        self._last.create(spark)

    def _store(self, rows: DataFrame, name: str, schema: StructType) -> DataFrame:
        """Compute ``rows`` once, into a table that the next batch replaces."""
        rows.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{name}")
        return rows.sparkSession.read.schema(schema).parquet(f"{self.path}/{name}")

    def jumps(self, readings: DataFrame, batch_id: int, use: Callable[[DataFrame], None]) -> None:
        """Hand the windows that the batch closes and that jump above their car's previous one to ``use``."""
        spark = readings.sparkSession
        size, allowed = (pd.Timedelta(x) // pd.Timedelta(microseconds=1) for x in (self.size, self.lateness))
        # The newest reading always lies in an open window, so the open ones tell the time.
        earlier = self._open.before(spark, batch_id)
        placed = T.in_chunks(readings, ("event_time", *_MEASURES), self.size, self.slide)
        stored = self._store(earlier.unionByName(placed), "readings", _READING)
        closed_before, closed_now = _newest(earlier) - allowed, _newest(stored) - allowed

        marked = self._store(self._marked(stored, closed_before, closed_now), "windows", _MARKED)
        carried = self._last.before(spark, batch_id).select("*", F.lit(False).alias("opens"))
        ends = marked.where("opens OR ends").select(*carried.columns).unionByName(carried)
        firsts = _with_last(ends, Window.partitionBy("car_id").orderBy("start"), "opens").where("opens")
        compared = marked.where("NOT opens").select(*firsts.columns).unionByName(firsts)
        use(T.filter_jumps(compared.drop("opens")))

        last = ends.groupBy("car_id").agg(F.max_by(F.struct(*WINDOW.fieldNames()[1:]), "start").alias("w"))
        self._last.write(last.select("car_id", "w.*"), batch_id)
        self._open.write(stored.where(F.col("_last") + size > closed_now), batch_id)

    def _marked(self, stored: DataFrame, closed_before: int, closed_now: int) -> DataFrame:
        """The windows closed between two times that jump within their chunk of time, or that open or end it."""
        # Readings without a car move the time on but have no windows.
        listed = T.list_windows(stored.where(F.col("car_id").isNotNull()), _MEASURES, self.size, self.slide)
        end = F.unix_micros("end")
        closed = T.average_windows(listed.where((end > closed_before) & (end <= closed_now)))
        order = Window.partitionBy("car_id", CHUNK).orderBy("start")
        compared = _with_last(closed, order, F.lag("start").over(order).isNull().alias("opens"),
                              F.lead("start").over(order).isNull().alias("ends"))
        return compared.where(F.col("opens") | F.col("ends") | F.coalesce(T.jump_condition(), F.lit(False)))
