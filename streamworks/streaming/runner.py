"""Starting, bounding and auditing streaming queries."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Trigger of a bounded run: process everything available, then stop.
AVAILABLE_NOW = {"availableNow": True}


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB, with changelog checkpointing.

    State then lives on local disk instead of the JVM heap and each commit
    uploads only the changes, which matters for per-record dedup state. The
    provider is fixed when a query first starts from a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                   "true")


def await_query(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a bounded query to finish and re-raise its failure, if any."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    if query.exception() is not None:
        raise query.exception()
    return query


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators or []:
            total += op.numRowsDroppedByWatermark or 0
    return total


def audited_batch(write, audit_path: str | None = None, name: str = "batch_audit"):
    """Wrap a ``foreachBatch`` writer and report the row count of each micro-batch.

    Rows are counted while the writer's first action passes over them, so the
    batch's plan runs once. The sinks of this library store nothing for a batch
    without rows. When ``audit_path`` is given, one row ``(batch_id, rows,
    written)`` per batch lands in its own partition there, so a replayed batch
    overwrites its audit row.
    """
    from pyspark.sql import Observation

    def run(df: DataFrame, batch_id: int) -> None:
        observation = Observation(name)
        write(df.observe(observation, F.count(F.lit(1)).alias("rows")), batch_id)
        if audit_path:
            rows = observation.get.get("rows", 0)
            (df.sparkSession.createDataFrame([(batch_id, rows, rows > 0)], "batch_id bigint, rows bigint, written boolean")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(audit_path))

    return run


@contextmanager
def state_partitions(spark, partitions: int | None = None):
    """Start streaming queries with ``partitions`` shuffle (and state) partitions.

    A stateful query fixes its partition count in its checkpoint when it
    first starts; a bounded replay with a fresh checkpoint sizes it to the
    cluster's parallelism instead of inheriting a batch-oriented setting.
    Each query copies the session settings when it starts, so the previous
    setting is restored afterwards without affecting running queries.
    """
    wanted = str(partitions or spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
