"""Landing raw records as JSON lines in date folders, and replaceable snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamworks.operators.records import JSON_TIMESTAMP_FORMAT


def land_json(df: DataFrame, root: str, partition: str) -> None:
    """Write JSON lines partitioned by ``partition``.

    Dynamic partition overwrite replaces exactly the partitions present in
    ``df``: rewriting a run's folder replaces it instead of duplicating rows,
    and other folders stay untouched.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .partitionBy(partition).json(root))


def read_landed_json(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read landed JSON lines back with a declared schema (partition column included)."""
    return (spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .json(root))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
