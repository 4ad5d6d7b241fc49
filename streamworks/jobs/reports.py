"""Side tables written beside a job's main output: quarantines and validation reports.

Each writer replaces its own table and never touches the data it reports on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_side_table(df: DataFrame, path: str) -> None:
    """Replace the side table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_side_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)
