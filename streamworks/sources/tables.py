"""Landed tables: one Parquet dataset per table inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamworks.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table: new files of the table become micro-batches.

    The table may be a single file ``<name>.parquet`` or a folder of part
    files under that name. A streaming read takes folders or patterns, so the
    path is a pattern that fits this one name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{table_path(tables_dir, name)[:-1]}[t]")
