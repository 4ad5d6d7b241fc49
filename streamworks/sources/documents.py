"""Document stores and search indexes read as tables.

A connector format (for example a document database or a search engine
connector) is read with its options; exported or landed documents (JSON
lines) are read from files. Both use a declared schema, so a missing field
is NULL rather than a changed type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, schema: StructType, path: str | None = None,
                   format: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Documents with a declared schema, from files at ``path`` or from a connector."""
    reader = spark.read.schema(schema).format(format)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()
