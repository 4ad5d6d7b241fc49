"""Tables that a stream carries from one micro-batch to the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


@dataclass
class Snapshots:
    """A table as the two latest micro-batches left it, in two folders under ``path``.

    A batch reads what the one before it wrote and writes beside that, so a
    repeated batch finds the same rows again. The folders belong to one query,
    like its checkpoint.
    """

    path: str
    schema: StructType

    def create(self, spark: SparkSession) -> None:
        """Make both folders readable before the first batch; existing ones stay."""
        for turn in (0, 1):
            spark.createDataFrame([], self._stored()).write.mode("ignore").parquet(self._folder(turn))

    def _stored(self) -> StructType:
        return StructType([*self.schema.fields, StructField("batch_id", LongType())])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id % 2}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that the batch before ``batch_id`` left; none before the first."""
        stored = spark.read.schema(self._stored()).parquet(self._folder(batch_id - 1))
        return stored.where(F.col("batch_id") == batch_id - 1).drop("batch_id")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").parquet(self._folder(batch_id)))
