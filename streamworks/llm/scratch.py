"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamworks.session import shared_dir, ship_package

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_removed(spark: SparkSession):
    """Queries inside remove their shuffle files when they end, so that disk holds one step's at a time."""
    before = spark.conf.get(_CLEAN_SHUFFLES)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)


class Scratch:
    """Tables that one run writes under ``spark.checkpoint.dir`` to cut its lineage.

    A saved table survives lost executors. Tables that a returned DataFrame
    still reads stay in the shared folder, whose owner expires them; the run
    removes those it no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/streamworks/{job}-{uuid.uuid4().hex}"
        self._count = 0
        ship_package(spark)

    def save(self, df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
        """``df``, computed once and read back; ``replaces`` is a saved table that is no longer needed."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        with _shuffle_files_removed(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        if replaces is not None:
            self._remove(replaces)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved._scratch_path = path
        return saved

    def _remove(self, saved: DataFrame) -> None:
        path = saved._scratch_path
        if not path.startswith(f"{self.root}/"):
            raise ValueError(f"{path} was not written by this run")
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
