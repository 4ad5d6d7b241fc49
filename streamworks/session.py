"""Session helpers: UTC time, a shared work folder and sensible defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a job session should carry. Adaptive execution re-plans joins and
#: coalesces partitions at runtime and splits skewed join partitions, which
#: matters because a single car, coin or log host may carry a third of a feed.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "streamworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every feed in this library stores instants in UTC, and every date the
    jobs report (quote day, request folder, pickup hour) is a UTC calendar one.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store).
    Only when the setting is absent and the session runs in local mode does
    this create a private folder and register it, as tests do.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and lineage cuts "
            "need a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="streamworks-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``.

    Each run gets its own checkpoint and output locations, so two runs never
    resume each other's streams by accident.
    """
    path = f"{shared_dir(spark)}/streamworks/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, stateful processors).

    Deployments usually install the package on every node; this covers
    sessions where only the driver has it. The package is zipped once per
    Spark application and distributed with ``addPyFile``.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="streamworks-pkg-")
    archive = os.path.join(folder, "streamworks.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, name: str = "intermediate"):
    """Compute ``df`` once into a Parquet table under the shared folder and read it back.

    Used where one expensive intermediate feeds two branches of a plan (rows
    and a per-chunk summary joined back), so it is not computed twice. The
    table lives in the shared checkpoint folder, so losing an executor does
    not lose it; unlike an eager ``checkpoint()`` on an uncached plan, the
    data is computed once.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'materialized')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
