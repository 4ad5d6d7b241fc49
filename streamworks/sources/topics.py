"""Topics: a broker (Kafka) or a landed stand-in, both seen as the same record envelope.

Every job reads records as the *landed envelope*: ``topic``,
``topic_partition``, ``topic_offset``, ``publish_ts`` and ``payload`` (UTF-8
text). :func:`kafka_records` maps the Kafka source onto it; a folder of
Parquet files with those columns (as a consumer lands a topic) is read as is.
Publishing writes either to Kafka or to such a folder, so stages can be
chained through topics in both settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamworks.schemas import SENSOR_FEED
from streamworks.session import path_exists

#: Envelope of a record published by these jobs into a topic folder.
ENVELOPE = SENSOR_FEED


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: list[str] | str,
                  starting_offsets: str = "latest", stream: bool = True,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one or more Kafka topics and return the landed envelope.

    ``starting_offsets="earliest"`` replays a topic from its start; a
    checkpointed query then resumes from its committed offsets.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", names).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_envelope(reader.load())


def kafka_envelope(kafka: DataFrame) -> DataFrame:
    """Map Kafka source columns onto the landed envelope; the value is decoded as UTF-8."""
    return kafka.select(
        "topic", F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"), F.col("timestamp").alias("publish_ts"),
        F.col("value").cast("string").alias("payload"))


@dataclass
class TopicFolder:
    """A topic kept as a folder of Parquet envelope files.

    Stands in for a broker where none is reachable: Spark's file sink commits
    each micro-batch exactly once through its checkpoint, and the file source
    picks up new files in order of arrival.
    """

    path: str
    schema: StructType = field(default_factory=lambda: ENVELOPE)

    def create(self, spark: SparkSession) -> None:
        """Make the topic readable before its first record; an existing one stays as it is."""
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.path)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.path)


def as_envelope(values: DataFrame, topic: str, partition_by: str | None = None,
                partitions: int = 6) -> DataFrame:
    """Records for publishing: ``value`` text becomes the payload of ``topic``.

    The partition is a hash of ``partition_by`` (a key column) when given.
    Offsets and broker time are assigned by the sink, so they stay NULL here.
    """
    part = (F.pmod(F.hash(F.col(partition_by)), F.lit(partitions)) if partition_by
            else F.lit(0))
    return values.select(
        F.lit(topic).alias("topic"), part.cast("int").alias("topic_partition"),
        F.lit(None).cast("bigint").alias("topic_offset"),
        F.current_timestamp().alias("publish_ts"), F.col("value").alias("payload"))


def publish_stream(values: DataFrame, topic: str, checkpoint: str,
                   folder: TopicFolder | None = None, bootstrap_servers: str | None = None,
                   key: str | None = None, trigger: dict | None = None,
                   kafka_options: dict[str, str] | None = None):
    """Start a query appending each row's ``value`` to ``topic``.

    With ``bootstrap_servers`` the records go to Kafka (keyed by ``key`` when
    given), with producer settings such as ``kafka.acks`` or
    ``kafka.retries`` from ``kafka_options``; otherwise to ``folder``.
    Returns the started query.
    """
    if bootstrap_servers:
        cols = [F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic")]
        if key:
            cols.append(F.col(key).cast("string").cast("binary").alias("key"))
        writer = (values.select(*cols).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers))
        for name, value in (kafka_options or {}).items():
            writer = writer.option(name, value)
    else:
        if folder is None:
            raise ValueError("either bootstrap_servers or a topic folder is required")
        writer = (as_envelope(values, topic, key).writeStream.format("parquet")
                  .option("path", folder.path))
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def publish_batch(values: DataFrame, topic: str, folder: TopicFolder | None = None,
                  bootstrap_servers: str | None = None, key: str | None = None,
                  kafka_options: dict[str, str] | None = None, batch_id: int | None = None) -> None:
    """Publish a batch of ``value`` rows to ``topic`` (Kafka or a topic folder).

    With the ``batch_id`` of a stream, a topic folder takes the batch once: if
    it is complete there, a repeated batch adds nothing.
    ``kafka_options`` carries producer settings (``kafka.acks``,
    ``kafka.retries``, ``kafka.retry.backoff.ms``...) through to Kafka.
    """
    if bootstrap_servers:
        cols = [F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic")]
        if key:
            cols.append(F.col(key).cast("string").cast("binary").alias("key"))
        writer = (values.select(*cols).write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers))
        for name, value in (kafka_options or {}).items():
            writer = writer.option(name, value)
        writer.save()
        return
    if folder is None:
        raise ValueError("either bootstrap_servers or a topic folder is required")
    records = as_envelope(values, topic, key)
    if batch_id is None:
        records.write.mode("append").parquet(folder.path)
    elif not path_exists(values.sparkSession, f"{folder.path}/batch-{batch_id}/_SUCCESS"):
        records.write.mode("overwrite").parquet(f"{folder.path}/batch-{batch_id}")


def publish_routed(values: DataFrame, folder: TopicFolder | None = None,
                   bootstrap_servers: str | None = None) -> None:
    """Publish each row's ``value`` to the topic named in its ``topic`` column.

    Kafka routes on the column itself; a topic folder keeps one sub-folder
    per topic, replaced on a rerun.
    """
    if bootstrap_servers:
        (values.select(F.col("value").cast("binary").alias("value"), "topic").write
         .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
        return
    if folder is None:
        raise ValueError("either bootstrap_servers or a topic folder is required")
    (values.select("topic", F.lit(0).alias("topic_partition"),
                   F.lit(None).cast("bigint").alias("topic_offset"),
                   F.current_timestamp().alias("publish_ts"), F.col("value").alias("payload"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").parquet(folder.path))
