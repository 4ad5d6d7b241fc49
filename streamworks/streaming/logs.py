"""Log shipping: follow log files into a topic, and copy the topic into text files.

Two checkpointed queries. The first watches a folder where log files appear
(rotated logs) and publishes every line as one record holding just that
line. The second reads the topic and writes each record as one line of text.
Both commit each micro-batch exactly once, so a restart neither loses nor
repeats lines.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streamworks.sources.topics import TopicFolder, publish_stream
from streamworks.streaming.runner import AVAILABLE_NOW


def publish_log_lines(spark: SparkSession, log_dir: str, topic: TopicFolder, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None,
                      bootstrap_servers: str | None = None, topic_name: str = "logs"):
    """Publish each line of each new log file in ``log_dir`` as one record."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(log_dir)
    return publish_stream(lines.select("value"), topic_name, checkpoint, topic,
                          bootstrap_servers, trigger=trigger or AVAILABLE_NOW)


def write_topic_lines(spark: SparkSession, topic: TopicFolder, out_dir: str, checkpoint: str,
                      trigger: dict | None = None):
    """Write each topic record's payload as one line of text under ``out_dir``."""
    lines = topic.read_stream(spark).select(F.col("payload").alias("value"))
    return (lines.writeStream.format("text").option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())
