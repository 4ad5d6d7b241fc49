"""The telemetry jobs side by side, linked through topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamworks.sources.topics import TopicFolder, kafka_records
from streamworks.streaming import telemetry as ST
from streamworks.streaming.sinks import BatchTable

ENRICHED, ALERTS, ANOMALIES = "samples-enriched", "alert-data", "anomaly-alerts"
SUMMARY = "alert-summary"


class TelemetryChain:
    """Where the chain keeps its topics, its summary and its checkpoints: folders under ``root``.

    With ``bootstrap_servers`` the topics are in Kafka, and only the summary and the checkpoints are there.
    """

    def __init__(self, spark: SparkSession, root: str, bootstrap_servers: str | None = None):
        self.spark, self.root, self.bootstrap_servers = spark, root.rstrip("/"), bootstrap_servers
        self.summary = BatchTable(f"{self.root}/tables/{SUMMARY}")

    def topic(self, name: str) -> TopicFolder:
        return TopicFolder(f"{self.root}/topics/{name}")

    def records(self, name: str) -> DataFrame:
        """A topic's records as a stream, from its start."""
        if self.bootstrap_servers:
            return kafka_records(self.spark, self.bootstrap_servers, name, starting_offsets="earliest")
        self.topic(name).create(self.spark)
        return self.topic(name).read_stream(self.spark)

    def start(self, readings: DataFrame, fleet: DataFrame, models: DataFrame, colors: DataFrame,
              trigger: dict | None = None, drain: TopicFolder | None = None) -> dict[str, StreamingQuery]:
        """Start every job at once; a record reaches each of them as soon as the job before has published it.

        ``readings`` is the stream of the readings topic. After a stop, starting
        with the same ``root`` goes on where each job was. A record in ``drain`` closes all windows.
        """
        trigger = trigger or {"processingTime": "10 seconds"}

        def checkpoint(name: str) -> str:
            return f"{self.root}/checkpoints/{name}"

        enriched = self.records(ENRICHED)
        timed = enriched.unionByName(drain.read_stream(self.spark)) if drain else enriched
        servers = self.bootstrap_servers
        return {
            ENRICHED: ST.run_enrichment(self.spark, readings, fleet, models, colors, self.topic(ENRICHED),
                                        checkpoint(ENRICHED), trigger, ENRICHED, servers),
            ALERTS: ST.run_alerts(self.spark, enriched, self.topic(ALERTS), checkpoint(ALERTS), trigger, ALERTS, servers),
            SUMMARY: ST.run_running_summary(self.spark, ST.decode_enriched(self.records(ALERTS)), self.summary,
                                            checkpoint(SUMMARY), trigger),
            ANOMALIES: ST.run_window_anomalies(self.spark, timed, self.topic(ANOMALIES), checkpoint(ANOMALIES), trigger,
                                               bootstrap_servers=servers),
        }


def watch(queries: dict[str, StreamingQuery], poll_seconds: float = 5) -> None:
    """Wait until a job ends, then stop the others; a job's failure is raised."""
    try:
        while all(q.isActive for q in queries.values()):
            for query in queries.values():
                query.awaitTermination(poll_seconds / len(queries))
    finally:
        stop(queries)


def catch_up(queries: dict[str, StreamingQuery]) -> None:
    """Wait until each job has handled what the jobs before it have published by now."""
    for query in queries.values():
        query.processAllAvailable()


def stop(queries: dict[str, StreamingQuery]) -> None:
    for query in queries.values():
        query.stop()
