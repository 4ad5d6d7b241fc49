"""Streaming telemetry: enrichment, alerts, the running summary and window jumps.

The stages chain through topics as in production: readings are decoded and
enriched into the enriched topic; alerts and window anomalies read that
topic independently; the running summary reads the alerts topic. Every query
is checkpointed and every sink commits a micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.operators import records as Rec
from streamworks.operators import telemetry as T
from streamworks.schemas import ENRICHED_READING
from streamworks.sources.topics import TopicFolder, publish_batch, publish_stream
from streamworks.streaming.ledger import RecordLedger
from streamworks.streaming.runner import AVAILABLE_NOW, await_query, use_rocksdb_state
from streamworks.streaming.sinks import BatchTable
from streamworks.streaming.window_history import WITH_PREVIOUS, WindowHistory

#: Lateness allowance on event time for windowed averages.
LATENESS = "10 seconds"


def decode_enriched(topic_records: DataFrame) -> DataFrame:
    """Enriched readings back from the JSON payloads of the enriched topic."""
    decoded = Rec.decode_json(topic_records.select(F.col("payload").alias("value")),
                              ENRICHED_READING)
    return decoded.drop("value")


def run_enrichment(spark: SparkSession, records: DataFrame, fleet: DataFrame,
                   models: DataFrame, colors: DataFrame, enriched_topic: TopicFolder,
                   checkpoint: str, trigger: dict | None = None, topic: str = "samples-enriched",
                   bootstrap_servers: str | None = None):
    """Publish every enriched reading as one JSON object to the enriched topic.

    Redelivered records are dropped, however late a first delivery or its
    repeat comes: the handled positions are kept beside the checkpoint as
    ranges of offsets. A topic folder takes each micro-batch once; Kafka may get one again after a failure.
    """
    cars = T.car_dimension(fleet, models, colors)
    ledger = RecordLedger(f"{checkpoint.rstrip('/')}-seen")
    ledger.create(spark)
    if not bootstrap_servers:
        enriched_topic.create(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Once the cars are counted, the planner knows their size and can broadcast them.
        known = cars.persist()
        try:
            known.count()
            readings = T.decode_readings(ledger.new_records(batch, batch_id))
            publish_batch(Rec.encode_json(T.enrich_readings(readings, known)).select("value", "car_id"), topic,
                          enriched_topic, bootstrap_servers, key="car_id", batch_id=batch_id)
        finally:
            known.unpersist()
        ledger.enter(batch, batch_id)

    return (records.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def run_alerts(spark: SparkSession, enriched_records: DataFrame, alerts_topic: TopicFolder,
               checkpoint: str, trigger: dict | None = None, topic: str = "alert-data",
               bootstrap_servers: str | None = None):
    """Read the enriched topic and publish each alert as one JSON object."""
    alerts = T.detect_alerts(decode_enriched(enriched_records))
    values = Rec.encode_json(alerts).select("value", "car_id")
    return publish_stream(values, topic, checkpoint, alerts_topic, bootstrap_servers,
                          key="car_id", trigger=trigger or AVAILABLE_NOW)


def run_running_summary(spark: SparkSession, alerts: DataFrame, sink: BatchTable,
                        checkpoint: str, trigger: dict | None = None):
    """Keep the alert summary up to date; each trigger appends the updated row.

    An unwindowed streaming aggregate in update mode: its state is one row, and
    counts and maxima only grow. Production runs use a one-minute trigger.
    """
    use_rocksdb_state(spark)
    summary = alerts.agg(*T.summary_columns())
    return (summary.writeStream.outputMode("update").foreachBatch(sink.write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


#: Payload of the drain record: no car, an event time far in the future.
DRAIN_PAYLOAD = '{"event_time":"9999-12-31T00:00:00.000000+00:00"}'


def publish_drain_record(spark: SparkSession, drain_topic: TopicFolder) -> None:
    """Publish the drain record to ``drain_topic``.

    Read together with the enriched topic, it moves the event time past every
    open window at the end of a bounded replay, so all windows close. It decodes to a reading without a car and never reaches the
    output; after it, the stream accepts no more data.
    """
    publish_batch(spark.createDataFrame([(DRAIN_PAYLOAD,)], "value string"), "drain",
                  drain_topic)


def run_window_anomalies(spark: SparkSession, enriched_records: DataFrame,
                         anomaly_topic: TopicFolder, checkpoint: str,
                         trigger: dict | None = None, size: str = "10 seconds",
                         slide: str = "1 second", lateness: str = LATENESS,
                         bootstrap_servers: str | None = None):
    """Detect window jumps on the enriched topic and publish each anomaly as JSON.

    Windows are compared once, on closing, with the car's previous window even
    when that closed in an earlier micro-batch. A window closes when a reading
    comes whose time lies ``lateness`` past its end; readings that come later are
    left out of it. Readings of open windows and the last windows are kept beside
    the checkpoint. A topic folder takes each micro-batch once; Kafka may get one
    again after a failure.
    """
    history = WindowHistory(f"{checkpoint.rstrip('/')}-last-windows", size, slide, lateness)
    history.create(spark)
    if not bootstrap_servers:
        anomaly_topic.create(spark)

    def publish(readings: DataFrame, batch_id: int) -> None:
        history.jumps(readings, batch_id, lambda jumps: publish_batch(
            Rec.encode_json(jumps).select("value", "car_id"), "anomaly-alerts", anomaly_topic,
            bootstrap_servers, key="car_id", batch_id=batch_id))

    return (decode_enriched(enriched_records).writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def decode_windows(topic_records: DataFrame) -> DataFrame:
    """Anomalous windows back from the JSON payloads of the anomaly topic."""
    decoded = Rec.decode_json(topic_records.select(F.col("payload").alias("value")),
                              WITH_PREVIOUS)
    return decoded.drop("value")
