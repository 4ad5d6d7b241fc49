"""Analyses that run as bounded streaming jobs over landed tables.

Each function replays a landed table as a stream (``availableNow``), runs the
production streaming job with fresh checkpoints under the session's shared
folder, and returns what the job's sink holds afterwards.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.operators import fares as Fa
from streamworks.operators import quotes as Q
from streamworks.operators import records as Rec
from streamworks.operators import subscriptions as Su
from streamworks.operators import trips as Tr
from streamworks.schemas import BOT_ACTION, CLEAN_TRIPS, TRIP_FIELDS
from streamworks.session import run_dir, use_utc
from streamworks.sources.tables import read_table, read_table_stream
from streamworks.sources.topics import ENVELOPE, TopicFolder, publish_stream
from streamworks.streaming import loads as L
from streamworks.streaming import telemetry as ST
from streamworks.streaming.chain import ALERTS, ANOMALIES, ENRICHED, SUMMARY, TelemetryChain, catch_up, stop
from streamworks.streaming.runner import AVAILABLE_NOW, await_query, state_partitions
from streamworks.streaming.sinks import BatchTable, JdbcTable, UpsertLog, derby_memory


def bounded_replay(plan):
    """Run a replay plan with state partitions sized to the cluster (see ``state_partitions``)."""
    @functools.wraps(plan)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs):
        with state_partitions(spark):
            return plan(spark, tables_dir, *args, **kwargs)
    return run


def _dims(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "fleet"), read_table(spark, tables_dir, "car_models"),
            read_table(spark, tables_dir, "car_colors"))


def _empty_topic(spark: SparkSession, path: str) -> TopicFolder:
    topic = TopicFolder(path)
    topic.create(spark)
    return topic


def _position(*cols: str):
    return F.concat_ws("/", *[F.col(c).cast("string") for c in cols]).alias("record_id")


def _file_position():
    return F.concat_ws(":", F.col("_metadata.file_path"),
                       F.col("_metadata.row_index").cast("string")).alias("record_id")


# --- Telemetry chain ----------------------------------------------------------

def _enrich_into_topic(spark: SparkSession, tables_dir: str, base: str) -> TopicFolder:
    topic = TopicFolder(f"{base}/topics/samples-enriched")
    records = read_table_stream(spark, tables_dir, "sensor_feed")
    await_query(ST.run_enrichment(spark, records, *_dims(spark, tables_dir), topic,
                                  f"{base}/checkpoints/enrichment", AVAILABLE_NOW))
    return topic


@bounded_replay
def enriched_via_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the replayed readings topic into the enriched topic, then decode it."""
    use_utc(spark)
    base = run_dir(spark, "telemetry_enrichment")
    return ST.decode_enriched(_enrich_into_topic(spark, tables_dir, base).read(spark))


@bounded_replay
def alerts_via_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment and alert jobs chained through topics; the alerts topic decoded."""
    use_utc(spark)
    base = run_dir(spark, "telemetry_alerts")
    enriched = _enrich_into_topic(spark, tables_dir, base)
    alerts = TopicFolder(f"{base}/topics/alert-data")
    await_query(ST.run_alerts(spark, enriched.read_stream(spark), alerts, f"{base}/checkpoints/alerts"))
    return ST.decode_enriched(alerts.read(spark))


@bounded_replay
def running_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running alert summary's latest row after replaying the whole readings topic."""
    use_utc(spark)
    base = run_dir(spark, "running_alert_summary")
    enriched = _enrich_into_topic(spark, tables_dir, base)
    alerts = TopicFolder(f"{base}/topics/alert-data")
    await_query(ST.run_alerts(spark, enriched.read_stream(spark), alerts, f"{base}/checkpoints/alerts"))
    sink = BatchTable(f"{base}/tables/alert_summary")
    await_query(ST.run_running_summary(
        spark, ST.decode_enriched(alerts.read_stream(spark)), sink,
        f"{base}/checkpoints/summary", AVAILABLE_NOW))
    return sink.latest(spark)


def _anomalies_from(spark: SparkSession, enriched: TopicFolder, base: str) -> TopicFolder:
    drain = _empty_topic(spark, f"{base}/topics/drain")
    anomalies = TopicFolder(f"{base}/topics/anomaly-alerts")
    checkpoint = f"{base}/checkpoints/anomalies"

    def run() -> None:
        source = enriched.read_stream(spark).unionByName(drain.read_stream(spark))
        await_query(ST.run_window_anomalies(spark, source, anomalies, checkpoint))

    run()
    ST.publish_drain_record(spark, drain)
    run()
    return anomalies


@bounded_replay
def stream_window_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window jumps detected continuously on the enriched topic, drained at the end."""
    use_utc(spark)
    base = run_dir(spark, "stream_window_anomalies")
    enriched = _enrich_into_topic(spark, tables_dir, base)
    return ST.decode_windows(_anomalies_from(spark, enriched, base).read(spark))


@bounded_replay
def telemetry_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all telemetry jobs side by side on the readings topic; report each one's output.

    Returns one row per job with the records it produced. At the end of the
    feed a drain record closes the windows that are still open.
    """
    use_utc(spark)
    chain = TelemetryChain(spark, run_dir(spark, "telemetry_chain"))
    drain = _empty_topic(spark, f"{chain.root}/topics/drain")
    jobs = chain.start(read_table_stream(spark, tables_dir, "sensor_feed"), *_dims(spark, tables_dir),
                       trigger={"processingTime": "0 seconds"}, drain=drain)
    try:
        catch_up(jobs)
        ST.publish_drain_record(spark, drain)
        catch_up(jobs)
    finally:
        stop(jobs)
    outputs = {name: chain.topic(name).read(spark) for name in (ENRICHED, ALERTS, ANOMALIES)}
    outputs[SUMMARY] = chain.summary.latest(spark)
    counts = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("stage"), "records")
              for name, df in outputs.items()]
    return functools.reduce(DataFrame.unionByName, counts)


# --- De-duplication streams ---------------------------------------------------

@bounded_replay
def sensor_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings stream with redelivered records dropped."""
    use_utc(spark)
    base = run_dir(spark, "sensor_feed_dedup")
    path = f"{base}/tables/sensor_records"
    await_query(L.dedup_records(read_table_stream(spark, tables_dir, "sensor_feed"), path,
                                f"{base}/checkpoints/dedup"))
    return spark.read.parquet(path).select(*ENVELOPE.fieldNames())


@bounded_replay
def trip_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip feed with re-polled copies removed as it streams in."""
    base = run_dir(spark, "trip_feed_dedup")
    path = f"{base}/tables/trips"
    raw = read_table_stream(spark, tables_dir, "trip_records")
    await_query(L.dedup_rows(raw, TRIP_FIELDS, path, f"{base}/checkpoints/dedup"))
    return spark.read.parquet(path).select(*TRIP_FIELDS)


@bounded_replay
def coin_quote_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin quote once, from its first record, although the feed re-polls quotes."""
    use_utc(spark)
    base = run_dir(spark, "coin_quote_dedup")
    sink = UpsertLog(f"{base}/tables/quotes", ["currency", "timestamp"], lowest="topic_offset")
    await_query(L.dedup_quotes(read_table_stream(spark, tables_dir, "coin_feed"), sink,
                               f"{base}/checkpoints/dedup"))
    return sink.current(spark).select("currency", "timestamp", "price", "topic_offset")


# --- Database loads -------------------------------------------------------------

def _jdbc(job: str) -> JdbcTable:
    url, props = derby_memory(job)
    return JdbcTable(url, job.upper(), props)


@bounded_replay
def coin_quotes_to_db(spark: SparkSession, tables_dir: str,
                      topics: tuple[str, ...] = ("crypto_aurorium",)) -> DataFrame:
    """One coin's quotes loaded into the quotes table by date, each record once."""
    use_utc(spark)
    base = run_dir(spark, "coin_quotes_to_db")
    table = _jdbc(f"quotes_{base.rsplit('/', 1)[-1]}")
    feed = Q.select_topics(read_table_stream(spark, tables_dir, "coin_feed"), topics)
    rows = Q.normalize_quotes(feed).select(_position("topic", "topic_offset"), "currency",
                                           "dates", "price", "volume", "market_cap")
    await_query(L.load_jdbc(rows, table, f"{base}/checkpoints/load", audit_path=f"{base}/audit"))
    return table.content(spark, ["currency", "dates", "price", "volume", "market_cap"])


@bounded_replay
def subscription_action_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock bot's actions appended to the actions table, each record once."""
    use_utc(spark)
    base = run_dir(spark, "subscription_action_load")
    table = _jdbc(f"actions_{base.rsplit('/', 1)[-1]}")
    log = read_table_stream(spark, tables_dir, "user_actions")
    actions = log.select(_file_position(), "user_id", "name", "action",
                         Su.action_time("action_time").alias("action_ts"), "subscribe")
    await_query(L.load_jdbc(actions, table, f"{base}/checkpoints/load"))
    return table.content(spark, ["user_id", "name", "action", "action_ts", "subscribe"])


@bounded_replay
def latest_user_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest action or actions, read from the actions table in the database.

    The action log is first loaded into the actions table (as the bot's
    consumer does); the table is then read back over JDBC, split into
    parallel reads on ``user_id``.
    """
    use_utc(spark)
    base = run_dir(spark, "latest_user_action")
    table = _jdbc(f"actions_{base.rsplit('/', 1)[-1]}")
    log = read_table_stream(spark, tables_dir, "user_actions")
    actions = log.select(_file_position(), "user_id", "name", "action",
                         Su.action_time("action_time").alias("action_ts"), "subscribe")
    await_query(L.load_jdbc(actions, table, f"{base}/checkpoints/load"))
    from streamworks.sources.jdbc import read_jdbc
    stored = read_jdbc(spark, table.url, table.table, table.properties,
                       partition_column="user_id", num_partitions=4)
    return Su.latest_actions(stored)


@bounded_replay
def trip_clean_to_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips loaded into the trips table, safe under replayed micro-batches."""
    use_utc(spark)
    base = run_dir(spark, "trip_clean_to_db")
    table = _jdbc(f"trips_{base.rsplit('/', 1)[-1]}")
    raw = read_table_stream(spark, tables_dir, "trip_records")
    clean = Tr.clean_trips(raw.select(_file_position(), *TRIP_FIELDS), keep=["record_id"])
    await_query(L.load_jdbc(clean, table, f"{base}/checkpoints/load"))
    return table.content(spark, CLEAN_TRIPS.fieldNames())


# --- File sinks -------------------------------------------------------------------

@bounded_replay
def trip_clean_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips appended as Parquet partitioned by vendor, read back with the declared schema."""
    use_utc(spark)
    base = run_dir(spark, "trip_clean_files")
    path = f"{base}/tables/clean_trips"
    raw = read_table_stream(spark, tables_dir, "trip_records")
    await_query(L.clean_trip_files(raw, path, f"{base}/checkpoints/clean"))
    return L.read_clean_trips(spark, path)


# --- Index and document loads ----------------------------------------------------

@bounded_replay
def trip_raw_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip feed replayed from its start into the trip index, one document per record."""
    base = run_dir(spark, "trip_raw_index")
    index = UpsertLog(f"{base}/index/trips", ["doc_id"])
    raw = read_table_stream(spark, tables_dir, "trip_records")
    docs = raw.select(_file_position(), *TRIP_FIELDS).withColumnRenamed("record_id", "doc_id")
    await_query(L.load_index(docs, index, f"{base}/checkpoints/index"))
    return index.current(spark).select("doc_id", *TRIP_FIELDS)


@bounded_replay
def coin_quotes_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four coin topics merged into one stream and indexed per record with exact quote time."""
    use_utc(spark)
    base = run_dir(spark, "coin_quotes_to_index")
    index = UpsertLog(f"{base}/index/quotes", ["doc_id"])
    feed = Q.select_topics(read_table_stream(spark, tables_dir, "coin_feed"), Q.INDEX_TOPICS)
    docs = Q.index_documents(Q.normalize_quotes(feed))
    await_query(L.load_index(docs, index, f"{base}/checkpoints/index"))
    return index.current(spark).select("doc_id", "currency", "timestamp", "price", "volume",
                                       "market_cap")


@bounded_replay
def fare_request_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful searches stored as stamped, active watched requests, upserted by request id.

    Searches and their responses are joined in batch (the bot answers a search
    before publishing it); the resulting requests are published to the
    requests topic, and a streaming job decodes that topic with a declared
    schema and upserts each request into the document store.
    """
    use_utc(spark)
    base = run_dir(spark, "fare_request_store")
    classified = Fa.classify_messages(read_table(spark, tables_dir, "chat_messages"))
    earliest = Fa.earliest_search_responses(
        Fa.response_status(read_table(spark, tables_dir, "offer_responses")))
    requests = Fa.new_requests(classified, earliest, F.lit(None).cast("timestamp")).drop(
        "current_ts", "version", "is_active")
    topic = TopicFolder(f"{base}/topics/requests")
    from streamworks.operators.records import encode_json
    from streamworks.sources.topics import publish_batch
    publish_batch(encode_json(requests).select("value", "request_id"), "requests", topic,
                  key="request_id")
    store = UpsertLog(f"{base}/documents/requests", ["request_id"])
    await_query(L.load_index(Fa.stamp_requests(topic.read_stream(spark)), store,
                             f"{base}/checkpoints/store"))
    return store.current(spark).select(*Fa.HISTORY_COLUMNS)


@bounded_replay
def feed_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each micro-batch of the coin feed as it is loaded; empty batches are skipped.

    The feed's quotes are appended per micro-batch to a batch-partitioned
    quotes table; the audit table holds one row per micro-batch.
    """
    use_utc(spark)
    base = run_dir(spark, "feed_batch_audit")
    sink = BatchTable(f"{base}/tables/quotes")
    audit = f"{base}/audit"
    quotes = Q.normalize_quotes(read_table_stream(spark, tables_dir, "coin_feed"))
    from streamworks.streaming.runner import audited_batch
    query = (quotes.writeStream.foreachBatch(audited_batch(sink.write, audit))
             .option("checkpointLocation", f"{base}/checkpoints/load")
             .trigger(**AVAILABLE_NOW).start())
    await_query(query)
    return spark.read.parquet(audit).select("batch_id", "rows", "written")


@bounded_replay
def subscription_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stock bot's commands to the actions topic and its replies to an outbox."""
    use_utc(spark)
    base = run_dir(spark, "subscription_events")
    messages = read_table_stream(spark, tables_dir, "stock_bot_messages")
    topic, outbox = TopicFolder(f"{base}/topics/stock"), TopicFolder(f"{base}/topics/stock-replies")
    for rows, target, name in ((Su.bot_actions(messages), topic, "stock"),
                               (Su.bot_replies(messages), outbox, "stock-replies")):
        await_query(publish_stream(Rec.encode_json(rows), name, f"{base}/checkpoints/{name}", target))
    published = topic.read(spark).select(F.col("payload").alias("value"))
    return Rec.decode_json(published, BOT_ACTION).drop("value")
