"""Laws of the registered plans whose output has no fixed SQL statement."""

from pyspark.sql import functions as F

from streamworks.plans import fares, streams, telemetry
from streamworks.schemas import TRIP_FIELDS
from streamworks.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of_spark


def test_trip_index_has_one_stable_document_per_record(spark, small_dir):
    first = streams.trip_raw_index(spark, small_dir)
    second = streams.trip_raw_index(spark, small_dir)
    raw = read_table(spark, small_dir, "trip_records")
    assert first.count() == raw.count() == first.select("doc_id").distinct().count()
    assert sorted(first.collect()) == sorted(second.collect())
    assert rows_of_spark(first.select(*TRIP_FIELDS)) == rows_of_spark(raw)


def test_request_store_holds_one_stamped_row_per_request(spark, small_dir):
    stored = streams.fare_request_store(spark, small_dir)
    assert stored.count() == stored.select("request_id").distinct().count()
    assert stored.where("current_ts IS NULL").count() == 0
    assert_same(stored.drop("current_ts"), duck(small_dir), fares.NEW_FARE_REQUESTS_SQL)


def test_feed_audit_counts_every_record(spark, small_dir):
    audit = streams.feed_batch_audit(spark, small_dir)
    total = audit.agg(F.sum("rows")).first()[0]
    assert total == read_table(spark, small_dir, "coin_feed").count()
    assert audit.where("rows = 0 AND written").count() == 0


def test_chain_stages_agree_with_batch_plans(spark, small_dir):
    stages = {r.stage: r.records for r in streams.telemetry_chain(spark, small_dir).collect()}
    assert stages["samples-enriched"] == telemetry.enriched(spark, small_dir).count()
    assert stages["alert-data"] == telemetry.alerts(spark, small_dir).count()
    assert stages["anomaly-alerts"] == telemetry.jump_windows(spark, small_dir).count()
    assert stages["alert-summary"] == 1


def test_reading_json_round_trip_returns_the_input(spark, small_dir):
    back = telemetry.reading_json_roundtrip(spark, small_dir)
    assert rows_of_spark(back.drop("value")) == rows_of_spark(telemetry.enriched(spark, small_dir))
