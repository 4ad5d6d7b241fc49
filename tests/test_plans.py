"""Physical plans: broadcasts where bounded, no needless shuffles, no Python in pure transforms."""

import pytest

from streamworks.operators import records
from streamworks.plans import telemetry, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_dimensions(spark, small_dir):
    plan = _plan(telemetry.enriched(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_clean_trips_do_not_shuffle(spark, small_dir):
    plan = _plan(trips.clean_trips(spark, small_dir))
    assert "Exchange" not in plan


def test_row_windows_are_split_by_time_chunk(spark, small_dir):
    import re
    plan = _plan(telemetry.previous_window(spark, small_dir))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    row_level = [s for s in specs if "start" in s and "RowFrame, -1, -1" in s]
    assert row_level and all("_chunk" in s.split("start")[0] for s in row_level), specs


def test_term_search_pushes_both_terms_to_the_scan(spark, small_dir):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(trips.trip_term_search(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(passenger_count,1)" in pushed and "EqualTo(payment_type,2)" in pushed, pushed


@pytest.fixture
def driving_dir(spark, tmp_path):
    """Tables of three cars whose readings are made up for the test."""
    payload = """concat('{"event_id":"', id, '","event_time":"2024-03-01 00:00:', lpad(id % 60, 2, '0'), '","car_id":',
                        id % 3, ',"speed":', id, ',"rpm":', id * 20, ',"gear":', id div 30, '}') AS payload"""
    tables = {
        "sensor_feed": spark.range(200).selectExpr("'t' AS topic", "0 AS topic_partition", "id AS topic_offset",
                                                   "timestamp '2024-03-01' AS publish_ts", payload),
        "fleet": spark.range(3).selectExpr("id AS car_id", "id AS driver_id", "1 AS model_id", "1 AS color_id"),
        "car_models": spark.sql("SELECT 1 AS model_id, 'B' AS car_brand, 'M' AS car_model"),
        "car_colors": spark.sql("SELECT 1 AS color_id, 'White' AS color_name")}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_readings_are_shuffled_once_for_their_windows(spark, driving_dir):
    windows = telemetry.previous_window(spark, driving_dir)
    assert len(windows.collect()) == 3 * 67
    assert "ReusedExchange" in _plan(windows).split("Initial Plan")[0]


def test_readings_are_not_shuffled_to_meet_a_short_list_of_cars(spark, driving_dir):
    joins = [line for line in _plan(telemetry.enriched(spark, driving_dir)).splitlines() if "Join" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]


def test_repeated_records_are_found_in_tasks_of_bounded_size(spark, driving_dir, monkeypatch):
    monkeypatch.setattr(records, "_TASK_RECORDS", 10)
    feed = spark.read.parquet(f"{driving_dir}/sensor_feed.parquet")
    found = records.distinct_records(feed.union(feed))
    assert found.rdd.getNumPartitions() == 40
    assert sorted(r.topic_offset for r in found.collect()) == list(range(200))
