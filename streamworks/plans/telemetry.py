"""Vehicle telemetry analyses: readings, enrichment, alerts, summaries and window jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.operators import records, telemetry as T
from streamworks.operators.sequence import CHUNK
from streamworks.session import materialize, use_utc
from streamworks.sources.tables import read_table


def _dimensions(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "fleet"), read_table(spark, tables_dir, "car_models"),
            read_table(spark, tables_dir, "car_colors"))


def _cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars with driver, brand, model and colour, stored: the planner then knows their size and can broadcast them."""
    return materialize(T.car_dimension(*_dimensions(spark, tables_dir)))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the landed readings topic into one typed reading per distinct record."""
    use_utc(spark)
    return T.distinct_readings(read_table(spark, tables_dir, "sensor_feed"))


def topic_record_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings-topic records as position, broker time and payload text."""
    use_utc(spark)
    return records.record_view(read_table(spark, tables_dir, "sensor_feed"))


def expected_gear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable reading with the gear its speed implies."""
    return readings(spark, tables_dir).select(
        "topic_partition", "topic_offset", "speed", "gear",
        T.expected_gear("speed").alias("expected_gear"))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings joined to car, model and colour, with the expected gear."""
    return T.enrich_readings(readings(spark, tables_dir), _cars(spark, tables_dir))


def car_snapshot_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fleet row with brand, model and colour names looked up by id (NULL if unknown)."""
    return T.named_cars(*_dimensions(spark, tables_dir))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings that break a driving rule."""
    return T.detect_alerts(enriched(spark, tables_dir))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: alert count, White/Silver/Black alert counts, peak speed, rpm and gear."""
    return T.alert_summary(alerts(spark, tables_dir))


def alert_summary_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, alerts, alert rate and peak alert speed per brand and model."""
    return T.alert_summary_by_model(enriched(spark, tables_dir))


def driver_alert_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten drivers with the most alerts."""
    return T.driver_ranking(alerts(spark, tables_dir), 10)


def _sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages over 10-second windows sliding by one second, each with its chunk of time.

    Every enriched reading has a car. Saying so lets Spark shuffle the readings
    once for both sides of a join on it.
    """
    windows = T.sliding_averages(enriched(spark, tables_dir), "10 seconds", "1 second")
    return windows.where(F.col("car_id").isNotNull())


def window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-car averages over 10-second windows sliding by one second."""
    return _sliding_windows(spark, tables_dir).drop(CHUNK)


def tumbling_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-car averages over fixed one-minute windows."""
    return T.window_averages(enriched(spark, tables_dir), "1 minute", None)


def previous_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 10-second window with the averages of the car's previous window."""
    return T.with_previous_window(_sliding_windows(spark, tables_dir))


def window_recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car's 10-second windows numbered from newest to oldest."""
    return T.window_recency(_sliding_windows(spark, tables_dir))


def anomaly_rate_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each brand and model's 10-second windows that are jump anomalies."""
    cars = T.car_dimension(*_dimensions(spark, tables_dir))
    return T.anomaly_rate_by_model(previous_window(spark, tables_dir), cars)


def jump_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second windows whose averages jump above the car's previous window."""
    return T.filter_jumps(previous_window(spark, tables_dir))


def window_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each window jump as one JSON object to the anomaly topic; return them decoded."""
    from streamworks.session import run_dir
    from streamworks.sources.topics import TopicFolder, publish_batch
    from streamworks.streaming.telemetry import decode_windows
    topic = TopicFolder(f"{run_dir(spark, 'window_anomalies')}/topics/anomaly-alerts")
    values = records.encode_json(jump_windows(spark, tables_dir)).select("value", "car_id")
    publish_batch(values, "anomaly-alerts", topic, key="car_id")
    return decode_windows(topic.read(spark))


def daily_window_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump detection over two-day windows advancing by one day."""
    windows = materialize(T.window_averages(enriched(spark, tables_dir), "2 days", "1 day"))
    return T.filter_jumps(T.with_previous_window(windows, chunk_seconds=64 * 86400))


def quarantined_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading records that yield no enriched reading, with the first reason."""
    use_utc(spark)
    distinct = records.distinct_records(read_table(spark, tables_dir, "sensor_feed"))
    return T.quarantine_reasons(distinct, *_dimensions(spark, tables_dir))


def sensor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records that cannot be enriched to their own quarantine table; return it."""
    from streamworks.jobs.reports import read_side_table, write_side_table
    from streamworks.session import run_dir
    path = f"{run_dir(spark, 'sensor_quarantine')}/sensor_quarantine"
    quarantined = quarantined_records(spark, tables_dir)
    write_side_table(quarantined, path)
    return read_side_table(spark, path, quarantined.columns)


def late_reading_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than 10 seconds behind the newest event time published before them."""
    use_utc(spark)
    feed = records.distinct_records(read_table(spark, tables_dir, "sensor_feed"))
    return T.late_readings(T.decode_readings(feed, keep=("publish_ts",)), 10)


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that the stream published without readings that came too late, with corrected averages."""
    use_utc(spark)
    feed = records.distinct_records(read_table(spark, tables_dir, "sensor_feed"))
    return T.late_window_corrections(materialize(T.enrich_readings(
        T.decode_readings(feed, keep=("publish_ts",)), _cars(spark, tables_dir), keep=("publish_ts",))))


def car_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car's drives, parted by pauses of more than half an hour, with top speed and alerts."""
    return T.car_drives(readings(spark, tables_dir))


def car_dimension_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store models, colours and cars as replaceable snapshots; return the stored cars named.

    Each snapshot replaces any earlier one of the same name; the returned cars
    are read back from the snapshots.
    """
    from streamworks.jobs.landing import read_snapshot, write_snapshot
    from streamworks.schemas import CAR_COLORS, CAR_MODELS, FLEET
    from streamworks.session import run_dir
    base = run_dir(spark, "car_dimension_snapshot")
    fleet, models, colors = _dimensions(spark, tables_dir)
    for name, df in (("car_models", models), ("car_colors", colors), ("fleet", fleet)):
        write_snapshot(df, f"{base}/{name}")
    stored = (read_snapshot(spark, f"{base}/fleet", FLEET),
              read_snapshot(spark, f"{base}/car_models", CAR_MODELS),
              read_snapshot(spark, f"{base}/car_colors", CAR_COLORS))
    return T.named_cars(*stored)


def reading_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings encoded as JSON messages and decoded back."""
    from streamworks.schemas import ENRICHED_READING
    encoded = records.encode_json(enriched(spark, tables_dir)).select("value")
    return records.decode_json(encoded, ENRICHED_READING)


def driver_speeding_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's longest run of readings that break a driving rule."""
    return T.longest_alert_streaks(materialize(T.alert_moments(enriched(spark, tables_dir))))


def reading_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how late readings reach the topic, to choose the stream's lateness allowance."""
    use_utc(spark)
    records_once = records.distinct_records(read_table(spark, tables_dir, "sensor_feed"))
    return T.delay_profile(T.decode_readings(records_once, keep=("publish_ts",)))


# --- Result statements in SQL (DuckDB) -------------------------------------------------

_JSON_OBJECT = ("CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' "
                "THEN payload::JSON END")


def _json_int(field: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS {sql_type}) END")


def _json_text(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '$.{field}') END")


#: Distinct readings-topic records decoded into typed readings.
READINGS_SQL = f"""
SELECT topic_partition, topic_offset,
  {_json_text('event_id')} AS event_id,
  timezone('UTC', COALESCE(
    try_strptime({_json_text('event_time')}, '%Y-%m-%dT%H:%M:%S.%gZ'),
    try_strptime({_json_text('event_time')}, '%Y-%m-%d %H:%M:%S'))) AS event_time,
  {_json_int('car_id', 'BIGINT')} AS car_id,
  {_json_int('speed')} AS speed,
  {_json_int('rpm')} AS rpm,
  {_json_int('gear')} AS gear
FROM (
  SELECT topic_partition, topic_offset, {_JSON_OBJECT} AS j
  FROM (SELECT DISTINCT ON (topic, topic_partition, topic_offset) * FROM sensor_feed)
)
"""

EXPECTED_GEAR_SQL = f"""
SELECT topic_partition, topic_offset, speed, gear,
  CAST(ceil(speed / 30.0) AS INTEGER) AS expected_gear
FROM ({READINGS_SQL})
"""

TOPIC_RECORD_VIEW_SQL = """
SELECT DISTINCT ON (topic, topic_partition, topic_offset)
  topic, topic_partition, topic_offset, publish_ts AS record_time, payload AS value
FROM sensor_feed
"""

#: Readings joined to car, model and colour, with the expected gear.
ENRICHED_SQL = f"""
SELECT r.event_id, r.event_time, r.car_id, f.driver_id, m.car_brand, m.car_model,
  c.color_name, r.speed, r.rpm, r.gear, CAST(ceil(r.speed / 30.0) AS INTEGER) AS expected_gear
FROM ({READINGS_SQL}) r
JOIN fleet f ON r.car_id = f.car_id
JOIN car_models m ON f.model_id = m.model_id
JOIN car_colors c ON f.color_id = c.color_id
"""

CAR_SNAPSHOT_VIEW_SQL = """
SELECT f.car_id, f.driver_id, f.model_id, f.color_id, m.car_brand, m.car_model, c.color_name
FROM fleet f
LEFT JOIN car_models m ON f.model_id = m.model_id
LEFT JOIN car_colors c ON f.color_id = c.color_id
"""

ALERTS_SQL = f"""
SELECT * FROM ({ENRICHED_SQL})
WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000
"""

ALERT_SUMMARY_SQL = f"""
SELECT count(event_id) AS num_of_rows,
  count(CASE WHEN color_name = 'White' THEN 1 END) AS num_of_white,
  count(CASE WHEN color_name = 'Silver' THEN 1 END) AS num_of_silver,
  count(CASE WHEN color_name = 'Black' THEN 1 END) AS num_of_black,
  max(speed) AS max_speed, max(rpm) AS max_rpm, max(gear) AS max_gear
FROM ({ALERTS_SQL})
"""

ALERT_SUMMARY_BY_MODEL_SQL = f"""
SELECT car_brand, car_model, count(*) AS num_readings,
  count(CASE WHEN a THEN 1 END) AS num_alerts,
  count(CASE WHEN a THEN 1 END) / count(*) AS alert_rate,
  max(CASE WHEN a THEN speed END) AS max_speed
FROM (SELECT *, COALESCE(speed > 120 OR gear <> expected_gear OR rpm > 6000, false) AS a
      FROM ({ENRICHED_SQL}))
GROUP BY car_brand, car_model
"""

DRIVER_ALERT_RANKING_SQL = f"""
SELECT driver_id, num_alerts,
  CAST(row_number() OVER (ORDER BY num_alerts DESC, driver_id) AS INTEGER) AS rank_no
FROM (SELECT driver_id, count(*) AS num_alerts FROM ({ALERTS_SQL})
      WHERE driver_id IS NOT NULL GROUP BY driver_id)
ORDER BY num_alerts DESC, driver_id
LIMIT 10
"""


def _window_sql(size_s: int, slide_s: int) -> str:
    n = size_s // slide_s
    return f"""
SELECT car_id, to_timestamp(s) AS start, to_timestamp(s + {size_s}) AS "end",
  avg(gear) AS avg_gear, avg(speed) AS avg_speed, avg(rpm) AS avg_rpm
FROM (
  SELECT car_id, gear, speed, rpm,
    (floor(epoch_us(event_time) / 1000000)::BIGINT
     - (floor(epoch_us(event_time) / 1000000)::BIGINT % {slide_s}) - k * {slide_s}) AS s
  FROM ({ENRICHED_SQL}), range(0, {n}) AS t(k)
  WHERE event_time IS NOT NULL
)
GROUP BY car_id, s
"""


WINDOW_AVERAGES_SQL = _window_sql(10, 1)
TUMBLING_WINDOW_AVERAGES_SQL = _window_sql(60, 60)
DAILY_WINDOW_AVERAGES_SQL = _window_sql(2 * 86400, 86400)


def _previous_sql(windows_sql: str) -> str:
    return f"""
SELECT *,
  lag(avg_gear) OVER w AS last_avg_gear,
  lag(avg_speed) OVER w AS last_avg_speed,
  lag(avg_rpm) OVER w AS last_avg_rpm
FROM ({windows_sql})
WINDOW w AS (PARTITION BY car_id ORDER BY start)
"""


def _jumps_sql(previous_sql: str) -> str:
    return f"""
SELECT * FROM ({previous_sql})
WHERE avg_gear - last_avg_gear >= 1
  AND avg_speed / NULLIF(last_avg_speed, 0) - 1 >= 0.1
  AND avg_speed - last_avg_speed >= 30
  AND avg_rpm / NULLIF(last_avg_rpm, 0) - 1 >= 0.2
  AND avg_rpm - last_avg_rpm >= 500
"""


PREVIOUS_WINDOW_SQL = _previous_sql(WINDOW_AVERAGES_SQL)
WINDOW_ANOMALIES_SQL = _jumps_sql(PREVIOUS_WINDOW_SQL)
DAILY_WINDOW_ANOMALIES_SQL = _jumps_sql(_previous_sql(DAILY_WINDOW_AVERAGES_SQL))

WINDOW_RECENCY_RANK_SQL = f"""
SELECT car_id, start, "end",
  CAST(row_number() OVER (PARTITION BY car_id ORDER BY start DESC) AS INTEGER) AS recency
FROM ({WINDOW_AVERAGES_SQL})
"""

LATE_READING_DROPS_SQL = f"""
SELECT topic_partition, topic_offset, car_id, event_time, publish_ts, max_event_time_before,
  (epoch_us(max_event_time_before) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM (
  SELECT r.*, f.publish_ts,
    max(r.event_time) OVER (ORDER BY f.publish_ts, r.topic_partition, r.topic_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS max_event_time_before
  FROM ({READINGS_SQL}) r
  JOIN (SELECT DISTINCT ON (topic, topic_partition, topic_offset) * FROM sensor_feed) f
    USING (topic_partition, topic_offset)
  WHERE r.event_time IS NOT NULL
)
WHERE (epoch_us(max_event_time_before) - epoch_us(event_time)) / 1000000.0 > 10
"""

#: A reading is late for a window whose end plus ten seconds an earlier published reading has reached.
LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH timed AS (
  SELECT r.*, p.publish_ts
  FROM ({READINGS_SQL}) r
  JOIN (SELECT DISTINCT ON (topic, topic_partition, topic_offset) * FROM sensor_feed) p
    USING (topic_partition, topic_offset)
  JOIN fleet f ON r.car_id = f.car_id
  JOIN car_models m ON f.model_id = m.model_id
  JOIN car_colors c ON f.color_id = c.color_id
  WHERE r.event_time IS NOT NULL
), placed AS (
  SELECT *, to_timestamp(floor(epoch_us(event_time) / 1000000.0) - back) AS start
  FROM (SELECT *, max(event_time) OVER (ORDER BY publish_ts RANGE BETWEEN UNBOUNDED PRECEDING
                                        AND INTERVAL 1 MICROSECOND PRECEDING) AS clock FROM timed),
    range(10) AS b(back)
), judged AS (
  SELECT *, COALESCE(clock >= start + INTERVAL 20 SECOND, false) AS late FROM placed
)
SELECT car_id, start, count(*) FILTER (late) AS late_readings,
  avg(gear) FILTER (NOT late) AS published_avg_gear, avg(speed) FILTER (NOT late) AS published_avg_speed,
  avg(rpm) FILTER (NOT late) AS published_avg_rpm, avg(gear) AS avg_gear, avg(speed) AS avg_speed, avg(rpm) AS avg_rpm
FROM judged GROUP BY car_id, start HAVING bool_or(late)
"""

CAR_DRIVES_SQL = f"""
SELECT car_id, min(event_time) AS drive_start, max(event_time) AS drive_end, count(*) AS readings,
  max(speed) AS max_speed,
  count(*) FILTER (speed > 120 OR gear <> ceil(speed / 30.0) OR rpm > 6000) AS alerts
FROM (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY car_id ORDER BY event_time) AS drive
  FROM (
    SELECT *, COALESCE(event_time - lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time)
                       > INTERVAL 30 MINUTE, true) AS begins
    FROM ({READINGS_SQL}) WHERE car_id IS NOT NULL AND event_time IS NOT NULL
  )
) GROUP BY car_id, drive
"""

SENSOR_QUARANTINE_SQL = f"""
WITH rec AS (
  SELECT topic_partition, topic_offset, payload, {_JSON_OBJECT} AS j
  FROM (SELECT DISTINCT ON (topic, topic_partition, topic_offset) * FROM sensor_feed)
), dec AS (
  SELECT topic_partition, topic_offset, payload, j IS NOT NULL AS is_obj,
    {_json_int('car_id', 'BIGINT')} AS car_id
  FROM rec
), cars AS (
  SELECT f.car_id,
    bool_or(m.model_id IS NOT NULL) AS any_model,
    bool_or(m.model_id IS NOT NULL AND c.color_id IS NOT NULL) AS any_full
  FROM fleet f
  LEFT JOIN car_models m ON f.model_id = m.model_id
  LEFT JOIN car_colors c ON f.color_id = c.color_id
  GROUP BY f.car_id
)
SELECT topic_partition, topic_offset, reason, payload FROM (
  SELECT d.topic_partition, d.topic_offset, d.payload,
    CASE WHEN NOT d.is_obj THEN 'undecodable'
         WHEN d.car_id IS NULL THEN 'no_car'
         WHEN c.car_id IS NULL THEN 'unknown_car'
         WHEN NOT c.any_model THEN 'unknown_model'
         WHEN NOT c.any_full THEN 'unknown_color' END AS reason
  FROM dec d LEFT JOIN cars c ON d.car_id = c.car_id
) WHERE reason IS NOT NULL
"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, topic_partition, topic_offset)
  topic, topic_partition, topic_offset, publish_ts, payload
FROM sensor_feed
"""

ANOMALY_RATE_BY_MODEL_SQL = f"""
SELECT car_brand, car_model, count(*) AS num_windows,
  count(CASE WHEN jump THEN 1 END) AS num_anomalies,
  count(CASE WHEN jump THEN 1 END) / count(*) AS anomaly_rate
FROM (
  SELECT p.*, COALESCE(avg_gear - last_avg_gear >= 1
      AND avg_speed / NULLIF(last_avg_speed, 0) - 1 >= 0.1 AND avg_speed - last_avg_speed >= 30
      AND avg_rpm / NULLIF(last_avg_rpm, 0) - 1 >= 0.2 AND avg_rpm - last_avg_rpm >= 500,
      false) AS jump, c.car_brand, c.car_model
  FROM ({PREVIOUS_WINDOW_SQL}) p
  JOIN (SELECT DISTINCT f.car_id, m.car_brand, m.car_model FROM fleet f
        JOIN car_models m ON f.model_id = m.model_id
        JOIN car_colors c ON f.color_id = c.color_id) c ON p.car_id = c.car_id
)
GROUP BY car_brand, car_model
"""

#: Runs are numbered by the calm readings before them, calm readings first at equal times.
DRIVER_SPEEDING_STREAKS_SQL = f"""
SELECT driver_id, count(*) AS streak_length, min(event_time) AS streak_start,
  max(event_time) AS streak_end
FROM (
  SELECT *, sum(1 - alerting) OVER (PARTITION BY driver_id ORDER BY event_time, alerting
                                    ROWS UNBOUNDED PRECEDING) AS streak
  FROM (
    SELECT *, CASE WHEN speed > 120 OR gear <> expected_gear OR rpm > 6000 THEN 1 ELSE 0 END AS alerting
    FROM (SELECT DISTINCT * FROM ({ENRICHED_SQL}))
    WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
  )
) WHERE alerting = 1
GROUP BY driver_id, streak
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY count(*) DESC, min(event_time)) = 1
"""

#: Delay of every reading in seconds, with the day of its event.
READING_DELAYS_SQL = f"""
SELECT CAST(timezone('UTC', r.event_time) AS DATE) AS day,
  (epoch_us(p.publish_ts) - epoch_us(r.event_time)) / 1000000.0 AS delay
FROM ({READINGS_SQL}) r
JOIN (SELECT DISTINCT topic_partition, topic_offset, publish_ts FROM sensor_feed) p
  USING (topic_partition, topic_offset)
WHERE r.event_time IS NOT NULL
"""
