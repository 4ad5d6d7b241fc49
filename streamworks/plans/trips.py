"""Taxi trip analyses over the raw trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamworks.operators import trips as T
from streamworks.schemas import TRIP_FIELDS
from streamworks.session import use_utc
from streamworks.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trip_records")


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, time-featured trips that pass the validity rule."""
    return T.clean_trips(_raw(spark, tables_dir))


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips that fail the validity rule, with the first failed check."""
    return T.rejected_trips(_raw(spark, tables_dir))


def trip_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing trips to a quarantine table beside the clean output; return it."""
    from streamworks.jobs.reports import read_side_table, write_side_table
    from streamworks.session import run_dir
    path = f"{run_dir(spark, 'trip_rejects')}/trip_rejects"
    rejected = rejected_trips(spark, tables_dir)
    write_side_table(rejected, path)
    return read_side_table(spark, path, rejected.columns)


def trip_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trip renamed, typed and time-featured, without filtering."""
    return T.typed_trips(_raw(spark, tables_dir))


def trip_term_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with exactly one passenger, paid by cash."""
    return T.match_terms(_raw(spark, tables_dir))


def trip_first_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten term matches by pickup time, then the other fields in feed order."""
    order = ["lpep_pickup_datetime"] + [f for f in TRIP_FIELDS if f != "lpep_pickup_datetime"]
    return T.first_hits(T.match_terms(_raw(spark, tables_dir)), order, 10, [
        "vendorid", "lpep_pickup_datetime", "passenger_count", "payment_type",
        "trip_distance", "fare_amount", "tip_amount", "total_amount"])


def trip_vendor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vendors with most raw trips."""
    return T.top_buckets(_raw(spark, tables_dir), "vendorid", 10)


def trip_fare_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and mean fare for the ten largest payment types."""
    return T.top_buckets(_raw(spark, tables_dir), "payment_type", 10, metric="fare_amount")


def hourly_trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per weekday and pickup hour with mean distance and tip total."""
    return T.hourly_profile(clean_trips(spark, tables_dir))


def vendor_daily_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, revenue and mean distance per vendor and pickup date."""
    return T.vendor_daily_stats(_raw(spark, tables_dir))


def trip_raw_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips as index documents with a stable id per landed record."""
    return T.record_ids(_raw(spark, tables_dir))


def trip_fare_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the trips of the latest three days should have cost by earlier ones, to see odd charges."""
    return T.fare_estimates(_raw(spark, tables_dir))


def trip_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per pickup cell and hour with mean fare and tip."""
    return T.zone_profile(_raw(spark, tables_dir))


# --- Result statements in SQL (DuckDB) -------------------------------------------------

_RAW = ", ".join(TRIP_FIELDS)

#: Raw trips with typed values, the pickup time and the validity flag.
TYPED_TRIPS_SQL = f"""
SELECT *,
  (COALESCE(tpc > 0 AND tpc < 8, false) AND COALESCE(ttip >= 0 AND ttip < 30, false)
   AND COALESCE(tfare >= 1 AND tfare < 150, false) AND COALESCE(tdist > 0 AND tdist < 100, false))
  AS valid
FROM (
  SELECT {_RAW},
    CASE WHEN regexp_matches(trim(passenger_count), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS tpc,
    TRY_CAST(trim(tip_amount) AS DECIMAL(12,2)) AS ttip,
    TRY_CAST(trim(fare_amount) AS DECIMAL(12,2)) AS tfare,
    TRY_CAST(trim(total_amount) AS DECIMAL(12,2)) AS ttotal,
    TRY_CAST(trip_distance AS DOUBLE) AS tdist,
    TRY_CAST(pickup_longitude AS DOUBLE) AS tplon, TRY_CAST(pickup_latitude AS DOUBLE) AS tplat,
    TRY_CAST(dropoff_longitude AS DOUBLE) AS tdlon, TRY_CAST(dropoff_latitude AS DOUBLE) AS tdlat,
    try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup,
    try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff
  FROM trip_records
)
"""

_FEATURES = """hour(pickup) AS hourd, minute(pickup) AS minuted, CAST(second(pickup) AS INTEGER) AS secondd,
  dayofweek(pickup) + 1 AS dayofweek, dayname(pickup) AS week_day_full"""

CLEAN_TRIPS_SQL = f"""
SELECT vendorid, tplon AS pickup_longitude, tplat AS pickup_latitude,
  tdlon AS dropoff_longitude, tdlat AS dropoff_latitude, tpc AS passenger_count,
  tdist AS trip_distance, ttip AS tip_amount, ttotal AS total_amount, {_FEATURES}
FROM ({TYPED_TRIPS_SQL}) WHERE valid
"""

TRIP_REJECTS_SQL = f"""
SELECT CASE WHEN NOT COALESCE(tpc > 0 AND tpc < 8, false) THEN 'passenger_count'
            WHEN NOT COALESCE(ttip >= 0 AND ttip < 30, false) THEN 'tip_amount'
            WHEN NOT COALESCE(tfare >= 1 AND tfare < 150, false) THEN 'fare_amount'
            ELSE 'trip_distance' END AS reason, {_RAW}
FROM ({TYPED_TRIPS_SQL}) WHERE NOT valid
"""

TRIP_TYPED_SQL = f"""
SELECT vendorid, lpep_pickup_datetime AS pickup_datetime,
  lpep_dropoff_datetime AS dropoff_datetime, CAST(pickup AS DATE) AS trip_start_date,
  CAST(dropoff AS DATE) AS trip_end_date, passenger_count, tdist AS trip_distance,
  tplon AS pickup_longitude, tplat AS pickup_latitude, tdlon AS dropoff_longitude,
  tdlat AS dropoff_latitude, fare_amount, tip_amount, total_amount, payment_type AS PaymentType,
  {_FEATURES}
FROM ({TYPED_TRIPS_SQL})
"""

TRIP_TERM_SEARCH_SQL = f"""
SELECT {_RAW} FROM trip_records WHERE passenger_count = '1' AND payment_type = '2'
"""

TRIP_FIRST_HITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(
    ['lpep_pickup_datetime NULLS LAST'] +
    [f + ' NULLS LAST' for f in TRIP_FIELDS if f != 'lpep_pickup_datetime'])}) AS INTEGER) AS hit_no,
  vendorid, lpep_pickup_datetime, passenger_count, payment_type, trip_distance, fare_amount,
  tip_amount, total_amount
FROM ({TRIP_TERM_SEARCH_SQL})
QUALIFY hit_no <= 10
"""

TRIP_VENDOR_COUNTS_SQL = """
SELECT vendorid AS key, count(*) AS doc_count FROM trip_records
WHERE vendorid IS NOT NULL GROUP BY vendorid ORDER BY doc_count DESC, key LIMIT 10
"""

TRIP_FARE_BY_PAYMENT_SQL = """
SELECT payment_type AS key, count(*) AS doc_count, avg(TRY_CAST(fare_amount AS DOUBLE)) AS avg_fare
FROM trip_records WHERE payment_type IS NOT NULL
GROUP BY payment_type ORDER BY doc_count DESC, key LIMIT 10
"""

HOURLY_TRIP_PROFILE_SQL = f"""
SELECT dayofweek, hourd, week_day_full, count(*) AS trips, avg(trip_distance) AS avg_distance,
  CAST(sum(tip_amount) AS DECIMAL(22,2)) AS total_tips
FROM ({CLEAN_TRIPS_SQL}) WHERE dayofweek IS NOT NULL AND hourd IS NOT NULL
GROUP BY dayofweek, hourd, week_day_full
"""

VENDOR_DAILY_TRIP_STATS_SQL = f"""
SELECT vendorid, CAST(pickup AS DATE) AS pickup_date, count(*) AS trips,
  CAST(sum(ttotal) AS DECIMAL(22,2)) AS revenue, avg(tdist) AS avg_distance
FROM ({TYPED_TRIPS_SQL}) WHERE valid AND pickup IS NOT NULL
GROUP BY vendorid, CAST(pickup AS DATE)
"""

DISTINCT_TRIPS_SQL = f"SELECT DISTINCT {_RAW} FROM trip_records"

TRIP_ZONE_PROFILE_SQL = f"""
SELECT TRY_CAST(trim(pickup_longitude) AS DECIMAL(5,2)) AS cell_longitude,
  TRY_CAST(trim(pickup_latitude) AS DECIMAL(4,2)) AS cell_latitude, hour(pickup) AS hourd,
  count(*) AS trips, sum(tfare)::DOUBLE / count(*) AS mean_fare, sum(ttip)::DOUBLE / count(*) AS mean_tip
FROM ({TYPED_TRIPS_SQL})
WHERE valid AND pickup IS NOT NULL AND tplon BETWEEN -180 AND 180 AND tplat BETWEEN -90 AND 90
GROUP BY 1, 2, 3
"""

TRIP_FARE_ESTIMATE_SQL = f"""
WITH trips AS (
  SELECT *, CAST(pickup AS DATE) AS day, CAST(tfare AS DOUBLE) AS fare FROM ({TYPED_TRIPS_SQL})
  WHERE valid AND pickup IS NOT NULL
), border AS (
  SELECT min(day) AS since FROM (SELECT DISTINCT day FROM trips ORDER BY day DESC LIMIT 3)
), meter AS (
  SELECT regr_slope(fare, tdist) AS slope, regr_intercept(fare, tdist) AS start FROM trips, border WHERE day < since
)
SELECT lpep_pickup_datetime AS pickup_datetime, tdist AS trip_distance, tfare AS fare_amount,
  start + slope * tdist AS estimated_fare
FROM trips, border, meter WHERE day >= since
"""
