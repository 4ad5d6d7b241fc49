"""Vehicle telemetry: decoding, enrichment, rule alerts, summaries and window jumps."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamworks.functions import utc_timestamp
from streamworks.functions.json import decode_fields
from streamworks.functions.parse import ISO_MILLIS_Z, PLAIN_SECONDS
from streamworks.operators.records import distinct_records
from streamworks.operators.sequence import (
    CHUNK,
    deal,
    latest_before,
    previous_values,
    rank_newest_first,
    running_max,
)
from streamworks.schemas import READING_FIELDS
from streamworks.session import materialize

#: Driving-rule defaults: speed and rpm limits, and km/h per expected gear.
MAX_SPEED = 120
MAX_RPM = 6000
GEAR_STEP = 30

#: Colours counted by the alert summary, compared exactly.
SUMMARY_COLOURS = ("White", "Silver", "Black")

#: Jump thresholds against the previous window: absolute gear rise, relative
#: and absolute speed rise, relative and absolute rpm rise.
JUMP_RULES = {
    "gear_rise": 1.0,
    "speed_ratio": 0.1,
    "speed_rise": 30.0,
    "rpm_ratio": 0.2,
    "rpm_rise": 500.0,
}

WINDOW_AVERAGES = ("avg_gear", "avg_speed", "avg_rpm")


def decode_readings(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings from topic records, keeping each record's position.

    A payload that is not a JSON object gives all-NULL fields and is kept.
    ``event_time`` is ISO-8601 with milliseconds and ``Z``, or a zoneless
    ``yyyy-MM-dd HH:mm:ss`` in UTC; any other text is NULL. ``keep`` names
    further envelope columns carried along.
    """
    position = ["topic_partition", "topic_offset", *keep]
    decoded = decode_fields(envelope, "payload", READING_FIELDS, position)
    return decoded.select(
        "topic_partition", "topic_offset", "event_id",
        utc_timestamp("event_time", ISO_MILLIS_Z, PLAIN_SECONDS).alias("event_time"),
        "car_id", "speed", "rpm", "gear", *keep)


def distinct_readings(envelope: DataFrame) -> DataFrame:
    """One decoded reading per distinct record position."""
    return decode_readings(distinct_records(envelope))


def expected_gear(speed: Column | str, step: int = GEAR_STEP) -> Column:
    """``ceil(speed / step)`` as an int, unclamped: speed 0 expects gear 0."""
    speed = F.col(speed) if isinstance(speed, str) else speed
    return F.ceil(speed / F.lit(float(step))).cast("int")


def with_expected_gear(readings: DataFrame, step: int = GEAR_STEP) -> DataFrame:
    return readings.withColumn("expected_gear", expected_gear("speed", step))


def car_dimension(fleet: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Cars with driver, brand, model and colour; cars with unknown model or colour drop out.

    The planner broadcasts models and colours, which are short lists.
    """
    return (fleet
            .join(models, "model_id", "inner")
            .join(colors, "color_id", "inner")
            .select("car_id", "driver_id", "car_brand", "car_model", "color_name"))


def named_cars(fleet: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Every fleet row with brand, model and colour names by id; unknown ids give NULL names."""
    return (fleet.join(models, "model_id", "left")
            .join(colors, "color_id", "left")
            .select("car_id", "driver_id", "model_id", "color_id", "car_brand", "car_model",
                    "color_name"))


def enrich_readings(readings: DataFrame, cars: DataFrame, step: int = GEAR_STEP,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Join readings to their cars and add ``expected_gear``; ``keep`` names further columns to carry along.

    Inner join: readings of unknown cars vanish and a car listed twice doubles
    its readings. The fleet side is broadcast by the planner while it is small;
    past that the join shuffles on ``car_id`` and adaptive execution splits the
    partition of a hot car.
    """
    return (readings.join(cars, "car_id", "inner")
            .select("event_id", "event_time", "car_id", "driver_id", "car_brand",
                    "car_model", "color_name", "speed", "rpm", "gear",
                    expected_gear("speed", step).alias("expected_gear"), *keep))


def alert_condition(max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM):
    """True when a rule is broken; NULL comparisons never count as broken."""
    return ((F.col("speed") > max_speed)
            | (F.col("gear") != F.col("expected_gear"))
            | (F.col("rpm") > max_rpm))


def detect_alerts(enriched: DataFrame, max_speed: int = MAX_SPEED,
                  max_rpm: int = MAX_RPM) -> DataFrame:
    """Enriched readings that break at least one driving rule, unchanged."""
    return enriched.where(alert_condition(max_speed, max_rpm))


def summary_columns(colours: Sequence[str] = SUMMARY_COLOURS):
    """Aggregate expressions of the alert summary."""
    counts = [F.count(F.when(F.col("color_name") == c, 1)).alias(f"num_of_{c.lower()}")
              for c in colours]
    return [F.count("event_id").alias("num_of_rows"), *counts,
            F.max("speed").alias("max_speed"), F.max("rpm").alias("max_rpm"),
            F.max("gear").alias("max_gear")]


def alert_summary(alerts: DataFrame, colours: Sequence[str] = SUMMARY_COLOURS) -> DataFrame:
    """Exactly one row: alert count, alerts per colour and peak speed, rpm and gear."""
    return alerts.agg(*summary_columns(colours))


def alert_summary_by_model(enriched: DataFrame, max_speed: int = MAX_SPEED,
                           max_rpm: int = MAX_RPM) -> DataFrame:
    """Readings, alerts, alert rate and peak alert speed per brand and model, in one pass."""
    is_alert = F.coalesce(alert_condition(max_speed, max_rpm), F.lit(False))
    return (enriched.groupBy("car_brand", "car_model")
            .agg(F.count(F.lit(1)).alias("num_readings"),
                 F.count(F.when(is_alert, 1)).alias("num_alerts"),
                 F.max(F.when(is_alert, F.col("speed"))).alias("max_speed"))
            .select("car_brand", "car_model", "num_readings", "num_alerts",
                    (F.col("num_alerts") / F.col("num_readings")).alias("alert_rate"),
                    "max_speed"))


def driver_ranking(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most alerts, ties by smaller driver id, numbered 1..k."""
    top = (alerts.where(F.col("driver_id").isNotNull())
           .groupBy("driver_id").agg(F.count(F.lit(1)).alias("num_alerts"))
           .orderBy(F.desc("num_alerts"), F.asc("driver_id")).limit(k))
    # At most k rows reach this window.
    position = F.row_number().over(Window.orderBy(F.desc("num_alerts"), F.asc("driver_id")))
    return top.select("driver_id", "num_alerts", position.cast("int").alias("rank_no"))


def window_averages(enriched: DataFrame, size: str = "10 seconds",
                    slide: str | None = "1 second") -> DataFrame:
    """Average gear, speed and rpm per car and event-time window.

    Windows are half-open ``[start, start + size)`` aligned to the epoch; with
    a slide each reading lands in ``size / slide`` windows. Grouping on
    ``(car_id, window)`` spreads a hot car over all its windows.
    """
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (enriched.where(F.col("event_time").isNotNull())
            .groupBy("car_id", window.alias("w"))
            .agg(F.avg("gear").alias("avg_gear"), F.avg("speed").alias("avg_speed"),
                 F.avg("rpm").alias("avg_rpm"))
            .select("car_id", F.col("w.start").alias("start"), F.col("w.end").alias("end"),
                    *WINDOW_AVERAGES))


def in_chunks(readings: DataFrame, columns: Sequence[str], size: str, slide: str,
              chunk_seconds: int = 3600) -> DataFrame:
    """Each timed reading with the starts of its first and last window, once per chunk of time that holds such starts.

    That is nearly always one chunk. Stored rows of this kind are the input of :func:`list_windows`.
    """
    span, step, chunk = _micros(size, slide, chunk_seconds)
    timed = readings.where(F.col("event_time").isNotNull()).select(
        "car_id", *columns, F.unix_micros("event_time").alias("_at")).selectExpr(
        "* EXCEPT (_at)", f"_at - {span} - pmod(_at - {span}, {step}) + {step} AS _first",
        f"_at - pmod(_at, {step}) AS _last")
    return timed.selectExpr("*", f"explode(sequence(_first - pmod(_first, {chunk}), _last - pmod(_last, {chunk}), "
                                 f"{chunk}L)) AS {CHUNK}")


def list_windows(stored: DataFrame, columns: Sequence[str], size: str, slide: str,
                 chunk_seconds: int = 3600) -> DataFrame:
    """One row ``(car_id, _chunk, start, end, *columns)`` per reading and window that holds it.

    Readings are shuffled before they are multiplied: each task lists the
    windows of its own. Grouping by car, chunk and window needs no further shuffle.
    """
    span, step, chunk = _micros(size, slide, chunk_seconds)
    starts = f"sequence(greatest(_first, {CHUNK}), least(_last, {CHUNK} + {chunk - step}), {step}L)"
    return deal(stored, "car_id", CHUNK).selectExpr(
        "car_id", CHUNK, *columns, f"explode({starts}) AS _start").select(
        "car_id", CHUNK, F.timestamp_micros("_start").alias("start"),
        F.timestamp_micros(F.col("_start") + span).alias("end"), *columns)


def _micros(size: str, slide: str, chunk_seconds: int) -> tuple[int, int, int]:
    """A window's size, its slide and a chunk in microseconds; the chunk is rounded up to whole slides."""
    span, step = (pd.Timedelta(x) // pd.Timedelta(microseconds=1) for x in (size, slide))
    return span, step, -(-chunk_seconds * 1_000_000 // step) * step


def _in_windows(readings: DataFrame, columns: Sequence[str], size: str, slide: str) -> DataFrame:
    return list_windows(materialize(in_chunks(readings, columns, size, slide)), columns, size, slide)


def average_windows(listed: DataFrame) -> DataFrame:
    """Averages of the windows that :func:`list_windows` lists, with each window's ``_chunk``."""
    return (listed.groupBy("car_id", CHUNK, "start", "end")
            .agg(F.avg("gear").alias("avg_gear"), F.avg("speed").alias("avg_speed"),
                 F.avg("rpm").alias("avg_rpm"))
            .select("car_id", "start", "end", *WINDOW_AVERAGES, CHUNK))


def sliding_averages(enriched: DataFrame, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """:func:`window_averages` of a table whose windows overlap much, with each window's ``_chunk``.

    Windows that keep this column need no shuffle to be compared or numbered
    in :func:`with_previous_window` and :func:`window_recency`.
    """
    return average_windows(_in_windows(enriched, ("gear", "speed", "rpm"), size, slide))


def with_previous_window(windows: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Attach the averages of each car's previous window as ``last_avg_*``."""
    return previous_values(windows, "car_id", "start", WINDOW_AVERAGES, "last_",
                           chunk_seconds)


def window_recency(windows: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Number each car's windows 1, 2, ... from the newest start."""
    kept = [c for c in windows.columns if c in ("car_id", "start", "end", CHUNK)]
    return rank_newest_first(windows.select(*kept), "car_id", "start", "recency", chunk_seconds)


def jump_condition(rules: dict[str, float] | None = None):
    """All five jump rules against the previous window, in double precision.

    A NULL or a zero divisor makes the rule false instead of raising.
    """
    r = {**JUMP_RULES, **(rules or {})}
    gear, speed, rpm = (F.col(c) for c in WINDOW_AVERAGES)
    last_gear, last_speed, last_rpm = (F.col("last_" + c) for c in WINDOW_AVERAGES)
    return ((gear - last_gear >= r["gear_rise"])
            & (F.try_divide(speed, last_speed) - 1 >= r["speed_ratio"])
            & (speed - last_speed >= r["speed_rise"])
            & (F.try_divide(rpm, last_rpm) - 1 >= r["rpm_ratio"])
            & (rpm - last_rpm >= r["rpm_rise"]))


def filter_jumps(with_previous: DataFrame, rules: dict[str, float] | None = None) -> DataFrame:
    """Windows whose averages jump above the previous window on every rule."""
    return with_previous.where(F.coalesce(jump_condition(rules), F.lit(False)))


def anomaly_rate_by_model(with_previous: DataFrame, cars: DataFrame,
                          rules: dict[str, float] | None = None) -> DataFrame:
    """Windows, jump anomalies and anomaly rate per car brand and model.

    ``cars`` maps car ids to brand and model (a car listed twice counts once
    per distinct model). Windows are counted per car before the join, so that
    it meets one row per car.
    """
    models = cars.select("car_id", "car_brand", "car_model").distinct()
    is_jump = F.coalesce(jump_condition(rules), F.lit(False))
    per_car = with_previous.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("num_windows"), F.count(F.when(is_jump, 1)).alias("num_anomalies"))
    return (per_car.join(models, "car_id", "inner")
            .groupBy("car_brand", "car_model")
            .agg(F.sum("num_windows").alias("num_windows"), F.sum("num_anomalies").alias("num_anomalies"))
            .withColumn("anomaly_rate", F.col("num_anomalies") / F.col("num_windows")))


def quarantine_reasons(records: DataFrame, fleet: DataFrame, models: DataFrame,
                       colors: DataFrame) -> DataFrame:
    """Records that yield no enriched reading, with the first reason that applies.

    ``records`` are distinct topic records with ``payload``. Reasons, in
    order: ``undecodable``, ``no_car``, ``unknown_car``, ``unknown_model``,
    ``unknown_color``. The fleet is reduced to one status row per car before
    the join, so the join never multiplies readings.
    """
    decoded = decode_fields(records, "payload", {"car_id": "bigint"},
                            ["topic_partition", "topic_offset", "payload"]).withColumnRenamed(
        "_is_object", "_object")
    known_models = models.select("model_id").distinct()
    known_colors = colors.select("color_id").distinct()
    fleet_flags = (fleet
                   .join(known_models.withColumn("_model_ok", F.lit(True)), "model_id", "left")
                   .join(known_colors.withColumn("_color_ok", F.lit(True)), "color_id", "left")
                   .groupBy("car_id")
                   .agg(F.max(F.coalesce("_model_ok", F.lit(False))).alias("any_model"),
                        F.max(F.coalesce(F.col("_model_ok") & F.col("_color_ok"), F.lit(False)))
                        .alias("any_full")))
    joined = decoded.join(fleet_flags, "car_id", "left")
    reason = (F.when(~F.col("_object"), "undecodable")
              .when(F.col("car_id").isNull(), "no_car")
              .when(F.col("any_model").isNull(), "unknown_car")
              .when(~F.col("any_model"), "unknown_model")
              .when(~F.col("any_full"), "unknown_color"))
    return (joined.select("topic_partition", "topic_offset", reason.alias("reason"), "payload")
            .where(F.col("reason").isNotNull()))


def late_readings(readings: DataFrame, allowance_seconds: int = 10) -> DataFrame:
    """Readings whose event time trails the newest event time published before them.

    A reading is behind the lateness allowance when its ``event_time`` is more
    than ``allowance_seconds`` older than the greatest ``event_time`` among the
    records published before it (by broker time, then partition and offset).
    These are the readings a watermark with that delay may discard.
    """
    timed = readings.where(F.col("event_time").isNotNull())
    behind = latest_before(timed, ["publish_ts", "topic_partition", "topic_offset"], "event_time",
                           "max_event_time_before")
    lag_s = (F.unix_micros("max_event_time_before") - F.unix_micros("event_time")) / F.lit(
        1_000_000.0)
    return (behind.withColumn("lateness_seconds", lag_s)
            .where(F.col("lateness_seconds") > allowance_seconds)
            .select("topic_partition", "topic_offset", "car_id", "event_time", "publish_ts",
                    "max_event_time_before", "lateness_seconds"))


def late_window_corrections(enriched: DataFrame, allowance_seconds: int = 10, size: str = "10 seconds",
                            slide: str = "1 second") -> DataFrame:
    """Windows that a stream closed before all their readings came, as published and corrected.

    ``enriched`` readings carry their ``publish_ts``. A window closes once a
    reading is published whose event time lies the allowance past the window's
    end; what is published after that is late for it. ``published_avg_*`` leave
    the late readings out, ``avg_*`` hold all.
    """
    timed = enriched.where(F.col("event_time").isNotNull())
    clock = latest_before(timed.groupBy("publish_ts").agg(F.max("event_time").alias("newest")),
                          ["publish_ts"], "newest", "clock").select("publish_ts", "clock")
    late = F.coalesce(F.col("clock") >= F.col("end") + F.make_dt_interval(secs=F.lit(allowance_seconds)), F.lit(False))
    averages = [F.avg(c).alias(f"avg_{c}") for c in ("gear", "speed", "rpm")]
    published = [F.avg(F.when(~F.col("late"), F.col(c))).alias(f"published_avg_{c}") for c in ("gear", "speed", "rpm")]
    return (_in_windows(timed.join(clock, "publish_ts"), ("clock", "gear", "speed", "rpm"), size, slide)
            .withColumn("late", late).groupBy("car_id", CHUNK, "start")
            .agg(F.count(F.when(F.col("late"), 1)).alias("late_readings"), *published, *averages)
            .where("late_readings > 0").drop(CHUNK))


def car_drives(readings: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Each car's drives: runs of readings without a pause of more than ``pause_seconds``.

    Readings of one car and time are summed up first; a busy car's times are
    then split over tasks.
    """
    known = with_expected_gear(readings.where(F.col("car_id").isNotNull() & F.col("event_time").isNotNull()))
    moments = materialize(known.groupBy("car_id", "event_time").agg(
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"),
        F.count(F.when(alert_condition(), 1)).alias("alerts")))
    pause = F.unix_micros("event_time") - F.unix_micros("last_event_time")
    begins = F.when(pause.isNull() | (pause > pause_seconds * 1_000_000), F.col("event_time"))
    marked = materialize(previous_values(moments, "car_id", "event_time", ["event_time"]).withColumn("begins", begins))
    return (running_max(marked, "car_id", "event_time", "begins", "drive_start").groupBy("car_id", "drive_start")
            .agg(F.max("event_time").alias("drive_end"), F.sum("readings").alias("readings"),
                 F.max("max_speed").alias("max_speed"), F.sum("alerts").alias("alerts")))


def alert_moments(enriched: DataFrame, max_speed: int = MAX_SPEED,
                  max_rpm: int = MAX_RPM) -> DataFrame:
    """Alerting readings per driver and moment; ``calm_time`` is set where a reading alerts not.

    Readings equal in every column count once.
    """
    alerting = F.coalesce(alert_condition(max_speed, max_rpm), F.lit(False))
    known = enriched.where(F.col("driver_id").isNotNull() & F.col("event_time").isNotNull())
    return (known.distinct().groupBy("driver_id", "event_time")
            .agg(F.count(F.when(alerting, 1)).alias("alerts"),
                 F.max(F.when(~alerting, F.col("event_time"))).alias("calm_time")))


def longest_alert_streaks(moments: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Each driver's longest run of alerting readings, ties by the earliest start.

    A run is the alerting readings that share their latest calm reading before
    them; at equal times the calm reading comes first.
    """
    marked = running_max(moments, "driver_id", "event_time", "calm_time", "_since", chunk_seconds)
    streaks = (marked.where("alerts > 0").groupBy("driver_id", "_since")
               .agg(F.sum("alerts").alias("streak_length"), F.min("event_time").alias("streak_start"),
                    F.max("event_time").alias("streak_end")))
    rank = F.struct("streak_length", -F.unix_micros("streak_start"))
    return (streaks.groupBy("driver_id")
            .agg(F.max_by(F.struct("streak_length", "streak_start", "streak_end"), rank).alias("s"))
            .select("driver_id", "s.*"))


def delay_profile(readings: DataFrame, allowance_seconds: int = 10) -> DataFrame:
    """How long after their event time readings were published, per UTC day of the event.

    Percentiles are approximate, within a ten-thousandth of the day's ranks.
    """
    delay = (F.unix_micros("publish_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (readings.where(F.col("event_time").isNotNull())
            .select(F.to_date("event_time").alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("delay") > allowance_seconds, 1)).alias("over_allowance"),
                 F.percentile_approx("delay", [0.5, 0.95, 0.99], 10_000).alias("p"),
                 F.max("delay").alias("max_delay"))
            .select("day", "readings", "over_allowance", F.col("p")[0].alias("p50_delay"),
                    F.col("p")[1].alias("p95_delay"), F.col("p")[2].alias("p99_delay"), "max_delay"))
