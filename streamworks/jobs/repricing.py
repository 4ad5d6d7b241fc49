"""Repricing watched fare requests against fresh route quotes.

One run: look up each request's route quote, find strict price drops,
materialize them once, then derive from that single set both the new
history snapshot (retire, add a version) and the notices. The history being
read is never overwritten; every run writes a new snapshot and moves the
``current`` pointer only after the snapshot is complete, so a failed run
leaves the previous snapshot current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.operators import fares as R
from streamworks.schemas import FARE_REQUESTS, OFFER_RESPONSES
from streamworks.functions import utc_date

_POINTER = "current"


@dataclass
class RunOutput:
    history: str
    drops: str
    notices: str


def reprice(spark: SparkSession, history: DataFrame, responses: DataFrame, now: Column,
            out_dir: str, notices_dir: str | None = None) -> RunOutput:
    """Apply one repricing run and write drops, the new history and the notices.

    Notices go to ``notices_dir``, or beside the history where none is given.
    """
    drops_path = f"{out_dir}/drops"
    R.price_drops(R.lookup_quotes(history, R.route_quotes(responses))).write.mode(
        "overwrite").parquet(drops_path)
    drops = spark.read.parquet(drops_path)
    history_path = f"{out_dir}/history"
    R.apply_drops(history, drops, now).write.mode("overwrite").parquet(history_path)
    notices_path = notices_dir or f"{out_dir}/notices"
    R.drop_notices(drops).write.mode("overwrite").parquet(notices_path)
    return RunOutput(history_path, drops_path, notices_path)


def reprice_snapshot(spark: SparkSession, history_path: str, responses_path: str, now: str,
                     out_dir: str) -> RunOutput:
    """Standalone form: history snapshot and responses by path, ``now`` as UTC text."""
    history = spark.read.schema(FARE_REQUESTS).parquet(history_path)
    responses = spark.read.schema(OFFER_RESPONSES).parquet(responses_path)
    return reprice(spark, history, responses, R.parse_instant(now), out_dir)


def _set_current(spark: SparkSession, root: str, snapshot: str) -> None:
    spark.createDataFrame([(snapshot,)], "snapshot string").write.mode("overwrite").json(
        f"{root}/{_POINTER}")


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete history snapshot under ``root``."""
    try:
        rows = spark.read.json(f"{root}/{_POINTER}").take(1)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return rows[0]["snapshot"] if rows else None


def replay_runs(spark: SparkSession, history: DataFrame, responses: DataFrame, root: str,
                outbox: str | None = None) -> str:
    """Apply every repricing run in date order; return the final history snapshot path.

    A run is the ``reprice`` responses of one UTC day, with the day's
    earliest response time as its clock. Only the list of run days (one row
    per day) reaches the driver; each run's data stays distributed, and each
    run reads the snapshot the previous one wrote. With an ``outbox`` each
    run's notices replace their own part of it.
    """
    reprices = responses.where(F.col("request_kind") == "reprice").withColumn(
        "_run", utc_date("received_ts"))
    runs = (reprices.groupBy("_run").agg(F.min("received_ts").alias("now"))
            .orderBy("_run").collect())
    base = f"{root}/run=initial/history"
    history.write.mode("overwrite").parquet(base)
    _set_current(spark, root, base)
    current = base
    for run in runs:
        out = reprice(spark, spark.read.schema(FARE_REQUESTS).parquet(current),
                      reprices.where(F.col("_run") == F.lit(run["_run"])).drop("_run"),
                      F.lit(run["now"]).cast("timestamp"), f"{root}/run={run['_run']}",
                      f"{outbox}/source={run['_run']}" if outbox else None)
        current = out.history
        _set_current(spark, root, current)
    return current


def watch_fares(spark: SparkSession, messages: DataFrame, responses: DataFrame, root: str) -> str:
    """The whole fare watch over ``messages`` and ``responses``; returns the final history's path.

    Replies and price-drop notices go to ``root/outbox``, one part per source.
    A part and a history snapshot are replaced as a whole, so a rerun after a
    failure repeats no message and no version.
    """
    outbox = f"{root}/outbox"
    classified = R.classify_messages(messages)
    earliest = R.earliest_search_responses(R.response_status(responses))
    R.search_replies(classified, earliest).write.mode("overwrite").parquet(f"{outbox}/source=searches")
    requests = R.new_requests(classified, earliest, F.current_timestamp())
    return replay_runs(spark, requests, responses, f"{root}/history", outbox)
