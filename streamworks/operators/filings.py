"""Building-permit filings polled from a REST feed: sightings and their change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamworks.functions import json_field

#: Fields of a filing whose changes are followed.
FOLLOWED = ("job_status", "latest_action_date", "initial_cost")


def page_items(pages: DataFrame) -> DataFrame:
    """Add ``items``: a page's JSON array, or NULL if the call failed or its body is no array."""
    parsed = pages.withColumn("_parsed", F.when(F.col("http_status") == 200, F.try_parse_json("body")))
    array = F.when(F.schema_of_variant("_parsed").startswith("ARRAY"),
                   F.try_variant_get("_parsed", "$", "array<variant>"))
    return parsed.withColumn("items", array).drop("_parsed")


def failed_pages(pages: DataFrame) -> DataFrame:
    """Failed and unreadable pages of :func:`page_items`, with their URL."""
    return pages.where(F.col("items").isNull()).select(
        "page_id", "request_url", "poll_no", "page_no", "fetched_ts", "http_status")


def sightings(pages: DataFrame) -> DataFrame:
    """Every element of :func:`page_items`; ``job_id`` is NULL where it is no text."""
    elements = pages.select("poll_no", "page_id", F.posexplode("items").alias("place", "item"))
    return elements.select("poll_no", "page_id", "place", F.to_json("item").alias("element"),
                           *[json_field(F.col("item"), f, "string").alias(f) for f in ("job_id", *FOLLOWED)])


def filing_changes(seen: DataFrame) -> DataFrame:
    """A row when a filing is first seen and whenever a followed field differs from the poll before.

    A poll counts the last sighting of its last page. One row per filing and
    poll enters the window.
    """
    polls = (seen.where(F.col("job_id").isNotNull()).groupBy("job_id", "poll_no")
             .agg(F.max_by(F.struct(*FOLLOWED), F.struct("page_id", "place")).alias("state")))
    before = F.lag("state").over(Window.partitionBy("job_id").orderBy("poll_no"))
    change = F.when(F.col("_before").isNull(), "new").when(F.col("state") != F.col("_before"), "changed")
    return (polls.withColumn("_before", before).withColumn("change", change)
            .where(F.col("change").isNotNull()).select("job_id", "poll_no", "change", "state.*"))
