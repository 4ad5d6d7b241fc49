"""The change history of filings that a REST feed lists again in every poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.jobs.reports import write_side_table
from streamworks.operators import filings, records
from streamworks.schemas import FILING_CHANGE
from streamworks.session import run_dir, use_utc
from streamworks.sources.tables import read_table
from streamworks.sources.topics import TopicFolder, publish_batch


def job_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each filing when new or changed to the jobs topic; return the changes decoded.

    Failed pages and elements without a text id are kept in side tables.
    """
    use_utc(spark)
    base = run_dir(spark, "job_feed_changes")
    pages = filings.page_items(read_table(spark, tables_dir, "rest_pages").where(F.col("feed") == "jobs"))
    write_side_table(filings.failed_pages(pages), f"{base}/failed_pages")
    seen = filings.sightings(pages)
    write_side_table(seen.where("job_id IS NULL").select("poll_no", "page_id", "place", "element"),
                     f"{base}/unidentified")
    topic = TopicFolder(f"{base}/topics/jobs")
    publish_batch(records.encode_json(filings.filing_changes(seen)).select("value", "job_id"), "jobs", topic,
                  key="job_id")
    published = topic.read(spark).select(F.col("payload").alias("value"))
    return records.decode_json(published, FILING_CHANGE).drop("value")


# --- Result statements in SQL (DuckDB) -------------------------------------------------

JOB_FEED_CHANGES_SQL = """
WITH items AS (
  SELECT poll_no, page_id, place, json_extract(body, '$[' || place || ']') AS item
  FROM (
    SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS place FROM rest_pages
    WHERE feed = 'jobs' AND http_status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  )
), polls AS (
  SELECT poll_no, item ->> '$.job_id' AS job_id,
    CASE WHEN json_type(item, '$.job_status') = 'VARCHAR' THEN item ->> '$.job_status' END AS job_status,
    CASE WHEN json_type(item, '$.latest_action_date') = 'VARCHAR'
         THEN item ->> '$.latest_action_date' END AS latest_action_date,
    CASE WHEN json_type(item, '$.initial_cost') = 'VARCHAR' THEN item ->> '$.initial_cost' END AS initial_cost
  FROM items WHERE json_type(item, '$.job_id') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY job_id, poll_no ORDER BY page_id DESC, place DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w = 1 AS first,
    (job_status, latest_action_date, initial_cost) IS DISTINCT FROM
      (lag(job_status) OVER w, lag(latest_action_date) OVER w, lag(initial_cost) OVER w) AS differs
  FROM polls WINDOW w AS (PARTITION BY job_id ORDER BY poll_no)
)
SELECT job_id, poll_no, CASE WHEN first THEN 'new' ELSE 'changed' END AS change, job_status,
  latest_action_date, initial_cost
FROM compared WHERE first OR differs
"""
