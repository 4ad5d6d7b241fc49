"""Flight fare watch analyses over bot messages, fare API responses and the request history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.operators import fares as R
from streamworks.session import use_utc
from streamworks.sources.tables import read_table

#: Clock of the single repricing run applied by :func:`price_history_update`.
REPRICE_NOW = "2024-03-18 00:00:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def search_message_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bot message's kind, with route and dates of searches."""
    return R.classify_messages(_read(spark, tables_dir, "chat_messages")).select(
        "message_id", "chat_id", "user_id", "kind", *R.ROUTE)


def offer_response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fare API response labelled error, empty or ok."""
    return R.response_status(_read(spark, tables_dir, "offer_responses")).select(
        "response_id", "message_id", "request_kind", "status")


def offer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-offer price, currency, cabin, duration and carrier of each usable response."""
    ok = R.response_status(_read(spark, tables_dir, "offer_responses")).where(
        F.col("status") == "ok")
    return R.extract_offers(ok).select(
        "response_id", "message_id", "request_kind", "price_text", "price_total",
        "price_currency", "cabin", "duration", "carrier")


def _classified_and_earliest(spark: SparkSession, tables_dir: str):
    classified = R.classify_messages(_read(spark, tables_dir, "chat_messages"))
    earliest = R.earliest_search_responses(
        R.response_status(_read(spark, tables_dir, "offer_responses")))
    return classified, earliest


def search_offer_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bot's replies to searches and invalid messages."""
    return R.search_replies(*_classified_and_earliest(spark, tables_dir))


def new_fare_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched requests created from successful searches, stamped now."""
    classified, earliest = _classified_and_earliest(spark, tables_dir)
    return R.new_requests(classified, earliest, F.current_timestamp())


def landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fare API response with its landing folder and time."""
    return R.landing_records(_read(spark, tables_dir, "offer_responses"))


def active_fare_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched request versions that are still active."""
    return R.active_requests(_read(spark, tables_dir, "fare_requests")).select(
        "request_id", "version", *R.ROUTE, "user_id", "chat_id", "user_first_name",
        "price_total", "price_currency", "current_ts")


def _looked_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = _read(spark, tables_dir, "fare_requests")
    quotes = R.route_quotes(_read(spark, tables_dir, "offer_responses"))
    return R.lookup_quotes(history, quotes)


def route_quote_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's current version with its route's latest repricing quote."""
    return _looked_up(spark, tables_dir).select(
        "request_id", "version", *R.ROUTE, "old_price", "new_price", "quote_response_id",
        "quoted_ts")


def flexible_date_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched requests that get cheaper when leaving or returning up to three days earlier or later."""
    quotes = R.route_quotes(_read(spark, tables_dir, "offer_responses"))
    return R.flexible_fares(_looked_up(spark, tables_dir), quotes).select(
        "request_id", "old_price", "new_price", "flexible_dep_date", "flexible_return_date", "flexible_price",
        F.col("flexible_response_id").alias("quote_response_id"))


def price_drop_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active requests now quoted strictly cheaper than stored."""
    return R.price_drops(_looked_up(spark, tables_dir)).select(
        "request_id", "version", "user_id", "chat_id", "user_first_name", *R.ROUTE,
        "old_price", "new_price")


def price_drop_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message sent for each price drop, as the repricing job wrote it beside the new history."""
    return spark.read.parquet(_repriced(spark, tables_dir, "price_drop_notices").notices)


def price_history_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request history after applying the repricing quotes once, at the fixed run clock."""
    history = _read(spark, tables_dir, "fare_requests")
    drops = R.price_drops(_looked_up(spark, tables_dir))
    return R.apply_drops(history, drops, R.parse_instant(REPRICE_NOW))


def price_history_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the repricing job once at the fixed run clock; return the new history snapshot.

    Drops are materialized once; the history snapshot and the notices both
    derive from that set, and the input history is never overwritten.
    """
    from streamworks.schemas import FARE_REQUESTS
    return spark.read.schema(FARE_REQUESTS).parquet(_repriced(spark, tables_dir, "price_history_update").history)


def _repriced(spark: SparkSession, tables_dir: str, job: str):
    """One run of the repricing job at the fixed run clock; returns where its outputs lie."""
    from streamworks.jobs.repricing import reprice
    from streamworks.session import run_dir
    return reprice(spark, _read(spark, tables_dir, "fare_requests"), _read(spark, tables_dir, "offer_responses"),
                   R.parse_instant(REPRICE_NOW), run_dir(spark, job))


def price_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every repricing run in date order and return the final history snapshot."""
    from streamworks.jobs.repricing import replay_runs
    from streamworks.schemas import FARE_REQUESTS
    from streamworks.session import run_dir
    base = run_dir(spark, "price_history_replay")
    final = replay_runs(spark, _read(spark, tables_dir, "fare_requests"),
                        _read(spark, tables_dir, "offer_responses"), base)
    return spark.read.schema(FARE_REQUESTS).parquet(final)


def raw_response_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every fare API response as JSON lines in date folders; return them read back."""
    from streamworks.jobs.landing import land_json, read_landed_json
    from streamworks.session import run_dir
    base = run_dir(spark, "raw_response_landing")
    land_json(R.landing_records(_read(spark, tables_dir, "offer_responses")),
              f"{base}/request", "request_date")
    landed = read_landed_json(spark, f"{base}/request", R.LANDED_RESPONSE)
    return landed.select(*R.LANDED_RESPONSE.fieldNames())


def request_price_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First price, current price, versions and saving per watched request."""
    return R.price_timeline(_read(spark, tables_dir, "fare_requests"))


def history_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose history breaks an invariant."""
    return R.history_issues(_read(spark, tables_dir, "fare_requests"))


def fare_history_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the invariant report beside the history, leaving the history as it is; return it."""
    from streamworks.jobs.reports import read_side_table, write_side_table
    from streamworks.session import run_dir
    path = f"{run_dir(spark, 'fare_history_validation')}/fare_history_issues"
    issues = history_issues(spark, tables_dir)
    write_side_table(issues, path)
    return read_side_table(spark, path, issues.columns)


def fare_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares per route by how many weeks before departure they were quoted."""
    ok = R.response_status(_read(spark, tables_dir, "offer_responses")).where("status = 'ok'")
    return R.fares_by_lead_time(R.extract_offers(ok))


def fare_store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches, responses and stored requests that do not fit together."""
    searches = R.classify_messages(_read(spark, tables_dir, "chat_messages")).where("kind = 'search'")
    return R.store_differences(searches, _read(spark, tables_dir, "offer_responses"),
                               new_fare_requests(spark, tables_dir),
                               _read(spark, tables_dir, "fare_requests"))


def fare_watch_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer searches, store the successful ones, reprice them run by run; where each ended."""
    from streamworks.jobs.repricing import watch_fares
    from streamworks.schemas import FARE_REQUESTS
    from streamworks.session import run_dir
    final = watch_fares(spark, _read(spark, tables_dir, "chat_messages"),
                        _read(spark, tables_dir, "offer_responses"), run_dir(spark, "fare_watch_chain"))
    return R.request_outcomes(spark.read.schema(FARE_REQUESTS).parquet(final))


# --- Result statements in SQL (DuckDB) -------------------------------------------------

_ROUTE = "origin_city, dest_city, dep_date, return_date"

SEARCH_MESSAGE_CLASSIFY_SQL = r"""
SELECT message_id, chat_id, user_id, kind,
  CASE WHEN kind = 'search' THEN toks[2] END AS origin_city,
  CASE WHEN kind = 'search' THEN toks[3] END AS dest_city,
  CASE WHEN kind = 'search' THEN toks[4] END AS dep_date,
  CASE WHEN kind = 'search' THEN toks[5] END AS return_date
FROM (
  SELECT *, CASE WHEN text IN ('start', '/start') THEN 'help'
                 WHEN lower(toks[1]) = 'inspire' THEN 'ignored'
                 WHEN lower(toks[1]) = 'city' AND len(toks) >= 5 THEN 'search'
                 ELSE 'invalid' END AS kind
  FROM (SELECT *, regexp_extract_all(text, '[^ \t\n\r]+') AS toks FROM chat_messages)
)
"""

#: Responses with their status label.
RESPONSE_STATUS_SQL = """
SELECT *, CASE
    WHEN j IS NULL OR json_type(j, '$.errors') IS NOT NULL THEN 'error'
    WHEN json_type(j, '$.data') IS NULL OR json_type(j, '$.data') = 'NULL'
      OR (json_type(j, '$.data') = 'ARRAY' AND json_array_length(j, '$.data') = 0) THEN 'empty'
    ELSE 'ok' END AS status
FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
      FROM offer_responses)
"""

OFFER_RESPONSE_STATUS_SQL = f"""
SELECT response_id, message_id, request_kind, status FROM ({RESPONSE_STATUS_SQL})
"""

#: Usable responses with their first offer's fields.
OFFERS_SQL = f"""
SELECT *, TRY_CAST(trim(price_text) AS DECIMAL(12,2)) AS price_total FROM (
  SELECT *,
    json_extract_string(j, '$.data[0].price.total') AS price_text,
    json_extract_string(j, '$.data[0].price.currency') AS price_currency,
    json_extract_string(j, '$.data[0].travelerPricings[0].fareDetailsBySegment[0].cabin') AS cabin,
    substr(json_extract_string(j, '$.data[0].itineraries[0].duration'), 3) AS duration,
    json_extract_string(j, '$.dictionaries.carriers.*')[-1] AS carrier
  FROM ({RESPONSE_STATUS_SQL}) WHERE status = 'ok'
)
"""

OFFER_EXTRACT_SQL = f"""
SELECT response_id, message_id, request_kind, price_text, price_total, price_currency, cabin,
  duration, carrier FROM ({OFFERS_SQL})
"""

_EARLIEST_SQL = f"""
SELECT * FROM ({RESPONSE_STATUS_SQL})
WHERE request_kind = 'search' AND message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_ts, response_id) = 1
"""

SEARCH_OFFER_REPLIES_SQL = f"""
SELECT m.message_id, m.chat_id,
  CASE WHEN m.kind = 'invalid' THEN 'Please Type ''city'' Or ''inspire'' and other search parameters'
       WHEN e.status = 'ok' THEN 'Total Price: $' || o.price_text || chr(10) || 'Carrier: ' || o.carrier
       ELSE 'I did not find anything for your request, try one more time' END AS reply_text
FROM ({SEARCH_MESSAGE_CLASSIFY_SQL}) m
LEFT JOIN ({_EARLIEST_SQL}) e ON m.message_id = e.message_id
LEFT JOIN ({OFFERS_SQL}) o ON e.response_id = o.response_id
WHERE m.kind = 'invalid' OR (m.kind = 'search' AND e.status IS NOT NULL)
"""

#: New watched requests, without the storing time.
NEW_FARE_REQUESTS_SQL = f"""
SELECT m.message_id AS request_id, 1 AS version, m.origin_city, m.dest_city, m.dep_date,
  m.return_date, c.user_id, c.chat_id, c.user_last_name, c.user_user_name, c.user_first_name,
  o.carrier, 'City' AS request_type, o.duration, o.price_text AS price_total, o.price_currency,
  o.cabin, 1 AS is_active
FROM ({SEARCH_MESSAGE_CLASSIFY_SQL}) m
JOIN chat_messages c ON c.message_id = m.message_id
JOIN ({_EARLIEST_SQL}) e ON m.message_id = e.message_id
JOIN ({OFFERS_SQL}) o ON e.response_id = o.response_id
WHERE m.kind = 'search'
"""

ACTIVE_FARE_REQUESTS_SQL = f"""
SELECT DISTINCT ON (request_id, version) request_id, version, {_ROUTE}, user_id, chat_id,
  user_first_name, price_total, price_currency, current_ts
FROM fare_requests WHERE is_active = 1
"""

_QUOTES_SQL = f"""
SELECT {_ROUTE}, price_total AS new_price, response_id AS quote_response_id,
  received_ts AS quoted_ts
FROM ({OFFERS_SQL}) WHERE request_kind = 'reprice'
QUALIFY row_number() OVER (PARTITION BY {_ROUTE}
                           ORDER BY received_ts DESC, price_total ASC NULLS LAST, response_id) = 1
"""

#: Current version of each request with its stored price and its route's quote.
LOOKUP_SQL = f"""
SELECT r.*, TRY_CAST(trim(r.price_total) AS DECIMAL(12,2)) AS old_price, q.new_price,
  q.quote_response_id, q.quoted_ts
FROM (SELECT * FROM fare_requests WHERE is_active = 1
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY version DESC) = 1) r
LEFT JOIN ({_QUOTES_SQL}) q USING (origin_city, dest_city, dep_date, return_date)
"""

ROUTE_QUOTE_LOOKUP_SQL = f"""
SELECT request_id, version, {_ROUTE}, old_price, new_price, quote_response_id, quoted_ts
FROM ({LOOKUP_SQL})
"""


def _written_date(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({column} AS DATE) END")


FLEXIBLE_DATE_FARES_SQL = f"""
WITH quotes AS (
  SELECT *, {_written_date('dep_date')} AS dep, {_written_date('return_date')} AS ret FROM ({_QUOTES_SQL})
), requests AS (
  SELECT *, {_written_date('dep_date')} AS dep, {_written_date('return_date')} AS ret FROM ({LOOKUP_SQL})
)
SELECT r.request_id, r.old_price, r.new_price, q.dep AS flexible_dep_date, q.ret AS flexible_return_date,
  q.new_price AS flexible_price, q.quote_response_id
FROM requests r JOIN quotes q ON r.origin_city = q.origin_city AND r.dest_city = q.dest_city
  AND abs(r.dep - q.dep) <= 3 AND abs(r.ret - q.ret) <= 3 AND (r.dep <> q.dep OR r.ret <> q.ret)
  AND q.new_price < r.old_price AND (r.new_price IS NULL OR q.new_price < r.new_price)
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY q.new_price, q.dep, q.ret) = 1
"""

_DROPS_SQL = f"SELECT * FROM ({LOOKUP_SQL}) WHERE new_price < old_price"

PRICE_DROP_CHECK_SQL = f"""
SELECT request_id, version, user_id, chat_id, user_first_name, {_ROUTE}, old_price, new_price
FROM ({_DROPS_SQL})
"""

PRICE_DROP_NOTICES_SQL = f"""
SELECT request_id, chat_id,
  'Hi ' || COALESCE(user_first_name, '') || ', Good news! The old price for flight from '
  || origin_city || ' to ' || dest_city || ' between ' || dep_date || ' and ' || return_date
  || ' was ' || CAST(old_price AS VARCHAR) || '$, the new price is '
  || CAST(new_price AS VARCHAR) || '$' AS text
FROM ({_DROPS_SQL})
"""

_HISTORY_COLS = ", ".join(R.HISTORY_COLUMNS)

_RETIRED = (f"CASE WHEN is_active = 1 AND request_id IN (SELECT request_id FROM ({_DROPS_SQL})) "
            "THEN 0 ELSE is_active END AS is_active")

PRICE_HISTORY_UPDATE_SQL = f"""
SELECT {_HISTORY_COLS.replace('is_active', _RETIRED)}
FROM fare_requests
UNION ALL
SELECT d.request_id, t.top + 1, {_ROUTE}, user_id, chat_id, user_last_name, user_user_name,
  user_first_name, carrier, request_type, duration, CAST(new_price AS VARCHAR), price_currency,
  cabin, TIMESTAMPTZ '{REPRICE_NOW}+00', 1
FROM ({_DROPS_SQL}) d
JOIN (SELECT request_id, max(version) AS top FROM fare_requests GROUP BY request_id) t
  ON d.request_id = t.request_id
"""

REQUEST_PRICE_TIMELINE_SQL = """
SELECT request_id, count(*) AS n_versions,
  max(CASE WHEN version = 1 THEN p END) AS first_price,
  arg_max(p, CASE WHEN is_active = 1 THEN version END) AS current_price,
  max(CASE WHEN version = 1 THEN p END) - arg_max(p, CASE WHEN is_active = 1 THEN version END)
    AS saving
FROM (SELECT DISTINCT ON (request_id, version) *,
        TRY_CAST(trim(price_total) AS DECIMAL(12,2)) AS p FROM fare_requests)
GROUP BY request_id
"""

FARE_HISTORY_VALIDATION_SQL = """
WITH v AS (
  SELECT request_id, version, count(*) AS rows, max(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS act,
    max(CASE WHEN TRY_CAST(trim(price_total) AS DECIMAL(12,2)) IS NULL THEN 1 ELSE 0 END) AS bad
  FROM fare_requests GROUP BY request_id, version
), r AS (
  SELECT request_id, sum(rows) AS n_rows, sum(act) AS n_act, max(rows) AS max_rows,
    max(bad) AS any_bad FROM v GROUP BY request_id
)
SELECT request_id, 'several_active' AS issue, n_rows FROM r WHERE n_act > 1
UNION ALL SELECT request_id, 'none_active', n_rows FROM r WHERE n_act = 0
UNION ALL SELECT request_id, 'repeated_row', n_rows FROM r WHERE max_rows > 1
UNION ALL SELECT request_id, 'bad_price', n_rows FROM r WHERE any_bad = 1
"""

RAW_RESPONSE_LANDING_SQL = """
SELECT response_id, strftime(timezone('UTC', received_ts), '%d_%m_%Y') AS request_date,
  strftime(timezone('UTC', received_ts), '%H_%M_%S') AS request_time, message_id, request_kind,
  origin_city, dest_city, dep_date, return_date, received_ts, body
FROM offer_responses
"""

FARE_BY_LEAD_TIME_SQL = f"""
SELECT origin_city, dest_city, price_currency, CAST(days // 7 AS INTEGER) AS weeks_ahead,
  count(*) AS offers, min(price_total) AS lowest_price,
  sum(price_total)::DOUBLE / count(*) AS mean_price
FROM (
  SELECT *, date_diff('day', CAST(timezone('UTC', received_ts) AS DATE), CAST(CASE
      WHEN regexp_full_match(dep_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN try_strptime(dep_date, '%Y-%m-%d') END AS DATE)) AS days
  FROM ({OFFERS_SQL}) WHERE price_total IS NOT NULL AND price_currency IS NOT NULL
) WHERE days >= 0
GROUP BY 1, 2, 3, 4
"""

FARE_STORE_RECONCILIATION_SQL = f"""
WITH due AS (
  SELECT request_id AS id, TRY_CAST(trim(price_total) AS DECIMAL(12,2)) AS price
  FROM ({NEW_FARE_REQUESTS_SQL})
), stored AS (SELECT DISTINCT request_id AS id FROM fare_requests
), first AS (
  SELECT request_id AS id, max(TRY_CAST(trim(price_total) AS DECIMAL(12,2))) AS price
  FROM fare_requests WHERE version = 1 GROUP BY 1
), issues AS (
  SELECT message_id AS id, 'no_response' AS issue FROM ({SEARCH_MESSAGE_CLASSIFY_SQL})
  WHERE kind = 'search' AND message_id NOT IN (
    SELECT message_id FROM offer_responses WHERE request_kind = 'search' AND message_id IS NOT NULL)
  UNION ALL SELECT id, 'not_stored' FROM due ANTI JOIN stored USING (id)
  UNION ALL SELECT id, 'not_expected' FROM stored ANTI JOIN due USING (id)
  UNION ALL SELECT id, 'price_differs' FROM due JOIN first USING (id)
  WHERE due.price IS DISTINCT FROM first.price
)
SELECT id AS message_id, issue, due.price AS expected_price, first.price AS stored_price
FROM issues LEFT JOIN due USING (id) LEFT JOIN first USING (id)
"""
