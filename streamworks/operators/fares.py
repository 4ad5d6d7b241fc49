"""Flight fare watch: bot messages, fare API responses, watched requests and repricing.

Watched requests form a versioned history: each row is one version of a
request, and normally only the newest version is active. A price drop
retires the active version and adds a new active one at the lower price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    TimestampType,
    StructField,
    StructType,
)

from streamworks.functions import money, utc_date, utc_timestamp

#: Replies of the fare bot, as it sends them.
INVALID_REPLY = "Please Type 'city' Or 'inspire' and other search parameters"
NOT_FOUND_REPLY = "I did not find anything for your request, try one more time"
PRICE_REPLY = "Total Price: $"
CARRIER_REPLY = "Carrier: "
REQUEST_TYPE = "City"

#: Separators between message tokens: space, tab and line breaks.
TOKEN_PATTERN = "[^ \t\n\r]+"

#: The parts of a fare API response the extraction reads.
OFFER_BODY = StructType([
    StructField("data", ArrayType(StructType([
        StructField("price", StructType([StructField("total", StringType()),
                                         StructField("currency", StringType())])),
        StructField("itineraries", ArrayType(StructType([StructField("duration", StringType())]))),
        StructField("travelerPricings", ArrayType(StructType([
            StructField("fareDetailsBySegment",
                        ArrayType(StructType([StructField("cabin", StringType())])))]))),
    ]))),
    StructField("dictionaries", StructType([
        StructField("carriers", MapType(StringType(), StringType()))])),
])

HISTORY_COLUMNS = (
    "request_id", "version", "origin_city", "dest_city", "dep_date", "return_date", "user_id",
    "chat_id", "user_last_name", "user_user_name", "user_first_name", "carrier", "request_type",
    "duration", "price_total", "price_currency", "cabin", "current_ts", "is_active")
ROUTE = ("origin_city", "dest_city", "dep_date", "return_date")


# --- Bot messages -------------------------------------------------------------

def classify_messages(messages: DataFrame) -> DataFrame:
    """Kind of each message, and route and dates of searches.

    ``help`` for exactly ``start`` or ``/start``; ``ignored`` when the first
    token is ``inspire`` in any case; ``search`` when the first token is
    ``city`` in any case and there are at least five tokens; ``invalid``
    otherwise. Search fields are tokens two to five as typed.
    """
    tokens = F.regexp_extract_all(F.col("text"), F.lit(TOKEN_PATTERN), 0)
    first = F.lower(F.get(tokens, 0))
    kind = (F.when(F.col("text").isin("start", "/start"), "help")
            .when(first == "inspire", "ignored")
            .when((first == "city") & (F.size(tokens) >= 5), "search")
            .otherwise("invalid"))
    with_kind = messages.select("*", tokens.alias("_tokens"), kind.alias("kind"))
    search = F.col("kind") == "search"
    return with_kind.select(
        "*", *[F.when(search, F.get(F.col("_tokens"), i + 1)).alias(name)
               for i, name in enumerate(ROUTE)]).drop("_tokens")


# --- Fare API responses -------------------------------------------------------

def response_status(responses: DataFrame) -> DataFrame:
    """``error`` (not an object, or any ``errors`` key), ``empty`` (no data) or ``ok``."""
    columns = responses.columns
    parsed = responses.withColumn("_parsed", F.try_parse_json("body"))
    obj = parsed.withColumn(
        "_obj", F.when(F.schema_of_variant("_parsed").startswith("OBJECT"), F.col("_parsed")))
    parts = obj.select(
        *columns, F.col("_obj").isNull().alias("_not_object"),
        F.try_variant_get("_obj", "$['errors']", "variant").isNotNull().alias("_has_errors"),
        F.try_variant_get("_obj", "$['data']", "variant").alias("_data"))
    data = F.col("_data")
    no_data = (data.isNull() | (F.schema_of_variant(data) == "VOID")
               | (F.size(F.try_variant_get(data, "$", "array<variant>")) == 0))
    status = (F.when(F.col("_not_object") | F.col("_has_errors"), "error")
              .when(F.coalesce(no_data, F.lit(False)), "empty")
              .otherwise("ok"))
    return parts.select(*columns, status.alias("status"))


def extract_offers(ok_responses: DataFrame) -> DataFrame:
    """Price, currency, cabin, duration and carrier of the first offer of each response.

    The carrier is the last entry of the response's carrier dictionary in
    document order, which ``from_json`` into a map preserves.
    """
    body = F.from_json(F.col("body"), OFFER_BODY)
    offer = F.get(F.col("_b.data"), 0)
    segment = F.get(F.get(offer["travelerPricings"], 0)["fareDetailsBySegment"], 0)
    price_text = offer["price"]["total"]
    return ok_responses.withColumn("_b", body).select(
        "*",
        price_text.alias("price_text"),
        money(price_text).alias("price_total"),
        offer["price"]["currency"].alias("price_currency"),
        segment["cabin"].alias("cabin"),
        F.substr(F.get(offer["itineraries"], 0)["duration"], F.lit(3)).alias("duration"),
        F.try_element_at(F.map_values(F.col("_b.dictionaries.carriers")), F.lit(-1))
        .alias("carrier"),
    ).drop("_b")


def earliest_search_responses(statused: DataFrame) -> DataFrame:
    """The earliest search response per message, ties by smallest response id."""
    order = F.struct(F.col("received_ts"), F.col("response_id"))
    return (statused.where((F.col("request_kind") == "search") & F.col("message_id").isNotNull())
            .groupBy("message_id")
            .agg(F.min_by(F.struct("response_id", "status", "body"), order).alias("r"))
            .select("message_id", "r.response_id", "r.status", "r.body"))


def search_replies(classified: DataFrame, earliest: DataFrame) -> DataFrame:
    """The bot's reply to each invalid message and each answered search.

    Offer fields are extracted in the same pass over the earliest responses;
    they are NULL for responses that are not ``ok``, which then get the
    not-found reply.
    """
    answers = extract_offers(earliest).select("message_id", "status", "price_text", "carrier")
    reply = (F.when(F.col("kind") == "invalid", F.lit(INVALID_REPLY))
             .when(F.col("status") == "ok",
                   F.concat(F.lit(PRICE_REPLY), F.col("price_text"), F.lit("\n"),
                            F.lit(CARRIER_REPLY), F.col("carrier")))
             .when(F.col("status").isNotNull(), F.lit(NOT_FOUND_REPLY)))
    searched = classified.where(F.col("kind").isin("invalid", "search"))
    return (searched.join(answers, "message_id", "left")
            .where((F.col("kind") == "invalid") | F.col("status").isNotNull())
            .select("message_id", "chat_id", reply.alias("reply_text")))


def new_requests(classified: DataFrame, earliest: DataFrame, stored_at: Column) -> DataFrame:
    """Watched requests from searches whose earliest response has offers.

    Version 1, active, stamped with ``stored_at``; user fields are stored each
    as itself.
    """
    offers = extract_offers(earliest.where(F.col("status") == "ok")).select(
        "message_id", "carrier", "duration", "price_text", "price_currency", "cabin")
    searches = classified.where(F.col("kind") == "search")
    return searches.join(offers, "message_id", "inner").select(
        F.col("message_id").alias("request_id"), F.lit(1).alias("version"), *ROUTE,
        "user_id", "chat_id", "user_last_name", "user_user_name", "user_first_name",
        "carrier", F.lit(REQUEST_TYPE).alias("request_type"), "duration",
        F.col("price_text").alias("price_total"), "price_currency", "cabin",
        stored_at.alias("current_ts"), F.lit(1).alias("is_active"))


#: Fields of a request published to the requests topic.
REQUEST_MESSAGE = StructType([StructField(n, t) for n, t in [
    ("request_id", LongType()), ("origin_city", StringType()), ("dest_city", StringType()),
    ("dep_date", StringType()), ("return_date", StringType()), ("user_id", LongType()),
    ("chat_id", LongType()), ("user_last_name", StringType()), ("user_user_name", StringType()),
    ("user_first_name", StringType()), ("carrier", StringType()), ("request_type", StringType()),
    ("duration", StringType()), ("price_total", StringType()), ("price_currency", StringType()),
    ("cabin", StringType())]])


def stamp_requests(request_records: DataFrame, stored_at: Column | None = None) -> DataFrame:
    """Decode request messages and stamp them as version 1, active, stored now."""
    parsed = F.from_json(F.col("payload"), REQUEST_MESSAGE).alias("r")
    return request_records.select(parsed).select(
        "r.request_id", F.lit(1).alias("version"), *[f"r.{c}" for c in HISTORY_COLUMNS
                                                      if c not in ("request_id", "version",
                                                                   "current_ts", "is_active")],
        (stored_at if stored_at is not None else F.current_timestamp()).alias("current_ts"),
        F.lit(1).alias("is_active"))


#: Landed response records, as written and read back.
LANDED_RESPONSE = StructType([StructField(n, t) for n, t in [
    ("response_id", LongType()), ("request_date", StringType()), ("request_time", StringType()),
    ("message_id", LongType()), ("request_kind", StringType()), ("origin_city", StringType()),
    ("dest_city", StringType()), ("dep_date", StringType()), ("return_date", StringType()),
    ("received_ts", TimestampType()), ("body", StringType())]])


def landing_records(responses: DataFrame) -> DataFrame:
    """Responses with their UTC landing folder ``dd_MM_yyyy`` and time ``HH_mm_ss``."""
    return responses.select(
        "response_id",
        F.date_format("received_ts", "dd_MM_yyyy").alias("request_date"),
        F.date_format("received_ts", "HH_mm_ss").alias("request_time"),
        "message_id", "request_kind", *ROUTE, "received_ts", "body")


# --- Watched request history ---------------------------------------------------

def distinct_versions(history: DataFrame) -> DataFrame:
    """One row per (request_id, version); rows stored twice are identical copies."""
    return history.dropDuplicates(["request_id", "version"])


def active_requests(history: DataFrame) -> DataFrame:
    """Active versions; past departures are not expired."""
    return distinct_versions(history).where(F.col("is_active") == 1)


def current_versions(history: DataFrame) -> DataFrame:
    """Per request, the active version with the highest number."""
    active = history.where(F.col("is_active") == 1)
    return (active.groupBy("request_id")
            .agg(F.max_by(F.struct(*[c for c in HISTORY_COLUMNS if c != "request_id"]),
                          F.col("version")).alias("r"))
            .select("request_id", "r.*"))


def route_quotes(responses: DataFrame) -> DataFrame:
    """The latest usable repricing quote per route, ties by lowest price then response id.

    One partial aggregate per route; a NULL price ranks after any price.
    """
    ok = response_status(responses.where(F.col("request_kind") == "reprice")).where(
        F.col("status") == "ok")
    priced = extract_offers(ok)
    rank = F.struct(F.col("received_ts"), (-F.col("price_total")).alias("neg_price"),
                    (-F.col("response_id")).alias("neg_id"))
    best = F.max_by(F.struct(F.col("price_total").alias("new_price"),
                             F.col("response_id").alias("quote_response_id"),
                             F.col("received_ts").alias("quoted_ts")), rank)
    return priced.groupBy(*ROUTE).agg(best.alias("q")).select(*ROUTE, "q.*")


def lookup_quotes(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each request's current version with its stored price and its route's quote."""
    current = current_versions(history).withColumn("old_price", money("price_total"))
    return current.join(quotes, list(ROUTE), "left")


def price_drops(looked_up: DataFrame) -> DataFrame:
    """Requests quoted strictly cheaper than stored, compared as decimals."""
    return looked_up.where(F.col("new_price") < F.col("old_price"))


def drop_notices(drops: DataFrame) -> DataFrame:
    """The price-drop message for each drop, addressed to the request's chat."""
    text = F.concat(
        F.lit("Hi "), F.coalesce(F.col("user_first_name"), F.lit("")),
        F.lit(", Good news! The old price for flight from "), F.col("origin_city"),
        F.lit(" to "), F.col("dest_city"), F.lit(" between "), F.col("dep_date"),
        F.lit(" and "), F.col("return_date"), F.lit(" was "),
        F.col("old_price").cast("string"), F.lit("$, the new price is "),
        F.col("new_price").cast("string"), F.lit("$"))
    return drops.select("request_id", "chat_id", text.alias("text"))


def apply_drops(history: DataFrame, drops: DataFrame, now: Column) -> DataFrame:
    """The history with each dropped request's active rows retired and one new active row.

    The new version is the request's highest version plus one, priced at the
    quote with two decimals and stamped ``now``; other fields carry over.
    Every other row is kept unchanged, copies included.
    """
    dropped = drops.select("request_id", F.lit(True).alias("_dropped"))
    kept = (history.join(dropped, "request_id", "left")
            .withColumn("is_active", F.when(F.col("_dropped") & (F.col("is_active") == 1), 0)
                        .otherwise(F.col("is_active")))
            .select(*HISTORY_COLUMNS))
    top = history.groupBy("request_id").agg(F.max("version").alias("_top"))
    added = (drops.join(top, "request_id", "inner")
             .select("request_id", (F.col("_top") + 1).alias("version"),
                     *[c for c in HISTORY_COLUMNS
                       if c not in ("request_id", "version", "price_total", "current_ts",
                                    "is_active")],
                     F.col("new_price").cast("string").alias("price_total"),
                     now.alias("current_ts"), F.lit(1).alias("is_active"))
             .select(*HISTORY_COLUMNS))
    return kept.unionByName(added)


def price_timeline(history: DataFrame) -> DataFrame:
    """Per request: versions, first price, current price and total saving."""
    rows = distinct_versions(history).withColumn("_price", money("price_total"))
    out = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.first(F.when(F.col("version") == 1, F.col("_price")), ignorenulls=True)
        .alias("first_price"),
        F.max_by(F.col("_price"), F.when(F.col("is_active") == 1, F.col("version")))
        .alias("current_price"))
    return out.withColumn("saving", F.col("first_price") - F.col("current_price"))


def history_issues(history: DataFrame) -> DataFrame:
    """Requests breaking a history invariant, one row per (request_id, issue).

    ``several_active``, ``none_active``, ``repeated_row`` and ``bad_price``;
    ``n_rows`` counts the request's rows. Two partial aggregates, first per
    version and then per request.
    """
    bad_price = money("price_total").isNull()
    per_version = history.groupBy("request_id", "version").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("is_active") == 1).cast("int")).alias("_active"),
        F.max(bad_price.cast("int")).alias("_bad"))
    per_request = per_version.groupBy("request_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum(F.coalesce("_active", F.lit(0))).alias("_n_active"),
        F.max("_rows").alias("_max_rows"),
        F.max("_bad").alias("_any_bad"))
    issues = F.filter(F.array(
        F.when(F.col("_n_active") > 1, F.lit("several_active")),
        F.when(F.col("_n_active") == 0, F.lit("none_active")),
        F.when(F.col("_max_rows") > 1, F.lit("repeated_row")),
        F.when(F.col("_any_bad") == 1, F.lit("bad_price"))), lambda x: x.isNotNull())
    return per_request.select("request_id", F.explode(issues).alias("issue"), "n_rows")


def parse_instant(text: str) -> Column:
    """A literal UTC instant from ``yyyy-MM-dd HH:mm:ss`` text."""
    return utc_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss")


# --- Fares by lead time, and what the store lost -------------------------------

def written_date(column: str) -> Column:
    """The date that a text states as ``yyyy-MM-dd``, or NULL."""
    written = F.when(F.col(column).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col(column))
    return F.to_date(utc_timestamp(written, "yyyy-MM-dd"))


def flexible_fares(looked_up: DataFrame, quotes: DataFrame, days: int = 3) -> DataFrame:
    """Requests with a cheaper quote for dates up to ``days`` before or after their own.

    All requests for one route and dates share the cheapest such quote, so it is
    looked up once for each of these, whatever number of people watch it.
    """
    leaves, returns = F.col("_dep"), F.col("_return")
    trips = (looked_up.select(*ROUTE).distinct().withColumn("_dep", written_date("dep_date"))
             .withColumn("_return", written_date("return_date")).where(leaves.isNotNull() & returns.isNotNull()))
    near = trips.withColumn("flexible_dep_date", F.explode(F.sequence(F.date_sub(leaves, days), F.date_add(leaves, days))))
    offered = quotes.where(F.col("new_price").isNotNull()).select(
        "origin_city", "dest_city", written_date("dep_date").alias("flexible_dep_date"),
        written_date("return_date").alias("flexible_return_date"), F.col("new_price").alias("flexible_price"),
        F.col("quote_response_id").alias("flexible_response_id"))
    away = F.abs(F.date_diff("flexible_return_date", returns))
    offer = ("flexible_price", "flexible_dep_date", "flexible_return_date", "flexible_response_id")
    best = (near.join(offered, ["origin_city", "dest_city", "flexible_dep_date"])
            .where((away <= days) & ((away > 0) | (F.col("flexible_dep_date") != leaves)))
            .groupBy(*ROUTE).agg(F.min(F.struct(*offer)).alias("offer")).select(*ROUTE, "offer.*"))
    price = F.col("flexible_price")
    return looked_up.join(best, list(ROUTE)).where(
        (price < F.col("old_price")) & (F.col("new_price").isNull() | (price < F.col("new_price"))))


def fares_by_lead_time(offers: DataFrame) -> DataFrame:
    """Number, lowest and mean price of offers per route, currency and whole weeks ahead.

    ``offers`` come from :func:`extract_offers`. Offers without a price, a
    currency or a real departure date on or after the day of the quote are
    left out.
    """
    days = F.date_diff(written_date("dep_date"), utc_date("received_ts"))
    priced = offers.where(F.col("price_total").isNotNull() & F.col("price_currency").isNotNull())
    number = F.count(F.lit(1))
    return (priced.withColumn("_days", days).where("_days >= 0")
            .groupBy("origin_city", "dest_city", "price_currency",
                     F.floor(F.col("_days") / 7).cast("int").alias("weeks_ahead"))
            .agg(number.alias("offers"), F.min("price_total").alias("lowest_price"),
                 (F.sum("price_total").cast("double") / number).alias("mean_price")))


def store_differences(searches: DataFrame, responses: DataFrame, expected: DataFrame,
                      history: DataFrame) -> DataFrame:
    """What got lost or changed between searches, responses and stored requests.

    ``expected`` are the requests that should be stored. One row per message
    and issue: ``no_response``, ``not_stored``, ``not_expected`` or
    ``price_differs``, with both first prices where they exist.
    """
    answered = (responses.where((F.col("request_kind") == "search") & F.col("message_id").isNotNull())
                .select("message_id").distinct().withColumn("_answered", F.lit(True)))
    asked = searches.select("message_id").join(answered, "message_id", "left").select(
        "message_id", F.col("_answered").isNull().alias("_silent"))
    due = expected.select(F.col("request_id").alias("message_id"), F.lit(True).alias("_due"),
                          money("price_total").alias("expected_price"))
    first = F.col("version") == 1
    stored = (history.groupBy(F.col("request_id").alias("message_id"))
              .agg(F.coalesce(F.max(first), F.lit(False)).alias("_has_first"),
                   F.max(F.when(first, money("price_total"))).alias("stored_price")))
    both = asked.join(due, "message_id", "left").join(stored, "message_id", "full")
    is_due, is_stored = F.col("_due").isNotNull(), F.col("_has_first").isNotNull()
    issues = F.array_compact(F.array(
        F.when(F.col("_silent"), "no_response"),
        F.when(is_due & ~is_stored, "not_stored"),
        F.when(is_stored & ~is_due, "not_expected"),
        F.when(is_due & F.col("_has_first")
               & ~F.col("expected_price").eqNullSafe(F.col("stored_price")), "price_differs")))
    return both.select("message_id", F.explode(issues).alias("issue"), "expected_price", "stored_price")


def request_outcomes(history: DataFrame) -> DataFrame:
    """Each watched request with its first and current price, its drops and the day of the last."""
    price, dropped = money("price_total"), F.col("version") > 1
    fixed = ["chat_id", *ROUTE]
    return (distinct_versions(history).groupBy("request_id")
            .agg(F.min_by(F.struct(*fixed), "version").alias("r"),
                 F.max(F.when(F.col("version") == 1, price)).alias("first_price"),
                 F.max_by(price, F.when(F.col("is_active") == 1, F.col("version"))).alias("current_price"),
                 F.count(F.when(dropped, 1)).cast("int").alias("drops"),
                 utc_date(F.max(F.when(dropped, F.col("current_ts")))).alias("last_drop_date"))
            .select("request_id", "r.*", "first_price", "current_price", "drops", "last_drop_date"))
