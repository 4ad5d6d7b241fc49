"""Boundary and dirty-input cases, on small rows built by each test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamworks.operators import fares as R
from streamworks.operators import sequence
from streamworks.operators import telemetry as T
from streamworks.schemas import ENRICHED_READING, TRIP_FIELDS

UTC = dt.timezone.utc


def _envelope(spark, payloads):
    rows = [("sensors-sample", 0, i, dt.datetime(2024, 3, 1, 0, 0, i, tzinfo=UTC), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, topic_partition int, topic_offset bigint, publish_ts timestamp, "
              "payload string")


def test_reading_decode_is_strictly_typed(spark):
    # Payloads made up for the test, several of them deliberately corrupted.
    payloads = [
        '{"event_id":"a","event_time":"2024-03-01T00:00:01.500Z","car_id":7,"speed":10,'
        '"rpm":900,"gear":1,"fw":"x"}',
        '{"event_id":"b","car_id":7}',
        '{bad', '', 'null', '[1,2]', None,
        '{"event_id":123,"car_id":7,"speed":"120","rpm":1.5,"gear":true}',
        '{"event_id":"c","event_time":"2024-03-01 00:00:02","car_id":7}',
        '{"event_id":"d","event_time":"01/03/2024 00:00","car_id":7}',
    ]
    got = {r.topic_offset: r for r in T.decode_readings(_envelope(spark, payloads)).collect()}
    assert got[0].event_id == "a" and got[0].speed == 10 and got[0].gear == 1
    assert got[0].event_time == dt.datetime(2024, 3, 1, 0, 0, 1, 500000)
    assert got[1].event_id == "b" and got[1].speed is None and got[1].event_time is None
    for offset in (2, 3, 4, 5, 6):
        assert all(getattr(got[offset], c) is None for c in
                   ("event_id", "event_time", "car_id", "speed", "rpm", "gear"))
    assert got[7].event_id is None and got[7].speed is None and got[7].rpm is None
    assert got[7].gear is None and got[7].car_id == 7
    assert got[8].event_time == dt.datetime(2024, 3, 1, 0, 0, 2)
    assert got[9].event_time is None


def test_decode_ignores_key_order(spark):
    a = '{"event_id":"x","car_id":5,"speed":31,"rpm":2,"gear":3}'
    b = '{"gear":3,"rpm":2,"speed":31,"car_id":5,"event_id":"x","extra":{"n":[1]}}'
    rows = T.decode_readings(_envelope(spark, [a, b])).drop("topic_offset").collect()
    assert rows[0] == rows[1]


def test_whole_numbers_must_be_written_as_such_and_fit(spark):
    # Payloads made up for the test.
    written = ["-7", "-0", "2147483647", "2147483648", "9223372036854775808", "7.0", "7e0", '"7"', "null", "[7]",
               '{"speed":7}']
    payloads = [f'{{"car_id":{w},"speed":{w}}}' for w in written] + ['{"speed":1,"speed":2}', '[{"speed":7}]']
    rows = T.decode_readings(_envelope(spark, payloads)).orderBy("topic_offset").collect()
    assert [r.speed for r in rows] == [-7, 0, 2147483647] + [None] * 10
    assert [r.car_id for r in rows] == [-7, 0, 2147483647, 2147483648] + [None] * 9


def test_decoding_names_no_types_of_fields_that_are_not_asked_for(spark):
    readings = T.decode_readings(_envelope(spark, ['{"car_id":7,"speed":10}'])).select("car_id", "speed")
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert "schemaOfVariant(_raw_speed" in plan and "schemaOfVariant(_parsed" not in plan
    assert " as int)" in plan and "IntegerType" not in plan  # digits are cast, not variants


def test_expected_gear_boundaries(spark):
    df = spark.createDataFrame([(0,), (30,), (31,), (200,), (None,)], "speed int")
    got = [r[0] for r in df.select(T.expected_gear("speed")).collect()]
    assert got == [0, 1, 2, 7, None]


def _enriched(spark, rows):
    full = [("e", dt.datetime(2024, 1, 1), 1, 9, "B", "M", c, s, r, g, eg)
            for s, g, r, eg, c in rows]
    return spark.createDataFrame(full, ENRICHED_READING)


def test_alert_rules_use_three_valued_logic(spark):
    rows = [(120, 4, 6000, 4, "White"), (None, 3, 100, None, "White"),
            (121, 5, 100, 5, "White"), (60, 3, 100, 2, "White"), (60, 2, 6001, 2, "Black"),
            (0, 1, 800, 0, "white"), (None, 3, 7000, None, "Black")]
    alerts = T.detect_alerts(_enriched(spark, rows)).collect()
    assert sorted(-1 if a.speed is None else a.speed for a in alerts) == [-1, 0, 60, 60, 121]


def test_alert_summary_on_no_alerts_is_one_row(spark):
    empty = spark.createDataFrame([], ENRICHED_READING)
    rows = T.alert_summary(empty).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.num_of_rows, r.num_of_white, r.num_of_silver, r.num_of_black) == (0, 0, 0, 0)
    assert r.max_speed is None and r.max_rpm is None and r.max_gear is None


def test_alert_summary_compares_colours_exactly(spark):
    rows = [(130, 5, 100, 5, "White"), (130, 5, 100, 5, "white"), (130, 5, 100, 5, "Black")]
    r = T.alert_summary(_enriched(spark, rows)).collect()[0]
    assert (r.num_of_rows, r.num_of_white, r.num_of_silver, r.num_of_black) == (3, 1, 0, 1)


def test_one_reading_lands_in_ten_sliding_windows(spark):
    df = _enriched(spark, [(50, 2, 1000, 2, "Red")]).withColumn(
        "event_time", F.lit(dt.datetime(2024, 1, 1, 0, 0, 10)))
    starts = sorted(r.start.second for r in T.window_averages(df).collect())
    assert starts == list(range(1, 11))


def _pairs(spark, pairs):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, i), dt.datetime(2024, 1, 1, 0, 0, i + 10),
             float(g), float(s), float(r), float(lg), float(ls), float(lr))
            for i, ((lg, ls, lr), (g, s, r)) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "car_id bigint, start timestamp, end timestamp, avg_gear double, avg_speed double, "
              "avg_rpm double, last_avg_gear double, last_avg_speed double, last_avg_rpm double")


def test_jump_rules_bounds_and_zero_divisors(spark):
    pairs = [((2, 50, 2000), (3, 80, 2500)),    # every rule exactly on its bound
             ((2, 50, 2000), (3, 79, 2500)),    # speed rise one short
             ((2, 0, 2000), (3, 80, 2500)),     # zero divisor
             ((2, 50, 2500), (3, 80, 3000))]    # 3000/2500 - 1 is just under 0.2
    got = T.filter_jumps(_pairs(spark, pairs)).collect()
    assert [r.start.second for r in got] == [0]


def test_jump_rules_skip_first_window(spark):
    df = _pairs(spark, [((2, 50, 2000), (3, 80, 2500))]).withColumn(
        "last_avg_gear", F.lit(None).cast("double"))
    assert T.filter_jumps(df).count() == 0


def test_previous_values_matches_lag_across_chunks(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(k, base + dt.timedelta(seconds=s), float(s)) for k in (1, 2)
            for s in (0, 5, 7, 30, 31, 95, 400, 401)] + [(3, base, 1.0)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, v double")
    got = sequence.previous_values(df, "k", "t", ["v"], chunk_seconds=10)
    want = df.withColumn("last_v", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(got.select("k", "t", "v", "last_v").collect()) == sorted(want.collect())


def test_rank_newest_first_matches_row_number(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(k, base + dt.timedelta(seconds=s)) for k in (1, 2) for s in (0, 3, 9, 11, 50, 51)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp")
    got = sequence.rank_newest_first(df, "k", "t", "n", chunk_seconds=10)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("t"))))
    assert sorted(got.collect()) == sorted(want.collect())


def test_late_readings_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # (publish second, event second): the fourth and sixth trail the newest by more than 10 s
    pairs = [(0, 0), (1, 20), (2, 15), (3, 5), (4, 21), (3700, 0), (3701, 3700), (3703, 3650),
             (9000, 9000), (9000, 100)]
    rows = [(0, i, base + dt.timedelta(seconds=p), base + dt.timedelta(seconds=e), 1)
            for i, (p, e) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, "
                                     "publish_ts timestamp, event_time timestamp, car_id bigint")
    got = sorted(r.topic_offset for r in T.late_readings(df, 10).collect())
    newest, want = None, []
    for i, (_, e) in enumerate(pairs):
        if newest is not None and newest - e > 10:
            want.append(i)
        newest = e if newest is None else max(newest, e)
    assert got == want == [3, 5, 7, 9]


def _trip(**fields):
    row = {f: None for f in TRIP_FIELDS}
    row.update({"passenger_count": "1", "tip_amount": "1", "fare_amount": "10",
                "trip_distance": "2", "lpep_pickup_datetime": "2024-01-07 13:05:09"})
    row.update(fields)
    return tuple(row[f] for f in TRIP_FIELDS)


def _trips(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in TRIP_FIELDS))


def _messages(spark, texts):
    rows = [(i, 10, 10, "u", "F", "L", t, dt.datetime(2024, 1, 1, tzinfo=UTC))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "message_id bigint, chat_id bigint, user_id bigint, user_user_name string, "
              "user_first_name string, user_last_name string, text string, sent_ts timestamp")


def test_message_classification(spark):
    # Chat messages made up for the test.
    texts = ["CITY TLV NYC 2024-09-01 2024-09-10 extra", "city TLV", "it TLV NYC a b", "",
             None, "inspire x", "/start", "start", "Start", "citys A B C D",
             "city\tTLV\tNYC\t2024-09-01\t2024-09-10"]
    got = {r.message_id: r for r in R.classify_messages(_messages(spark, texts)).collect()}
    assert [got[i].kind for i in range(len(texts))] == [
        "search", "invalid", "invalid", "invalid", "invalid", "ignored", "help", "help",
        "invalid", "invalid", "search"]
    assert (got[0].origin_city, got[0].dest_city, got[0].dep_date, got[0].return_date) == (
        "TLV", "NYC", "2024-09-01", "2024-09-10")
    assert got[1].origin_city is None and got[10].dest_city == "NYC"


def _responses(spark, bodies, kind="search"):
    rows = [(i, i, kind, "A", "B", "d1", "d2", dt.datetime(2024, 3, 1, tzinfo=UTC), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "response_id bigint, message_id bigint, request_kind string, origin_city string, "
              "dest_city string, dep_date string, return_date string, received_ts timestamp, "
              "body string")


# A fare offer made up for the test.
OFFER = ('{"data":[{"price":{"total":"100.50","currency":"USD"},'
         '"itineraries":[{"duration":"PT11H30M"}],'
         '"travelerPricings":[{"fareDetailsBySegment":[{"cabin":"ECONOMY"}]}]}],'
         '"dictionaries":{"carriers":{"ZZ":"Zed","AA":"Ay"}}}')


def test_response_status(spark):
    # Fare API bodies made up for the test, some of them malformed.
    bodies = ['{"errors":[{}]}', '{"data":[]}', '{"errors":null,"data":[1]}', '{"x":1}',
              '{"data":null}', 'oops', OFFER]
    got = [r.status for r in R.response_status(_responses(spark, bodies)).orderBy(
        "response_id").collect()]
    assert got == ["error", "empty", "error", "empty", "empty", "error", "ok"]


def test_offer_extraction_keeps_document_order_for_carrier(spark):
    r = R.extract_offers(_responses(spark, [OFFER])).collect()[0]
    assert (r.price_text, r.price_total, r.price_currency, r.cabin, r.duration, r.carrier) == (
        "100.50", Decimal("100.50"), "USD", "ECONOMY", "11H30M", "Ay")


def _history(spark, rows):
    full = [(rid, ver, "A", "B", "d1", "d2", 1, 1, "L", "U", "F", "C", "City", "1H", price, "USD",
             "ECONOMY", dt.datetime(2024, 3, 1, tzinfo=UTC), active)
            for rid, ver, price, active in rows]
    return spark.createDataFrame(full, ", ".join(
        f"{c} {t}" for c, t in zip(R.HISTORY_COLUMNS, [
            "bigint", "int", "string", "string", "string", "string", "bigint", "bigint",
            "string", "string", "string", "string", "string", "string", "string", "string",
            "string", "timestamp", "int"])))


def _quotes(spark, prices):
    rows = [("A", "B", "d1", "d2", Decimal(p) if p else None, i,
             dt.datetime(2024, 3, 15, tzinfo=UTC)) for i, p in enumerate(prices)]
    return spark.createDataFrame(
        rows, "origin_city string, dest_city string, dep_date string, return_date string, "
              "new_price decimal(12,2), quote_response_id bigint, quoted_ts timestamp")


def test_price_drops_compare_decimals(spark):
    now = R.parse_instant("2024-03-18 00:00:00")
    cases = [("100.00", "99.00", 1), ("999.00", "1000.00", 0), ("50.00", "50.00", 0),
             (" 87.2", "80.00", 1)]
    for old, new, expected in cases:
        history = _history(spark, [(1, 1, old, 1)])
        drops = R.price_drops(R.lookup_quotes(history, _quotes(spark, [new])))
        assert drops.count() == expected, (old, new)
        if expected:
            after = R.apply_drops(history, drops, now)
            active = after.where("is_active = 1").collect()
            assert len(active) == 1 and active[0].version == 2
            assert active[0].price_total == new


def test_request_without_quote_is_left_alone(spark):
    history = _history(spark, [(1, 1, "100.00", 1)])
    empty = _quotes(spark, []).where("false")
    assert R.price_drops(R.lookup_quotes(history, empty)).count() == 0


def test_applying_the_same_quotes_twice_changes_nothing(spark):
    now = R.parse_instant("2024-03-18 00:00:00")
    history = _history(spark, [(1, 1, "100.00", 0), (1, 2, "90.00", 1), (2, 1, "10.00", 1)])
    quotes = _quotes(spark, ["80.00"])
    once = R.apply_drops(history, R.price_drops(R.lookup_quotes(history, quotes)), now)
    twice = R.apply_drops(once, R.price_drops(R.lookup_quotes(once, quotes)), now)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where("request_id = 1 AND is_active = 1").count() == 1


def test_jump_rule_at_its_borders_and_on_zero_divisors(spark):
    pairs = [((2, 50, 2000), (3, 80, 2500)), ((2, 50, 2000), (3, 79, 2500)),
             ((2, 0, 2000), (3, 80, 2500)), ((2, 50, 2500), (3, 80, 3000)),
             ((2, 50, 0), (3, 80, 2500)), ((1, 10, 100), (9, 90, 900))]
    jumps = T.filter_jumps(_pairs(spark, pairs)).collect()
    # 3000 / 2500 - 1 is just below 0.2 in double precision.
    assert sorted((r.last_avg_rpm, r.avg_rpm) for r in jumps) == [(100, 900), (2000, 2500)]


def test_text_that_is_no_written_number_is_null(spark):
    from streamworks.functions.parse import try_double
    texts = ["10d", "1.5f", "NaN", "Infinity", "", "abc", " 2.5 ", "-3", ".5", "1e3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_double("t").alias("v"))
    assert [r.v for r in rows.collect()] == [None] * 6 + [2.5, -3.0, 0.5, 1000.0, None]


def test_sliding_averages_equal_plain_windows_in_small_tasks(spark, monkeypatch):
    """Made-up readings around the hour, before 1970, without a time, and with missing values."""
    from streamworks.operators import sequence, telemetry as T
    monkeypatch.setattr(sequence, "_TASK_ROWS", 3)
    times = [0, 3, 3595.5, 3599.999999, 3600, 3601, 7300, -1, -0.000001, -3600, None]
    readings = spark.createDataFrame(
        [(car, None if t is None else float(t), t and int(t) % 7, None if n == 4 else n * car, 100 * n)
         for car in (1, 2) for n, t in enumerate(times)],
        "car_id long, at double, gear int, speed int, rpm int").selectExpr(
        "*", "timestamp_micros(cast(round(at * 1000000) AS bigint)) AS event_time")
    plain, dealt = T.window_averages(readings), T.sliding_averages(readings)
    assert sorted(map(str, dealt.drop("_chunk").collect())) == sorted(map(str, plain.collect()))
    assert (sorted(map(str, T.with_previous_window(dealt).collect()))
            == sorted(map(str, T.with_previous_window(plain).collect())))
    assert sorted(map(str, T.window_recency(dealt).collect())) == sorted(map(str, T.window_recency(plain).collect()))
    assert dealt.rdd.getNumPartitions() >= 7
