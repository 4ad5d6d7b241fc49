"""Property tests over generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamworks.operators import records as Rec
from streamworks.schemas import ENRICHED_READING

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(max_size=12))
small = st.one_of(st.none(), st.integers(min_value=-10, max_value=9000))
moment = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1),
                                           max_value=dt.datetime(2100, 1, 1)))
reading = st.tuples(text, moment, st.one_of(st.none(), st.integers(0, 10**12)),
                    st.one_of(st.none(), st.integers(0, 10**9)), text, text, text,
                    small, small, small, small)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=8))
def test_decoding_inverts_encoding(spark, rows):
    df = spark.createDataFrame(rows, ENRICHED_READING)
    back = Rec.decode_json(Rec.encode_json(df), ENRICHED_READING).drop("value")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


number_text = st.one_of(st.none(), st.sampled_from(["", "abc", "1.0", " 3 ", "-0.50", "n/a"]),
                        st.decimals(min_value=-200, max_value=200, places=2).map(str),
                        st.integers(-3, 12).map(str))
trip = st.fixed_dictionaries({f: number_text for f in
                              ("passenger_count", "tip_amount", "fare_amount",
                               "trip_distance")})


keyed_times = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5000)), min_size=1,
                       max_size=30, unique=True)


@SETTINGS
@given(keyed_times, st.sampled_from([7, 60, 600, 100000]))
def test_chunked_previous_and_rank_match_plain_windows(spark, pairs, chunk):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from streamworks.operators import sequence
    base = dt.datetime(2024, 1, 1)
    rows = [(k, base + dt.timedelta(seconds=s), float(s % 97)) for k, s in pairs]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, v double")
    by_key = Window.partitionBy("k").orderBy("t")
    want_prev = df.withColumn("last_v", F.lag("v").over(by_key))
    got_prev = sequence.previous_values(df, "k", "t", ["v"], chunk_seconds=chunk)
    assert sorted(got_prev.select("k", "t", "v", "last_v").collect()) == sorted(
        want_prev.collect())
    want_rank = df.withColumn("n", F.row_number().over(
        Window.partitionBy("k").orderBy(F.desc("t"))))
    got_rank = sequence.rank_newest_first(df, "k", "t", "n", chunk_seconds=chunk)
    assert sorted(got_rank.collect()) == sorted(want_rank.collect())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20000), st.integers(0, 20000)), min_size=1,
                max_size=30))
def test_latest_earlier_time_matches_a_global_window(spark, pairs):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from streamworks.operators import sequence
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(seconds=p), base + dt.timedelta(seconds=e))
            for i, (p, e) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i bigint, p timestamp, e timestamp")
    earlier = Window.orderBy("p", "i").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("e").over(earlier))
    got = sequence.latest_before(df, ["p", "i"], "e", "m")
    assert sorted(got.select("i", "p", "e", "m").collect()) == sorted(want.collect())
