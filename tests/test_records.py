import datetime as dt

from streamworks.operators import records as Rec
from streamworks.sources.topics import kafka_envelope


def test_kafka_records_map_onto_the_envelope(spark):
    kafka = spark.createDataFrame(
        [(b"k", b'{"a":1}', "t", 2, 7, dt.datetime(2024, 3, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")
    row = kafka_envelope(kafka).collect()[0]
    assert tuple(row) == ("t", 2, 7, dt.datetime(2024, 3, 1), '{"a":1}')


def test_merge_feeds_keeps_duplicates(spark):
    a = spark.createDataFrame([("t1", 1, "x")], "topic string, topic_offset long, payload string")
    b = spark.createDataFrame([("t2", 1, "x"), ("t2", 1, "x")],
                              "topic string, topic_offset long, payload string")
    assert Rec.merge_feeds(a, b).count() == 3


def test_record_view_one_row_per_position(spark):
    # Records made up for the test, with corrupted and empty payloads.
    rows = [("s", 0, 1, dt.datetime(2024, 3, 1), "{bad"), ("s", 0, 1, dt.datetime(2024, 3, 1), "{bad"),
            ("s", 1, 1, dt.datetime(2024, 3, 1), "")]
    df = spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset long, "
                                     "publish_ts timestamp, payload string")
    got = sorted(tuple(r) for r in Rec.record_view(df).collect())
    assert [(r[1], r[4]) for r in got] == [(0, "{bad"), (1, "")]
