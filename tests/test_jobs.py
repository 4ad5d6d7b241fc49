"""Batch jobs: landing, archives, purging, repricing runs, log shipping and REST reads."""

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F
from streamworks.jobs import landing
from streamworks.jobs import repricing
from streamworks.operators import fares as R
from streamworks.plans import fares
from streamworks.schemas import FARE_REQUESTS
from streamworks.sources import rest
from streamworks.sources.tables import read_table
from streamworks.sources.topics import TopicFolder
from streamworks.streaming.logs import publish_log_lines, write_topic_lines
from streamworks.streaming.runner import await_query
from tests.compare import tables_dir


def test_landing_round_trip_and_partition_rewrite(spark, tmp_path, small_dir):
    root = str(tmp_path / "request")
    records = R.landing_records(read_table(spark, small_dir, "offer_responses"))
    landing.land_json(records, root, "request_date")
    back = landing.read_landed_json(spark, root, R.LANDED_RESPONSE).select(*records.columns)
    assert sorted(back.collect()) == sorted(records.collect())
    one_day = records.select("request_date").first()[0]
    landing.land_json(records.where(F.col("request_date") == one_day), root, "request_date")
    again = landing.read_landed_json(spark, root, R.LANDED_RESPONSE)
    assert again.count() == records.count()


def _objects(tmp_path, files):
    root = tmp_path / "bucket"
    for name, body in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
    return str(root)


def test_failed_pages_stay_visible(spark):
    from streamworks.sources import rest
    fetched = spark.createDataFrame([("a", '[{"x":1},{"x":2}]'), ("b", None), ("c", "[]"), ("d", "<html>")],
                                    "url string, body string")
    records = rest.array_records(fetched)
    assert records.where("element_no IS NOT NULL").count() == 2
    assert sorted(r.url for r in rest.failed_pages(records).collect()) == ["b", "d"]


def test_repricing_replay_laws(spark, tmp_path):
    small = tables_dir("sf0.01")
    history = read_table(spark, small, "fare_requests")
    responses = read_table(spark, small, "offer_responses")
    root = str(tmp_path / "history")
    final = repricing.replay_runs(spark, history, responses, root)
    assert repricing.current_snapshot(spark, root) == final
    out = spark.read.schema(FARE_REQUESTS).parquet(final)
    original = history.count()
    assert out.count() >= original
    added = out.where(F.col("current_ts") > F.lit("2024-03-14").cast("timestamp"))
    dropped = added.select("request_id").distinct()
    per_request = out.join(dropped, "request_id").groupBy("request_id").agg(
        F.sum("is_active").alias("active"))
    assert per_request.where("active <> 1").count() == 0
    again = repricing.replay_runs(spark, out, responses, str(tmp_path / "again"))
    assert spark.read.parquet(again).count() == out.count()
    prices = out.join(dropped, "request_id").withColumn("p", F.trim("price_total").cast(
        "decimal(12,2)"))
    from pyspark.sql import Window
    w = Window.partitionBy("request_id").orderBy("version")
    rises = prices.withColumn("prev", F.lag("p").over(w)).where(
        (F.col("current_ts") > F.lit("2024-03-14").cast("timestamp")) & (F.col("p") > F.col("prev")))
    assert rises.count() == 0


def test_single_run_derives_history_and_notices_from_one_drop_set(spark, tmp_path, small_dir):
    out = repricing.reprice(spark, read_table(spark, small_dir, "fare_requests"),
                            read_table(spark, small_dir, "offer_responses"),
                            R.parse_instant(fares.REPRICE_NOW), str(tmp_path / "run"))
    drops = spark.read.parquet(out.drops).select("request_id")
    notices = spark.read.parquet(out.notices).select("request_id")
    added = spark.read.parquet(out.history).where(
        F.col("current_ts") == R.parse_instant(fares.REPRICE_NOW)).select("request_id")
    assert sorted(drops.collect()) == sorted(notices.collect()) == sorted(added.collect())


def test_log_shipping_resumes_without_loss_or_repeats(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    # Log lines made up for the test, including a blank line and a carriage return.
    (logs / "a.log").write_text("Event #1|edge-01|x\n\nEvent #2|edge-01|y  \n")
    topic = TopicFolder(str(tmp_path / "topic"))
    out = str(tmp_path / "out")

    def run():
        await_query(publish_log_lines(spark, str(logs), topic, str(tmp_path / "ck1")))
        await_query(write_topic_lines(spark, topic, out, str(tmp_path / "ck2")))

    run()
    (logs / "b.log").write_text("Event #1|edge-02|z\r\nbad line\n")
    run()
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(["Event #1|edge-01|x", "", "Event #2|edge-01|y  ",
                            "Event #1|edge-02|z", "bad line"])


def test_rest_fetch_and_array_records(spark, tmp_path):
    page = tmp_path / "page1"
    page.write_text('[{"id":"a","v":1},{"id":"b"}]')
    requests = spark.createDataFrame([(1, "file://" + str(page)), (2, "file:///nowhere/x")],
                                     "request_id int, url string")
    fetched = rest.fetch_documents(requests).orderBy("request_id").collect()
    assert fetched[0].status == 200 and fetched[1].body is None and fetched[1].error
    items = rest.array_records(rest.fetch_documents(requests)).collect()
    found = sorted(((r.request_id, r.element_no) for r in items), key=str)
    assert found == [(1, 0), (1, 1), (2, None)]  # the failed page stays visible


def test_poll_stream_tags_every_element_with_its_poll(spark, tmp_path):
    page = tmp_path / "feed"
    page.write_text('[{"n":1},{"n":2},{"n":3}]')
    spark.createDataFrame([("file://" + str(page),)] * 2, "url string").write.parquet(str(tmp_path / "requests"))
    for urls, elements in ((["file://" + str(page)], 3), (str(tmp_path / "requests"), 6)):
        out = str(tmp_path / f"polled-{elements}")
        polls = []
        for _ in range(2):  # the second run goes on from the first one's checkpoint
            stream = rest.poll_stream(spark, urls, max_polls=3, interval=0.5)
            query = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{out}-ck")
                     .trigger(processingTime="0 seconds").start())
            query.processAllAvailable()
            query.stop()
            got = spark.read.parquet(out).groupBy("poll_id").count().collect()
            assert {r["count"] for r in got} == {elements}  # a repeated number would have twice as many
            polls.append(len(got))
        assert polls[0] == 3 < polls[1] <= 6


def test_snapshot_replaces_earlier_one(spark, tmp_path):
    path = str(tmp_path / "snap")
    landing.write_snapshot(spark.createDataFrame([(1,), (2,)], "v int"), path)
    landing.write_snapshot(spark.createDataFrame([(3,)], "v int"), path)
    assert [r.v for r in spark.read.parquet(path).collect()] == [3]


def test_stamped_requests_have_a_storing_time(spark):
    record = spark.createDataFrame(
        [('{"request_id":5,"origin_city":"A","chat_id":7,"user_first_name":"F"}',)],
        "payload string")
    r = R.stamp_requests(record).collect()[0]
    assert (r.request_id, r.version, r.is_active, r.chat_id) == (5, 1, 1, 7)
    assert isinstance(r.current_ts, dt.datetime)


def test_documents_read_with_a_declared_schema(spark, tmp_path):
    from streamworks.sources.documents import read_documents
    path = tmp_path / "docs.json"
    path.write_text('{"request_id": 1, "is_active": 1, "extra": "x"}\n{"request_id": 2}\n')
    docs = read_documents(spark, FARE_REQUESTS, str(path))
    assert docs.columns == FARE_REQUESTS.fieldNames()
    assert sorted((r.request_id, r.is_active) for r in docs.collect()) == [(1, 1), (2, None)]


def test_poll_stream_can_drop_elements_seen_in_earlier_polls(spark, tmp_path):
    page = tmp_path / "feed"
    # A feed page made up for the test, with one element repeated inside it.
    page.write_text('[{"n":1},{"n":2},{"n":2}]')
    stream = rest.poll_stream(spark, ["file://" + str(page)], max_polls=3, dedup_within="1 hour", interval=0.5)
    query = (stream.writeStream.format("memory").queryName("polls_dedup")
             .trigger(processingTime="0 seconds").start())
    query.processAllAvailable()
    query.stop()
    values = sorted(r.value for r in spark.sql("SELECT value FROM polls_dedup").collect())
    assert values == ['{"n":1}', '{"n":2}']
