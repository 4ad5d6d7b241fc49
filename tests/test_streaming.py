"""Streaming jobs: results independent of micro-batch splits, restarts and replays."""

import datetime as dt
import math
import os
import random

import pytest

from streamworks.operators import records as Rec
from streamworks.operators import telemetry as T
from streamworks.schemas import ENRICHED_READING, SENSOR_FEED
from streamworks.sources.topics import ENVELOPE, TopicFolder
from streamworks.streaming import telemetry as ST
from streamworks.streaming.chain import ALERTS, TelemetryChain, catch_up, stop, watch
from streamworks.streaming.ledger import RecordLedger
from streamworks.streaming.runner import await_query, dropped_by_watermark

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _write_files(spark, rows_per_file, schema, folder):
    """Write each list of rows as its own file, each one later than the last."""
    start = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    for i, rows in enumerate(rows_per_file):
        sub = f"{folder}/f{start + i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(sub)
        stamp = 1_700_000_000 + 60 * (start + i)
        for name in os.listdir(sub):
            os.utime(os.path.join(sub, name), (stamp, stamp))
    return folder


def _stream(spark, schema, folder):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def _record(offset, payload="{}", seconds=0, partition=0):
    return ("sensors-sample", partition, offset, T0 + dt.timedelta(seconds=seconds), payload)


def test_seen_positions_are_ranges_whatever_the_order(spark, tmp_path):
    rng = random.Random(2)
    offsets = [*range(90_000, 111_000, 7), *range(100), *range(200_000, 200_050)]
    rng.shuffle(offsets)
    batches = [offsets[i::4] + rng.sample(offsets, 50) for i in range(4)]
    ledger = RecordLedger(str(tmp_path / "seen"))
    ledger.create(spark)
    handled = []
    for batch_id, batch in enumerate(batches):
        rows = spark.createDataFrame([_record(o, partition=o % 2) for o in batch], SENSOR_FEED)
        for _ in range(2):  # the second time as after a failure
            new = [r.topic_offset for r in ledger.new_records(rows, batch_id).collect()]
            ledger.enter(rows, batch_id)
        assert len(new) == len(set(new)) and set(new) == set(batch) - set(handled)
        handled += new
    assert sorted(handled) == sorted(offsets)
    # A partition without gaps, delivered in any order, needs one range for each block.
    whole = spark.createDataFrame([_record(o, partition=9) for o in rng.sample(range(250_000), 250_000)], SENSOR_FEED)
    ledger.enter(whole, 4)
    kept = ledger.seen.before(spark, 5).where("topic_partition = 9").orderBy("first")
    assert [(r["first"], r["last"]) for r in kept.collect()] == [(0, 99_999), (100_000, 199_999), (200_000, 249_999)]


def _trip(vendor, fare):
    return tuple([vendor, "2024-03-01 00:00:00"] + [None] * 9 + [fare] + [None] * 8)


def _quote(offset, ts_s, price):
    # Quote payloads made up for the test.
    payload = ('{"id":"aur","current_price":%s,"total_volume":1,"market_cap":2,'
               '"last_updated":"2024-03-01T00:00:%02d.000Z"}' % (price, ts_s))
    return ("crypto_aur", offset, T0, payload)


def _enriched_rows(spec):
    return [("e%d" % i, T0.replace(tzinfo=None) + dt.timedelta(seconds=s), car, 9, "B", "M",
             colour, speed, rpm, gear, math.ceil(speed / 30))
            for i, (s, car, speed, rpm, gear, colour) in enumerate(spec)]


def _enriched_topic(spark, folder, files, one_file=False):
    """Publish each list of rows in order, with ``one_file`` as a single file, else as one for each task.

    The file source takes files in order of modification time, so each new
    file gets a later time than the one before, however fast they were written.
    """
    from streamworks.sources.topics import publish_batch
    topic = TopicFolder(folder)
    seen = set()
    for i, rows in enumerate(files):
        values = Rec.encode_json(spark.createDataFrame(rows, ENRICHED_READING)).select("value")
        publish_batch(values.coalesce(1) if one_file else values, "samples-enriched", topic)
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet") and name not in seen:
                seen.add(name)
                stamp = 1_700_000_000 + 60 * i
                os.utime(os.path.join(folder, name), (stamp, stamp))
    return topic


def test_window_jump_across_micro_batches(spark, tmp_path):
    # Two readings of one car 90 s apart, in separate files: the second
    # window jumps above the first, which closed in an earlier batch.
    first = _enriched_rows([(0, 1, 50, 2000, 2, "Red")])
    second = _enriched_rows([(90, 1, 80, 2500, 3, "Red")])
    topic = _enriched_topic(spark, str(tmp_path / "enriched"), [first, second])
    drain = TopicFolder(str(tmp_path / "drain"))
    spark.createDataFrame([], ENVELOPE).write.parquet(drain.path)
    out = TopicFolder(str(tmp_path / "anomalies"))

    def run():
        source = (spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", "1")
                  .parquet(topic.path).unionByName(drain.read_stream(spark)))
        await_query(ST.run_window_anomalies(spark, source, out, str(tmp_path / "ck"),
                                            size="1 minute", slide="1 minute"))

    run()
    ST.publish_drain_record(spark, drain)
    run()
    got = ST.decode_windows(out.read(spark)).collect()
    assert len(got) == 1
    assert (got[0].avg_speed, got[0].last_avg_speed) == (80.0, 50.0)


def test_window_jumps_of_a_dominant_car_whatever_the_batches(spark, tmp_path):
    # Car 1 sends most readings; speeds swing so that many windows jump. The stream
    # stops after each file, and its last batch is run again as after a failure.
    swing = [(40, 1500, 1), (90, 2600, 3), (40, 1500, 1), (150, 4000, 5)]
    spec = [(7 * i, 1 if i % 5 else 2 + i % 3, *swing[i % 4], "Red") for i in range(160)]
    rows = _enriched_rows(spec)
    expected = T.filter_jumps(T.with_previous_window(T.window_averages(
        spark.createDataFrame(rows, ENRICHED_READING), "20 seconds", "5 seconds"))).collect()
    assert {r.car_id for r in expected} == {1, 2, 3, 4}
    for name, size in (("one", 160), ("some", 50)):
        folder, checkpoint = str(tmp_path / name), str(tmp_path / f"{name}-ck")
        drain, out = TopicFolder(f"{folder}-drain"), TopicFolder(f"{folder}-anomalies")
        drain.create(spark)

        def run():
            source = (spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", "1").parquet(folder)
                      .unionByName(drain.read_stream(spark)))
            await_query(ST.run_window_anomalies(spark, source, out, checkpoint, size="20 seconds", slide="5 seconds"))

        _enriched_topic(spark, folder, [rows[i:i + size] for i in range(0, 160, size)], one_file=True)
        run()
        ST.publish_drain_record(spark, drain)
        run()
        commits = f"{checkpoint}/commits"
        last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
        for file in (last, f".{last}.crc"):
            os.remove(f"{commits}/{file}")
        run()
        got = ST.decode_windows(out.read(spark)).collect()
        assert sorted(map(tuple, got)) == sorted(tuple(r[c] for c in got[0].asDict()) for r in expected)


def _run_window_jumps(spark, folder, files):
    """Jumps that the stream finds in the files, one micro-batch each, and its checkpoint's path."""
    drain, out, checkpoint = TopicFolder(f"{folder}/drain"), TopicFolder(f"{folder}/out"), f"{folder}/ck"
    drain.create(spark)
    _enriched_topic(spark, f"{folder}/enriched", files, one_file=True)
    for last in (False, True):
        if last:
            ST.publish_drain_record(spark, drain)
        source = (spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", "1").parquet(f"{folder}/enriched")
                  .unionByName(drain.read_stream(spark)))
        await_query(ST.run_window_anomalies(spark, source, out, checkpoint))
    return ST.decode_windows(out.read(spark)).orderBy("start").collect(), checkpoint


def test_stream_keeps_readings_and_not_their_windows(spark, tmp_path):
    # Made-up readings, 20 s apart: each lies in ten windows of its own, and none jumps.
    rows = _enriched_rows([(20 * i, 1, 50, 2000, 2, "Red") for i in range(150)])
    jumps, checkpoint = _run_window_jumps(spark, str(tmp_path), [rows])
    assert jumps == []
    stored = spark.read.option("recursiveFileLookup", "true").schema("car_id long").parquet(f"{checkpoint}-last-windows")
    assert stored.count() < 2 * len(rows)
    assert not os.path.exists(f"{checkpoint}/state")


def test_late_reading_counts_for_windows_that_are_open(spark, tmp_path):
    # Made-up readings. At 100 s windows are closed up to 90 s; the fast reading of 85 s comes
    # after that and belongs to windows that end from 86 s to 95 s. That of 75 s is too late for all.
    files = [[(60, 1, 50, 2000, 2, "Red"), (100, 1, 50, 2000, 2, "Red")],
             [(85, 1, 120, 4000, 4, "Red"), (75, 1, 120, 4000, 4, "Red")]]
    jumps, _ = _run_window_jumps(spark, str(tmp_path), [_enriched_rows(f) for f in files])
    assert [(j.start.minute, j.start.second, j.avg_speed, j.last_avg_speed) for j in jumps] == [(1, 21, 120.0, 50.0)]


def test_a_late_record_passes_all_running_jobs(spark, tmp_path):
    # One car, made-up readings; the second is published while all jobs run.
    fleet = spark.createDataFrame([(1, 9, 1, 1)], "car_id long, driver_id long, model_id int, color_id int")
    models = spark.createDataFrame([(1, "B", "M")], "model_id int, car_brand string, car_model string")
    colors = spark.createDataFrame([(1, "White")], "color_id int, color_name string")
    reading = '{"event_id":"%s","event_time":"2024-03-01T00:00:00.000Z","car_id":1,"speed":%d,"rpm":100,"gear":1}'
    feed, chain = str(tmp_path / "feed"), TelemetryChain(spark, str(tmp_path / "chain"))
    _write_files(spark, [[_record(1, reading % ("a", 10))]], SENSOR_FEED, feed)
    jobs = chain.start(_stream(spark, SENSOR_FEED, feed), fleet, models, colors, {"processingTime": "0 seconds"})
    try:
        catch_up(jobs)
        assert chain.topic(ALERTS).read(spark).count() == 0
        _write_files(spark, [[_record(1, reading % ("a", 10)), _record(2, reading % ("b", 190))]], SENSOR_FEED, feed)
        catch_up(jobs)
        assert [r.speed for r in ST.decode_enriched(chain.topic(ALERTS).read(spark)).collect()] == [190]
        assert chain.summary.latest(spark).first().num_of_white == 1
        jobs[ALERTS].stop()
        watch(jobs)
        assert not any(q.isActive for q in jobs.values())
    finally:
        stop(jobs)


def test_watermark_drops_only_readings_behind_the_allowance(spark, tmp_path):
    # Later readings at 200 s and 300 s move the watermark on so earlier windows close.
    files = [_enriched_rows([(100, 1, 50, 2000, 2, "Red")]),
             _enriched_rows([(95, 1, 60, 2000, 2, "Red")]), _enriched_rows([(40, 1, 70, 2000, 3, "Red")]),
             _enriched_rows([(200, 1, 60, 2000, 2, "Red")]),
             _enriched_rows([(300, 1, 60, 2000, 2, "Red")])]
    topic = _enriched_topic(spark, str(tmp_path / "enriched"), files)
    stream = ST.decode_enriched(spark.readStream.schema(ENVELOPE)
                                .option("maxFilesPerTrigger", "1").parquet(topic.path))
    windows = T.window_averages(stream.withWatermark("event_time", "10 seconds"),
                                "10 seconds", "10 seconds")
    query = (windows.writeStream.format("memory").queryName("late_test")
             .outputMode("append").trigger(availableNow=True).start())
    await_query(query)
    starts = sorted(r.start.second + 60 * r.start.minute
                    for r in spark.sql("SELECT start FROM late_test").collect())
    assert 90 in starts and 100 in starts and 40 not in starts
    assert dropped_by_watermark(query) >= 0


def test_json_round_trip_is_exact(spark):
    rows = [("e1", dt.datetime(2024, 3, 1, 0, 0, 0, 123456), 1, None, "B", None, "Red", 0,
             None, 1, 0)]
    df = spark.createDataFrame(rows, ENRICHED_READING)
    back = Rec.decode_json(Rec.encode_json(df), ENRICHED_READING).drop("value")
    assert back.collect() == df.collect()
