"""The ride stream: codec, window semantics, late data, replays and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from farebox.jobs import streaming as jobs
from farebox.sinks.versions import version
from farebox.streaming import partitions as ps
from farebox.streaming import rides as rs
from farebox.streaming import sessions as ss


def ts(text):
    return dt.datetime.fromisoformat(text)


def message(offset, pickup, location=7, tip=1.0):
    # A made-up ride message for the test.
    body = {"lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": pickup, "PULocationID": location,
            "DOLocationID": 1, "passenger_count": None, "trip_distance": 6.0, "tip_amount": tip,
            "total_amount": 10.0}
    return (offset, ts("2021-10-01 00:00:00"), json.dumps(body))


def write_batch(spark, topic, rows):
    spark.createDataFrame(rows, rs.TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(topic.path)


def test_codec_round_trip_and_missing_values(spark):
    trips = spark.createDataFrame(
        [(ts("2021-10-01 00:00:05.900000"), None, 7, 8, float("nan"), 1.5, None, 9.25)],
        "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, "
        "DOLocationID int, passenger_count double, trip_distance double, tip_amount double, total_amount double")
    encoded = rs.encode_rides(rs.coerce_rides(trips)).collect()[0]["value"]
    assert json.loads(encoded) == {"lpep_pickup_datetime": "2021-10-01 00:00:05", "lpep_dropoff_datetime": None,
                                   "PULocationID": 7, "DOLocationID": 8, "passenger_count": 0,
                                   "trip_distance": 1.5, "tip_amount": 0.0, "total_amount": 9.25}
    msgs = spark.createDataFrame([(1, ts("2021-10-01 00:00:00"), encoded)], rs.TOPIC_MESSAGE)
    r = rs.decode_rides(msgs).collect()[0]
    assert r["pickup_time"] == ts("2021-10-01 00:00:05") and r["dropoff_time"] is None and r["passenger_count"] == 0


@pytest.mark.parametrize("payload", ["not json", "", "{}"])
def test_malformed_message_fails_the_job(spark, payload):
    # Deliberately broken payloads, made up for the test.
    msgs = spark.createDataFrame([(1, ts("2021-10-01 00:00:00"), payload)], rs.TOPIC_MESSAGE)
    with pytest.raises(Exception):
        rs.decode_rides(msgs).select("trip_distance").collect()


def test_a_topic_of_part_files_gives_what_one_file_gives(spark, tmp_dir):
    # Made-up rides: five in the first window of location 7, one of them late, and one elsewhere.
    rides = [message(i, f"2021-10-01 00:0{i}:00") for i in range(4)] + [
        message(4, "2021-10-01 00:07:00", location=9, tip=5.0), message(5, "2021-10-01 00:04:30")]
    one, many = f"{tmp_dir}/one", f"{tmp_dir}/many"
    table = spark.createDataFrame(rides, rs.TOPIC_MESSAGE)
    table.repartition(3).write.parquet(f"{many}/ride_messages.parquet")
    table.coalesce(1).write.parquet(f"{tmp_dir}/staging")
    os.makedirs(one)
    (part,) = glob.glob(f"{tmp_dir}/staging/part-*")
    shutil.copy(part, f"{one}/ride_messages.parquet")
    for root in (one, many):
        assert jobs.decode_ride_stream(spark, root).count() == 6
        assert jobs.count_long_rides(spark, root).collect()[0][0] == 6
        counts = sorted(tuple(r) for r in jobs.tumbling_trip_counts(spark, root).collect())
        assert counts == [(ts("2021-10-01 00:00:00"), 7, 5), (ts("2021-10-01 00:05:00"), 9, 1)]
        assert [tuple(r) for r in jobs.hourly_tip_totals(spark, root).collect()] == [(ts("2021-10-01 00:00:00"), 10.0)]


def sessions(spark, topic, folder):
    jobs.run_sessions(spark, topic, f"{folder}/s", f"{folder}/ck")
    return sorted(tuple(r) for r in ss.read_sessions(spark, f"{folder}/s").select("window_start", "window_end", "num_trips").collect())


def test_session_gap_of_exactly_five_minutes_continues(spark, tmp_dir):
    topic = rs.Topic(path=f"{tmp_dir}/topic")
    write_batch(spark, topic, [message(1, "2021-10-01 00:00:00"), message(2, "2021-10-01 00:05:00"),
                               message(3, "2021-10-01 00:10:01")])
    assert sessions(spark, topic, tmp_dir) == [(ts("2021-10-01 00:00:00"), ts("2021-10-01 00:10:00"), 2),
                                               (ts("2021-10-01 00:10:01"), ts("2021-10-01 00:15:01"), 1)]


def test_late_rides_extend_and_join_sessions_after_a_restart(spark, tmp_dir):
    topic, day = rs.Topic(path=f"{tmp_dir}/topic"), "2021-10-01 00:{}:00"
    write_batch(spark, topic, [message(1, day.format("00")), message(2, day.format("10")), message(3, day.format("30"))])
    assert [s[2] for s in sessions(spark, topic, tmp_dir)] == [1, 1, 1]
    write_batch(spark, topic, [message(4, day.format("26"))])
    assert sessions(spark, topic, tmp_dir)[2] == (ts(day.format("26")), ts(day.format("35")), 2)
    write_batch(spark, topic, [message(5, day.format("05"))])
    assert sessions(spark, topic, tmp_dir) == [(ts(day.format("00")), ts(day.format("15")), 3), (ts(day.format("26")), ts(day.format("35")), 2)]


def rides(spark, rows):
    return spark.createDataFrame([(ts(d), loc, ts(p)) for d, loc, p in rows],
                                 "delivery timestamp_ntz, PULocationID int, pickup_time timestamp_ntz")


def brute_sessions(rows):
    found = {}
    for _, loc, pickup in sorted(rows, key=lambda r: r[2]):
        mine = found.setdefault(loc, [])
        if mine and ts(pickup) - mine[-1][1] <= dt.timedelta(minutes=5):
            mine[-1][1:] = ts(pickup), mine[-1][2] + 1
        else:
            mine.append([ts(pickup), ts(pickup), 1])
    return {(loc, a, b + dt.timedelta(minutes=5), n) for loc, mine in found.items() for a, b, n in mine}


def test_session_changes_equal_brute_force_however_batches_are_cut(spark, tmp_dir):
    import random
    draw, rows = random.Random(2), []
    for hour in range(4):
        for _ in range(40):
            pickup = ts(f"2021-10-01 {hour:02}:00:00") + dt.timedelta(minutes=draw.choice([draw.randint(-200, 0), draw.randint(0, 59)]))
            rows.append((f"2021-10-01 {hour:02}:00:00", draw.choice([None, 1, 2]), str(pickup)))
    want, before = set(), set()
    for hour in range(4):
        after = brute_sessions([r for r in rows if r[0] <= f"2021-10-01 {hour:02}:00:00"])
        want |= {(ts(f"2021-10-01 {hour:02}:00:00"), c, *s) for c, some in (("added", after - before), ("removed", before - after)) for s in some}
        before = after
    # The second cut ends in the middle of a delivery; its last batch is replayed.
    for name, cuts in (("one", [0, 160]), ("many", [0, 70, 100, 160])):
        sink = ss.session_sink(spark, f"{tmp_dir}/{name}", f"{tmp_dir}/{name}_changes")
        for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
            sink(rides(spark, rows[a:b]), batch)
        sink(rides(spark, rows[a:b]), batch)
        assert set(map(tuple, ss.read_sessions(spark, f"{tmp_dir}/{name}").collect())) == before
        assert set(map(tuple, ss.read_changes(spark, f"{tmp_dir}/{name}_changes").collect())) == want


def test_a_failed_batch_is_started_again_and_counted_once(spark, tmp_dir):
    topic = rs.Topic(path=f"{tmp_dir}/topic")
    write_batch(spark, topic, [message(i, "2021-10-01 00:00:00") for i in range(3)])
    store, failures = rs.store_batches(f"{tmp_dir}/c", rs.tumbling_trip_counts, jobs.TUMBLING_KEY), []

    def fails_once(batch, batch_id):
        store(batch, batch_id)
        if not failures:
            failures.append(batch_id)
            raise RuntimeError("lost after the batch was stored")

    rs.run_until_caught_up(jobs._rides(spark, topic), fails_once, f"{tmp_dir}/ck", "append", restarts=1)
    assert failures and [r.num_trips for r in jobs.read_counts(spark, f"{tmp_dir}/c").collect()] == [3]
    write_batch(spark, topic, [(9, ts("2021-10-01 00:00:00"), "not json, made up for the test")])
    with pytest.raises(Exception):
        rs.run_until_caught_up(jobs._rides(spark, topic), store, f"{tmp_dir}/ck", "append", restarts=1)


def test_many_batches_leave_a_bounded_number_of_files(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(rs, "LOADS", 3)
    sink = rs.store_batches(f"{tmp_dir}/c", rs.tumbling_trip_counts, jobs.TUMBLING_KEY)
    for batch in range(9):
        msgs = spark.createDataFrame([message(batch, f"2021-10-0{1 + batch % 2} 00:00:00")], rs.TOPIC_MESSAGE)
        sink(rs.with_event_time(rs.decode_rides(msgs)), batch)
        assert len(version(spark, f"{tmp_dir}/c").folders) <= 5
    assert sorted(r.num_trips for r in jobs.read_counts(spark, f"{tmp_dir}/c").collect()) == [4, 5]


def test_partitioned_watermark_equals_a_brute_force_scan(spark, tmp_dir):
    import random
    draw, rows, base = random.Random(4), [], ts("2021-10-15 00:00:00")
    for i in range(600):
        part = draw.choice([0, 0, 0, 1, 2]) if i > 50 else draw.choice([0, 1])
        late = draw.randint(0, 2000) if draw.random() < 0.1 else 0
        rows.append((i * 3, part, base + dt.timedelta(seconds=i * 10 - part * 200 - late), draw.choice([None, 7])))
    latest, want = {}, {}
    for _, part, pickup, loc in rows:
        start = pickup - dt.timedelta(seconds=(pickup - base).total_seconds() % 300)
        late = len(latest) == 3 and start + dt.timedelta(minutes=5) <= min(latest.values()) - dt.timedelta(seconds=5)
        want.setdefault((start, loc), [0, 0])[late] += 1
        latest[part] = max(latest.get(part, pickup), pickup)
    assert sum(n for _, n in want.values()) > 10
    topic, schema = f"{tmp_dir}/topic", rs.PARTITIONED_MESSAGE
    for name, sizes in (("one", [600]), ("many", [30, 300, 270])):
        at = 0
        for size in sizes:
            some = [(o, p, o, base, message(o, str(t), loc)[2]) for o, p, t, loc in rows[at:at + size]]
            spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{topic}_{name}")
            ps.run_window_counts(spark, rs.read_partitioned_topic(spark, f"{topic}_{name}"), [0, 1, 2], f"{tmp_dir}/{name}",
                                 f"{tmp_dir}/{name}_late", f"{tmp_dir}/{name}_ck")
            at += size
        got = {(r.window_start, r.location_id): [r.num_trips, r.late_trips] for r in ps.read_window_counts(
            spark, f"{tmp_dir}/{name}", f"{tmp_dir}/{name}_late").collect()}
        assert got == want


def test_late_rides_are_counted_over_restarts(spark, tmp_dir):
    topic = rs.Topic(path=f"{tmp_dir}/topic")
    batches = [[message(1, "2021-10-01 00:00:10"), message(2, "2021-10-01 00:04:00")],
               [message(3, "2021-10-01 00:01:00")], [message(4, "2021-10-01 00:06:00")],
               [message(5, "2021-10-01 00:07:00")], [message(6, "2021-10-01 00:02:00")]]
    for rows in batches:
        write_batch(spark, topic, rows)
        jobs.run_tumbling_counts(spark, topic, f"{tmp_dir}/counts", f"{tmp_dir}/ck")
    got = sorted(tuple(r) for r in jobs.read_counts(spark, f"{tmp_dir}/counts").collect())
    assert got == [(ts("2021-10-01 00:00:00"), 7, 4), (ts("2021-10-01 00:05:00"), 7, 2)]


def test_restart_from_checkpoint_neither_loses_nor_recounts(spark, tmp_dir):
    topic = rs.Topic(path=f"{tmp_dir}/topic")
    write_batch(spark, topic, [message(i, f"2021-10-01 00:0{i}:00") for i in range(0, 5)])
    jobs.run_tumbling_counts(spark, topic, f"{tmp_dir}/counts", f"{tmp_dir}/ck")
    write_batch(spark, topic, [message(i, f"2021-10-01 00:0{i}:30") for i in range(5, 10)])
    jobs.run_tumbling_counts(spark, topic, f"{tmp_dir}/counts", f"{tmp_dir}/ck")
    jobs.run_tumbling_counts(spark, topic, f"{tmp_dir}/counts", f"{tmp_dir}/ck-replay")
    got = sorted(tuple(r) for r in jobs.read_counts(spark, f"{tmp_dir}/counts").collect())
    assert got == [(ts("2021-10-01 00:00:00"), 7, 5), (ts("2021-10-01 00:05:00"), 7, 5)]


def test_watermark_rule_matches_a_brute_force_scan(spark):
    import random
    rnd = random.Random(7)
    base = ts("2021-10-01 00:00:00")
    rows, clock = [], base
    for off in range(0, 4000, 3):
        clock += dt.timedelta(seconds=rnd.randint(0, 20))
        late = rnd.random() < 0.05
        pickup = clock - dt.timedelta(seconds=rnd.randint(10, 900)) if late else clock
        rows.append((off, pickup))
    expected, mark = [], None
    for off, pickup in rows:
        start = base + dt.timedelta(minutes=((pickup - base).total_seconds() // 300) * 5)
        if mark is not None and start + dt.timedelta(minutes=5) <= mark - dt.timedelta(seconds=5):
            expected.append((off, pickup, start))
        mark = pickup if mark is None else max(mark, pickup)
    df = spark.createDataFrame(rows, "msg_offset long, pickup_time timestamp_ntz")
    got = sorted(tuple(r) for r in rs.watermark_dropped(df, rows_per_bucket=97).collect())
    assert got == expected and len(expected) > 0


def test_publish_orders_by_pickup_and_reads_back(spark, tmp_dir):
    trips = spark.createDataFrame(
        [(ts("2021-10-01 00:05:00"), ts("2021-10-01 00:09:00"), 2, 3, 1.0, 2.0, 0.5, 9.0),
         (ts("2021-10-01 00:01:00"), ts("2021-10-01 00:02:00"), 4, 5, 2.9, 1.0, None, 5.0)],
        "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, "
        "DOLocationID int, passenger_count double, trip_distance double, tip_amount double, total_amount double")
    topic = rs.Topic(path=f"{tmp_dir}/topic")
    rs.publish_rides(trips, topic)
    msgs = spark.read.parquet(topic.path).orderBy("msg_offset").select(
        rs.parse_payload(F.col("payload")).alias("r")).select("r.*").collect()
    assert [r["PULocationID"] for r in msgs] == [4, 2]
    assert msgs[0]["passenger_count"] == 2 and msgs[0]["tip_amount"] == 0.0
    rs.publish_rides(trips, topic)
    offsets = [r.msg_offset for r in spark.read.parquet(topic.path).collect()]
    assert len(offsets) == len(set(offsets)) == 4


def test_windows_do_not_depend_on_the_session_zone(spark, tmp_dir):
    # Made-up rides around the night New York clocks go forward.
    rows = [message(i, t) for i, t in enumerate(["2021-03-14 01:58:00", "2021-03-14 02:01:00",
                                                  "2021-03-14 02:31:00", "2021-03-14 03:02:00"])]
    msgs = spark.createDataFrame(rows, rs.TOPIC_MESSAGE)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rides = rs.with_event_time(rs.decode_rides(msgs))
            results.append(sorted(tuple(r) for r in rs.tumbling_trip_counts(rides).collect()))
            results.append(sorted(tuple(r) for r in rs.watermark_dropped(rs.decode_rides(msgs)).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[2] and results[1] == results[3]
    assert results[0][0] == (ts("2021-03-14 01:55:00"), 7, 1)
    assert [r[0] for r in results[0]] == [ts("2021-03-14 01:55:00"), ts("2021-03-14 02:00:00"),
                                          ts("2021-03-14 02:30:00"), ts("2021-03-14 03:00:00")]


def test_jobs_over_an_empty_topic_return_empty_results(spark, tmp_dir):
    empty = f"{tmp_dir}/data"
    spark.createDataFrame([], rs.TOPIC_MESSAGE).write.parquet(f"{empty}/ride_messages.parquet")
    assert jobs.tumbling_trip_counts(spark, empty).count() == 0
    assert jobs.session_trip_counts(spark, empty).count() == 0
    assert jobs.hourly_tip_totals(spark, empty).count() == 0
    assert jobs.decode_ride_stream(spark, empty).count() == 0
    assert [tuple(r) for r in jobs.count_long_rides(spark, empty).collect()] == [(0,)]


def test_zone_revenue_covers_the_trips_of_all_months(spark, small):
    total = jobs.live_zone_revenue(spark, small).agg(F.sum("num_trips")).collect()[0][0]
    assert total == spark.read.parquet(f"{small}/green_trips.parquet").count()
