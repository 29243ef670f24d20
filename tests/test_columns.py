"""Column operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.functions import columns as c


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def ntz_frame(spark, pairs):
    rows = [(ts(a) if a else None, ts(b) if b else None) for a, b in pairs]
    return spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")


def test_boundaries_crossed_versus_units_elapsed(spark):
    df = ntz_frame(spark, [("2021-01-01 00:00:59", "2021-01-01 00:01:00"),
                           ("2021-01-01 00:59:59", "2021-01-02 01:00:00"),
                           ("2021-01-01 00:10:00", "2021-01-01 00:00:30"),
                           ("2021-01-01 00:00:00", None),
                           ("1969-12-31 23:59:59", "1970-01-01 00:00:00")])
    got = df.select(c.boundary_diff("MINUTE", "a", "b"), c.elapsed_diff("MINUTE", "a", "b"),
                    c.boundary_diff("HOUR", "a", "b"), c.elapsed_diff("HOUR", "a", "b")).collect()
    assert [tuple(r) for r in got] == [
        (1, 0, 0, 0),
        (1441, 1440, 25, 24),
        (-10, -9, 0, 0),
        (None, None, None, None),
        (1, 0, 1, 0),
    ]


def test_boundaries_do_not_depend_on_session_zone(spark):
    df = ntz_frame(spark, [("2021-03-14 01:59:00", "2021-03-14 03:01:00")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = df.select(c.boundary_diff("HOUR", "a", "b"), c.time_text("a")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(ny) == (2, "2021-03-14 01:59:00")


def test_whole_number_rounds_half_to_even_and_reads_text(spark):
    df = spark.createDataFrame([(2.5, "1.0"), (1.7, "3"), (3.5, None), (None, "-2.5")], "d double, s string")
    got = df.select(c.whole_number("d"), c.whole_number("s")).collect()
    assert [tuple(r) for r in got] == [(2, 1), (2, 3), (4, None), (None, -2)]


def test_money_keeps_cents(spark):
    df = spark.createDataFrame([(12.34,), (0.1 + 0.2,), (-7.5,)], "x double")
    assert [r[0] for r in df.select(c.money("x")).collect()] == [Decimal("12.340"), Decimal("0.300"),
                                                                 Decimal("-7.500")]


def test_fingerprint_without_separator_collides(spark):
    rows = [(1, ts("2021-01-01 10:00:00"), ts("2021-01-01 10:10:00"), 1, 23),
            (1, ts("2021-01-01 10:00:00"), ts("2021-01-01 10:10:00"), 12, 3),
            (None, ts("2021-01-01 10:00:00"), None, None, 3)]
    df = spark.createDataFrame(rows, "v int, p timestamp_ntz, d timestamp_ntz, pu int, do int")
    got = df.select(c.row_fingerprint("v", "p", "d", "pu", "do").alias("fp"),
                    c.row_fingerprint("v", "p", "d", "pu", "do", separator="|").alias("sep"),
                    c.hash_key("v", "p", "pu", "do").alias("h"),
                    c.fingerprint_text("v", "p", "d", "pu", "do").alias("t")).collect()
    assert got[0]["fp"] == got[1]["fp"] and len(got[0]["fp"]) == 16
    assert got[0]["sep"] != got[1]["sep"]
    assert got[0]["h"] != got[1]["h"]
    assert got[2]["t"] == "2021-01-01 10:00:003"


def test_surrogate_key_marks_null(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a")], "x string, y string")
    keys = [r[0] for r in df.select(c.surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1] and all(len(k) == 32 for k in keys)


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v int")
    assert [r[0] for r in df.select(c.vendor_name("v")).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]


def test_file_names(spark):
    df = spark.createDataFrame([("s3://b/raw/Yellow_tripdata_2021-03.csv",), ("fhv_tripdata_2019-12.csv.gz",)], "p string")
    got = df.select(c.service_from_filename("p"), c.file_month("p")).collect()
    assert [tuple(r) for r in got] == [("yellow", dt.date(2021, 3, 1)), ("fhv", dt.date(2019, 12, 1))]


def test_time_text_round_trip(spark):
    df = spark.createDataFrame([(ts("2021-10-01 00:00:05.123456"),)], "t timestamp_ntz")
    r = df.select(c.timestamp_text("t").alias("s")).select("s", c.parse_timestamp_text(F.col("s"))).collect()[0]
    assert r[0] == "2021-10-01 00:00:05" and r[1] == ts("2021-10-01 00:00:05")
