"""Late trips, repeated warehouse runs, rejected trips and monthly files, on small hand-built input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import interval as iv
from farebox.plans import monthly_fact as mf
from farebox.plans import warehouse as wh
from farebox.schemas import CLEANSED_AMOUNTS, NORMALIZED_TRIPS
from farebox.sinks.tables import read_parquet_table
from farebox.sinks.versions import version
from farebox.operators.staging import stage_green, stage_yellow, union_services
from tests.test_warehouse_build import tables


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_late_trip_is_added_once(spark, tmp_dir):
    green, yellow, _, zones, payments = tables(spark, pickup_zone=2)
    trips = wh.conformed_trips(union_services(stage_green(green), stage_yellow(yellow)), payments)
    path = f"{tmp_dir}/fact_trips"
    # The yellow trip of 3 January is loaded first, so the refresh skips the green one of 1 January.
    wh.refresh_fact_trips(spark, path, trips.where("service_type = 'Yellow'"), zones)
    wh.refresh_fact_trips(spark, path, trips, zones)
    assert wh.read_fact(spark, path).count() == 1
    added = wh.backfill_late_trips(spark, path, trips, zones)
    assert [(r.service_type, r.dropoff_datetime) for r in added.collect()] == [("Green", ts("2021-01-01 10:10:00"))]
    assert wh.backfill_late_trips(spark, path, trips, zones).count() == 0
    assert wh.read_fact(spark, path).count() == 2


def test_repeated_warehouse_run_changes_nothing(spark, tmp_dir):
    green, yellow, _, zones, payments = tables(spark, pickup_zone=2)
    wh.refresh_warehouse(spark, green, yellow.limit(0), zones, payments, tmp_dir)
    mart = f"{tmp_dir}/monthly_zone_revenue"
    assert [r.total_monthly_trips for r in spark.read.parquet(mart).collect()] == [1]
    for _ in range(2):
        tests = wh.refresh_warehouse(spark, green, yellow, zones, payments, tmp_dir)
        assert tests.where("status <> 'pass'").count() == 0
        assert sorted((r.service_type, r.total_monthly_trips) for r in spark.read.parquet(mart).collect()) == [
            ("Green", 1), ("Yellow", 1)]
        assert spark.read.parquet(f"{tmp_dir}/dim_vendors").count() == 2


def test_each_rejected_trip_has_its_first_reason(spark):
    # Made-up trips: vendor, pickup and drop-off location, pickup and drop-off time.
    day = "2021-01-05 "
    rows = [
        (None, None, 2, day + "10:00:00", day + "10:05:00"),                  # no_vendor, though it has no location either
        (1, None, 2, day + "10:00:00", day + "10:05:00"),
        (1, 1, None, day + "10:00:00", day + "10:05:00"),
        (1, 1, 2, day + "11:00:00", None),                                    # dropoff_not_after_pickup
        (1, 1, 2, day + "11:00:00", "2021-01-06 12:00:00"),                   # 25 boundaries: too_long
        (1, 1, 2, "2021-04-01 00:00:00", "2021-04-01 00:05:00"),              # outside_window
        (1, 1, 2, day + "12:00:00", day + "12:05:00"), (1, 1, 2, day + "12:00:00", day + "12:05:00"),
        (1, 1, 3, day + "12:00:00", day + "12:09:00"),                        # two duplicates of the first
    ]
    names = ["vendor_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime"]
    full = [{"service_type": "green"} | dict(zip(names, (v if not isinstance(v, str) else ts(v) for v in r))) for r in rows]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in NORMALIZED_TRIPS.fields) for r in full], NORMALIZED_TRIPS)
    methods = spark.createDataFrame([], "payment_type_id int, payment_type_name string")
    window = ("2021-01-01", "2021-04-01")
    rejected = iv.rejected_trips(raw, *window)
    assert sorted(r.reason for r in rejected.collect()) == [
        "dropoff_not_after_pickup", "duplicate", "duplicate", "no_dropoff_location", "no_pickup_location", "no_vendor",
        "outside_window", "too_long"]
    assert rejected.count() + iv.cleanse_trips(raw, methods, *window).count() == len(rows)


def test_staging_checks_count_each_failure(spark):
    # Made-up cleansed trips: a good one, one that ends before it starts, one of 25 hours, one without a service and a negative fare.
    rows = [("green", "2021-01-05 10:00:00", "2021-01-05 10:05:00", 5), ("green", "2021-01-05 10:00:00", "2021-01-05 09:00:00", 5),
            ("green", "2021-01-05 10:00:00", "2021-01-06 11:00:00", 5), (None, "2021-01-05 10:00:00", "2021-01-05 10:05:00", -5)]
    text = spark.createDataFrame(rows, "service_type string, pickup_datetime string, dropoff_datetime string, fare int")
    trips = text.select(F.lit(1).alias("trip_id"), "service_type", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("pickup_datetime", "dropoff_datetime")],
                        *[F.col("fare").cast("decimal(18,3)").alias(c) for c in CLEANSED_AMOUNTS])
    failures = {(r.check, r.column): r.failures for r in iv.staging_checks(trips).collect()}
    assert failures == {("not_null", "trip_id"): 0, ("not_null", "service_type"): 1, ("not_null", "pickup_datetime"): 0,
                        ("not_null", "dropoff_datetime"): 0, ("not_empty", None): 0, ("dropoff_after_pickup", None): 1,
                        ("trip_duration", None): 1, ("non_negative_amounts", None): 1}


def test_monthly_loads_equal_a_full_build_and_renew_touched_months_only(spark, tmp_dir):
    green, yellow, _, zones, payments = tables(spark, pickup_zone=2)
    fact, mart = f"{tmp_dir}/fact", f"{tmp_dir}/mart"
    late = yellow.withColumn("tpep_dropoff_datetime", F.col("tpep_dropoff_datetime") - F.expr("interval 1 minute"))
    loads = [(green, yellow.limit(0)), (green.limit(0), yellow), (green.limit(0), late), (green, yellow)]
    changes = []
    for i, (g, y) in enumerate(loads):
        touched = mf.load_fact_files(spark, fact, g, y, zones, payments, dt.date(2021, 1 + i, 1))
        changes.append([(r.service_type, r.zones, r.trips_change) for r in mf.renew_mart(spark, fact, mart, touched).collect()])
    every = wh.fact_trips(wh.conformed_trips(union_services(stage_green(green), stage_yellow(yellow.union(late))), payments), zones)
    assert sorted(map(str, wh.read_fact(spark, fact).collect())) == sorted(map(str, every.collect()))
    assert changes[0] == [("Green", 1, 1)] and changes[1] == [("Yellow", 1, 1)] and changes[2:] == [[], []]
    full = {(r.pickup_zone, r.service_type): r.revenue_monthly_total_amount for r in wh.monthly_zone_revenue(every).collect()}
    assert {(r.pickup_zone, r.service_type): r.revenue_monthly_total_amount for r in read_parquet_table(spark, mart).collect()} == full
    assert [(r.version, r.trips) for r in mf.fact_versions(spark, fact).orderBy("version").collect()] == [(1, 1), (2, 2), (3, 2), (4, 2)]


def test_monthly_load_adds_late_trips_without_writing_their_month_anew(spark, tmp_dir):
    green, yellow, _, zones, payments = tables(spark, pickup_zone=2)
    fact = f"{tmp_dir}/fact"
    mf.load_fact_files(spark, fact, green, yellow.limit(0), zones, payments, dt.date(2021, 1, 1))
    mf.load_fact_files(spark, fact, green, yellow, zones, payments, dt.date(2021, 2, 1))
    first, second = version(spark, fact, 1), version(spark, fact, 2)
    assert first.values() == second.values() and first.folders.items() < second.folders.items()
    assert sorted(r.service_type for r in wh.read_fact(spark, fact).collect()) == ["Green", "Yellow"]
