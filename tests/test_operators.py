"""Operators and plans on small hand-built trips, including rows with NULLs and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import filters, lookups, quality, reports, staging
from farebox.operators.dedupe import dedupe_first
from farebox.plans import interval, warehouse
from farebox.schemas import FACT_TRIPS


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def zones(spark):
    # Made-up zones; two ids share one name, as real lookups allow.
    rows = [(1, "Manhattan", "Midtown", "Yellow Zone"), (2, "Queens", "Midtown", "Boro Zone"),
            (3, "Bronx", "Fordham", "Boro Zone"), (264, "Unknown", "NA", "N/A"), (265, "N/A", None, None)]
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")


def test_dedupe_keeps_earliest_dropoff_null_last(spark):
    rows = [(1, ts("2021-01-01 10:00:00"), 7, "Green", None, Decimal("9")),
            (1, ts("2021-01-01 10:00:00"), 7, "Green", ts("2021-01-01 10:10:00"), Decimal("8")),
            (1, ts("2021-01-01 10:00:00"), 7, "Green", ts("2021-01-01 10:05:00"), Decimal("7")),
            (None, ts("2021-01-01 10:00:00"), None, "Green", None, Decimal("1")),
            (None, ts("2021-01-01 10:00:00"), None, "Green", None, Decimal("1"))]
    df = spark.createDataFrame(rows, "vendor_id int, pickup_datetime timestamp_ntz, pickup_location_id int, "
                                     "service_type string, dropoff_datetime timestamp_ntz, fare decimal(18,3)")
    kept = dedupe_first(df, ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"],
                        ["dropoff_datetime"]).collect()
    assert len(kept) == 2
    by_vendor = {r["vendor_id"]: r for r in kept}
    assert by_vendor[1]["dropoff_datetime"] == ts("2021-01-01 10:05:00")
    assert by_vendor[None]["fare"] == Decimal("1.000")


def test_payment_labels_under_both_settings(spark):
    trips = spark.createDataFrame([(None,), (7,), (1,)], "payment_type int")
    wh = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")], "payment_type int, description string")
    ir = spark.createDataFrame([(0, "flex_fare"), (1, "credit_card"), (5, "unknown")],
                               "payment_type_id int, payment_type_name string")
    a = lookups.join_payment_lookup(trips, wh, "payment_type", "description", 0, "Unknown").collect()
    b = lookups.join_payment_lookup(trips, ir, "payment_type_id", "payment_type_name", 5, None,
                                    out_label="payment_description").collect()
    assert sorted((r[0], r[1]) for r in a) == [(0, "Unknown"), (1, "Credit card"), (7, "Unknown")]
    assert sorted((r[0], r[1] or "") for r in b) == [(1, "credit_card"), (5, "unknown"), (7, "")]


def _fact_rows(spark, rows):
    conformed = spark.createDataFrame(rows, "vendor_id int, service_type string, pickup_location_id int, "
                                            "dropoff_location_id int, pickup_datetime timestamp_ntz, "
                                            "dropoff_datetime timestamp_ntz, total_amount decimal(18,3), "
                                            "passenger_count int")
    for col in warehouse.CONFORMED_COLUMNS:
        if col not in conformed.columns:
            f = FACT_TRIPS[col] if col in FACT_TRIPS.names else None
            conformed = conformed.withColumn(col, F.lit(None).cast(f.dataType if f else "string"))
    conformed = conformed.withColumn("trip_id", F.concat_ws("-", "vendor_id", "pickup_datetime"))
    return warehouse.fact_trips(conformed.select(*warehouse.CONFORMED_COLUMNS), zones(spark))


def test_revenue_groups_by_zone_name_and_labels_unknown(spark):
    rows = [(1, "Green", 1, 3, ts("2021-01-05 10:00:00"), ts("2021-01-05 10:20:00"), Decimal("10.10"), 1),
            (1, "Green", 2, 3, ts("2021-01-06 10:00:00"), ts("2021-01-06 10:20:00"), Decimal("-2.05"), None),
            (2, "Green", 99, 3, ts("2021-01-07 10:00:00"), None, Decimal("5.00"), 3)]
    fact = _fact_rows(spark, rows)
    assert fact.count() == 3
    quality.assert_contract(fact, FACT_TRIPS)
    mart = {r["pickup_zone"]: r for r in warehouse.monthly_zone_revenue(fact).collect()}
    assert set(mart) == {"Midtown", "Unknown Zone"}
    assert mart["Midtown"]["revenue_monthly_total_amount"] == Decimal("8.050")
    assert mart["Midtown"]["total_monthly_trips"] == 2
    assert mart["Midtown"]["avg_monthly_passenger_count"] == 1.0
    assert mart["Midtown"]["revenue_monthly_ehail_fee"] is None
    assert mart["Unknown Zone"]["revenue_month"] == dt.date(2021, 1, 1)


def test_least_frequent_keeps_ids_apart_and_all_ties(spark):
    trips = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,), (None,)], "PULocationID int")
    got = sorted(tuple(r) for r in reports.least_frequent_locations(trips, zones(spark), "PULocationID").collect())
    assert got == [(1, "Midtown", 1), (2, "Midtown", 1)]


def test_validity_rule_counts_hour_boundaries(spark):
    rows = [(1, 1, 1, ts("2021-01-01 00:00:00"), ts("2021-01-02 00:59:59")),
            (1, 1, 1, ts("2021-01-01 00:59:59"), ts("2021-01-02 01:00:00")),
            (1, 1, 1, ts("2021-01-01 00:00:00"), ts("2021-01-01 00:00:00")),
            (1, None, 1, ts("2021-01-01 00:00:00"), ts("2021-01-01 00:10:00")),
            (1, 1, 1, ts("2021-01-01 00:00:00"), None)]
    df = spark.createDataFrame(rows, "vendor_id int, pickup_location_id int, dropoff_location_id int, "
                                     "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    kept = filters.filter_valid_trips(df).collect()
    assert [r["dropoff_datetime"] for r in kept] == [ts("2021-01-02 00:59:59")]


def test_negative_amount_check_ignores_nulls(spark):
    df = spark.createDataFrame([(Decimal("-1"), None, ts("2021-01-01 00:00:00"), ts("2021-01-01 00:05:00")),
                                (Decimal("0"), Decimal("2"), ts("2021-01-01 00:00:00"), ts("2021-01-01 00:05:00"))],
                               "tip decimal(18,3), ehail decimal(18,3), p timestamp_ntz, d timestamp_ntz")
    got = {r["check"]: r["failures"] for r in quality.trip_check_counts(df, "p", "d", ["tip", "ehail"]).collect()}
    assert got == {"not_empty": 0, "dropoff_after_pickup": 0, "trip_duration": 0, "non_negative_amounts": 1}


def test_empty_table_fails_order_check(spark):
    df = spark.createDataFrame([], "p timestamp_ntz, d timestamp_ntz, x decimal(18,3)")
    got = {r["check"]: r["status"] for r in quality.trip_check_counts(df, "p", "d", ["x"]).collect()}
    assert got["not_empty"] == "fail" and got["dropoff_after_pickup"] == "fail"


def test_high_water_mark_is_strict_and_empty_target_loads_all(spark):
    src = spark.createDataFrame([(ts("2021-01-01 09:00:00"),), (ts("2021-01-01 10:00:00"),),
                                 (ts("2021-01-01 11:00:00"),)], "t timestamp_ntz")
    target = spark.createDataFrame([(ts("2021-01-01 10:00:00"),)], "t timestamp_ntz")
    assert [r[0] for r in filters.filter_after_high_water(src, target, "t").collect()] == [ts("2021-01-01 11:00:00")]
    assert filters.filter_after_high_water(src, target.limit(0), "t").count() == 3


def test_normalize_accepts_one_layout_alone(spark):
    yellow = spark.createDataFrame(
        [(1, ts("2021-01-01 00:00:00"), ts("2021-01-01 00:10:00"), 2.5, 1.0, "yellow_tripdata_2021-01.csv", 12.345)],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, RatecodeID double, source_file string, fare_amount double")
    r = staging.normalize_trips(yellow, "2022-01-05 00:00:00").collect()[0]
    assert r["service_type"] == "yellow" and r["passenger_count"] == 2 and r["trip_type"] is None
    assert r["pickup_datetime"] == ts("2021-01-01 00:00:00") and r["ehail_fee"] is None
    assert r["fare_amount"] == Decimal("12.345")


def test_contract_blocks_a_wrong_layout(spark):
    df = spark.createDataFrame([(1,)], "trip_id int")
    with pytest.raises(quality.ContractError):
        quality.assert_contract(df, FACT_TRIPS)
    rows = {r["column"]: r for r in quality.contract_rows(spark, df, FACT_TRIPS).collect()}
    assert rows["trip_id"]["status"] == "fail" and rows["vendor_id"]["actual_type"] is None
    assert (rows["trip_id"]["declared_type"], rows["trip_id"]["actual_type"]) == ("STRING", "INT")
    assert rows["fare_amount"]["declared_type"] == "DECIMAL(18,3)"


def test_month_helpers():
    assert interval.month_starts("2021-01-15", "2021-02-01") == [dt.date(2021, 1, 1)]
    assert interval.month_starts("2021-01-15", "2021-02-02") == [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    from farebox.sources.files import calendar_months
    assert calendar_months("2021-01-15", "2021-02-01") == [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]


def _conformed(spark, rows):
    # Made-up conformed trips: (vendor, pickup, total).
    df = spark.createDataFrame(rows, "vendor_id int, pickup_datetime timestamp_ntz, total_amount decimal(18,3)")
    for col in warehouse.CONFORMED_COLUMNS:
        if col not in df.columns:
            dtype = FACT_TRIPS[col].dataType if col in FACT_TRIPS.names else "string"
            df = df.withColumn(col, F.lit(None).cast(dtype))
    df = df.withColumns({"service_type": F.lit("Green"), "pickup_location_id": F.lit(1),
                         "trip_id": F.concat_ws("-", "vendor_id", F.col("pickup_datetime").cast("string"))})
    return df.select(*warehouse.CONFORMED_COLUMNS)


def test_refresh_is_strict_unless_given_a_look_back(spark, tmp_dir):
    first = [(1, ts("2021-01-01 10:00:00"), Decimal("1")), (1, ts("2021-02-01 10:00:00"), Decimal("2"))]
    later = first + [(2, ts("2021-02-01 09:00:00"), Decimal("3")), (1, ts("2021-02-02 10:00:00"), Decimal("4"))]
    strict, relaxed = f"{tmp_dir}/strict", f"{tmp_dir}/relaxed"
    for path, look_back in ((strict, None), (relaxed, "2 hours")):
        warehouse.refresh_fact_trips(spark, path, _conformed(spark, first), zones(spark))
        warehouse.refresh_fact_trips(spark, path, _conformed(spark, later), zones(spark), look_back=look_back)
    got = {p: sorted(r["trip_id"] for r in warehouse.read_fact(spark, p).collect()) for p in (strict, relaxed)}
    assert len(got[strict]) == 3 and not any(t.startswith("2-") for t in got[strict])
    assert len(got[relaxed]) == 4
