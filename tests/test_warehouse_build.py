"""The warehouse build's dependency rule on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from farebox.plans import warehouse as wh


def ts(text):
    return dt.datetime.fromisoformat(text)


GREEN = ("VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
         "store_and_fwd_flag string, RatecodeID double, PULocationID int, DOLocationID int, passenger_count double, "
         "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
         "tolls_amount double, ehail_fee double, improvement_surcharge double, total_amount double, "
         "payment_type bigint, trip_type double, congestion_surcharge double, source_file string")
YELLOW = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
          "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, mta_tax double, "
          "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
          "congestion_surcharge double, airport_fee double, source_file string")
FHV = ("dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
       "PUlocationID int, DOlocationID int, SR_Flag int, Affiliated_base_number string, source_file string")


def tables(spark, pickup_zone: int):
    # Made-up raw trips, zones and payment codes in the raw layouts.
    green = spark.createDataFrame([
        (2, ts("2021-01-01 10:00:00"), ts("2021-01-01 10:10:00"), "N", 1.0, 1, 2, 1.0, 1.2, 7.0, 0.5, 0.5, 1.0, 0.0,
         None, 0.3, 9.3, 1, 1.0, 0.0, "green_tripdata_2021-01.csv"),
        (2, ts("2021-01-01 10:00:00"), ts("2021-01-01 10:12:00"), "N", 1.0, 1, 2, 1.0, 1.2, 8.0, 0.5, 0.5, 1.0, 0.0,
         None, 0.3, 10.3, 1, 1.0, 0.0, "green_tripdata_2021-01.csv"),
        (None, ts("2021-01-02 10:00:00"), ts("2021-01-02 10:12:00"), "N", 1.0, 1, 2, 1.0, 1.2, 8.0, 0.5, 0.5, 1.0,
         0.0, None, 0.3, 10.3, None, 1.0, 0.0, "green_tripdata_2021-01.csv")], GREEN)
    yellow = spark.createDataFrame([
        (1, ts("2021-01-03 10:00:00"), ts("2021-01-03 10:30:00"), 2.0, 3.5, 1.0, "N", pickup_zone, 1, None, 12.0,
         0.5, 0.5, 2.0, 0.0, 0.3, 15.3, 2.5, None, "yellow_tripdata_2021-01.csv")], YELLOW)
    fhv = spark.createDataFrame([
        ("B00001", ts("2021-01-01 10:00:00"), ts("2021-01-01 10:20:00"), 1, 2, None, None, "fhv_tripdata_2021-01.csv"),
        (None, ts("2021-01-01 11:00:00"), ts("2021-01-01 11:20:00"), 1, 2, None, "B2", "fhv_tripdata_2021-01.csv")],
        FHV)
    zones = spark.createDataFrame([(1, "Bronx", "Fordham", "Boro Zone"), (2, "Queens", "Astoria", "Boro Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    payments = spark.createDataFrame([(0, "Unknown"), (1, "Credit card"), (2, "Cash")],
                                     "payment_type int, description string")
    return green, yellow, fhv, zones, payments


def test_clean_build_writes_every_model(spark, tmp_dir):
    result = wh.build_warehouse(spark, *tables(spark, pickup_zone=2), out_dir=tmp_dir)
    assert result.ok
    assert result.models == [("dim_zones", "success", 2), ("stage_fhv_trips", "success", 1),
                             ("conformed_trips", "success", 2), ("fact_trips", "success", 2),
                             ("dim_vendors", "success", 2), ("monthly_zone_revenue", "success", 2)]


def test_orphan_zone_skips_the_dependents_of_the_fact(spark, tmp_dir):
    result = wh.build_warehouse(spark, *tables(spark, pickup_zone=999), out_dir=tmp_dir)
    assert not result.ok
    assert [(m, s) for m, s, _ in result.models][-2:] == [("dim_vendors", "skipped"),
                                                           ("monthly_zone_revenue", "skipped")]
    failing = [tuple(r) for r in result.tests[0].where("status = 'fail'").select("column", "failures").collect()]
    assert failing == [("pickup_location_id", 1)]
