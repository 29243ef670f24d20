"""Refund pairs and demand forecasts on small hand-built input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.plans import market


def test_each_refund_cancels_one_charge(spark):
    # Made-up rides: two charges and three refunds of 5, a refund without a charge, and a free ride.
    rows = [(1, a) for a in (5, 5, -5, -5, -5)] + [(2, -7), (3, 0), (None, 9), (None, -9), (1, 6)]
    at = F.lit("2021-01-01 10:00:00").cast("timestamp_ntz")
    trips = spark.createDataFrame(rows, "pickup_location_id int, amount int").select(
        F.lit("Green").alias("service_type"), F.lit(1).alias("vendor_id"), at.alias("pickup_datetime"), at.alias("dropoff_datetime"),
        "pickup_location_id", F.lit(None).cast("int").alias("dropoff_location_id"), F.col("amount").cast("decimal(18,3)").alias("total_amount"))
    got = {(r.pickup_location_id, int(r.amount)): (r.charges, r.refunds, r.cancelled) for r in market.match_refunds(trips).collect()}
    assert got == {(1, 5): (2, 3, 2), (2, 7): (0, 1, 0), (None, 9): (1, 1, 1)}


def test_forecast_learns_from_the_past_only_and_covers_every_zone(spark):
    first = dt.date(2021, 12, 1)
    days = spark.range(90).select(F.date_add(F.lit(dt.date(2021, 10, 1)), F.col("id").cast("int")).alias("day"))
    trips = days.select(F.lit(1).alias("pickup_location_id"), F.col("day").cast("timestamp_ntz").alias("pickup_datetime"),
                        F.explode(F.sequence(F.lit(0), F.when(F.weekday("day") > 4, 5).otherwise(0))))
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    forecast = market.forecast_zone_demand(trips, zones, first, 31).collect()
    assert len(forecast) == 62 and len({(r.location_id, r.day) for r in forecast}) == 62
    for r in forecast:
        trips_that_day = (6 if r.day.weekday() > 4 else 1) if r.location_id == 1 else 0
        assert r.forecast_trips == pytest.approx(trips_that_day)
        assert r.actual_trips == (trips_that_day if r.day < dt.date(2021, 12, 30) else 0)
    blind = market.forecast_zone_demand(trips.where(F.col("pickup_datetime") < F.lit(first)), zones, first, 31).collect()
    assert {(r.location_id, r.day): r.forecast_trips for r in blind} == {(r.location_id, r.day): r.forecast_trips for r in forecast}
