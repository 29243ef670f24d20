"""Questions across services: cancelled charges, market shares and the demand of the coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.lookups import bounded_broadcast

REFUND_KEY = ["service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
WEEKS = 8  # of the past that a forecast averages


def match_refunds(trips: DataFrame) -> DataFrame:
    """Charges and refunds of one amount for the same ride, and how many pairs cancel each other.

    A refund has a negative total amount.  Rides and amounts without a refund are left out, repeated rows count.
    """
    amount = F.col("total_amount")
    counts = trips.where(amount != 0).groupBy(*REFUND_KEY, F.abs(amount).cast("decimal(18,3)").alias("amount")).agg(
        F.count_if(amount > 0).alias("charges"), F.count_if(amount < 0).alias("refunds"))
    return counts.where("refunds > 0").withColumn("cancelled", F.least("charges", "refunds"))


def service_market_share(fact: DataFrame, for_hire: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per month, pickup borough and service, and each service's share of them.

    Staged for-hire trips have no key, so rows that are equal in all columns count once.  Trips without a known zone
    form a borough of their own, NULL.
    """
    columns = ["service_type", "pickup_datetime", "pickup_location_id"]
    trips = fact.select(*columns).unionByName(for_hire.distinct().select(F.lit("Fhv").alias("service_type"), *columns[1:]))
    boroughs = bounded_broadcast(zones.select(F.col("LocationID").alias("pickup_location_id"), F.col("Borough").alias("borough")))
    # Counted per location first, so that few rows meet the zones.
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month")
    counts = trips.groupBy(month, "pickup_location_id", "service_type").agg(F.count(F.lit(1)).alias("trips"))
    counts = counts.join(boroughs, "pickup_location_id", "left").groupBy("month", "borough", "service_type").agg(F.sum("trips").alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("month", "borough")))


def forecast_zone_demand(fact: DataFrame, zones: DataFrame, first: dt.date, days: int) -> DataFrame:
    """Forecast and actual trips per pickup zone for ``days`` days from ``first`` on, for every zone.

    A zone's forecast is its daily mean over the last eight weeks before ``first``, times what the weekday makes of
    all zones' mean.  Trips from ``first`` on have no part in it.  ``before_trips`` is the zone's number 35 days earlier,
    the plain guess that a forecast has to beat.
    """
    start, day = F.lit(first), F.col("pickup_datetime").cast("date")
    known = fact.where((day >= F.date_sub(start, 7 * WEEKS)) & (day < F.date_add(start, days)))
    daily = known.groupBy(F.col("pickup_location_id").alias("location_id"), day.alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    past = daily.where(F.col("day") < start)
    means = past.groupBy("location_id").agg((F.sum("trips") / (7 * WEEKS)).alias("mean"))
    week = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("trips").alias("n"))
    week = week.select("weekday", (7 * F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1)))).alias("factor"))  # seven rows
    wanted = zones.select(F.col("LocationID").alias("location_id")).withColumn(
        "day", F.explode(F.sequence(start, F.date_add(start, days - 1)))).withColumn("weekday", F.weekday("day"))
    earlier = daily.select("location_id", F.date_add("day", 35).alias("day"), F.col("trips").alias("before_trips"))
    return (wanted.join(daily, ["location_id", "day"], "left").join(earlier, ["location_id", "day"], "left")
            .join(means, "location_id", "left").join(F.broadcast(week), "weekday", "left").select(
        "location_id", "day", F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        F.coalesce(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("forecast_trips"),
        F.coalesce("before_trips", F.lit(0)).alias("before_trips")))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Sums of squared errors of the forecast and of the number 35 days earlier."""
    return forecast.agg(F.sum(F.pow(F.col("forecast_trips") - F.col("actual_trips"), 2)).alias("forecast_error"),
                        F.sum(F.pow(F.col("before_trips") - F.col("actual_trips"), 2).cast("double")).alias("error_35_days_before"))
