"""Properties against brute-force Python, and a key that holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions import columns as c
from farebox.operators.dedupe import dedupe_first
from farebox.plans import warehouse as wh

EPOCH = dt.datetime(1970, 1, 1)
times = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2045, 1, 1))


def crossed(a, b, unit):
    return math.floor((b - EPOCH).total_seconds() // unit) - math.floor((a - EPOCH).total_seconds() // unit)


def elapsed(a, b, unit):
    micros = (b - a) // dt.timedelta(microseconds=1)
    return int(micros / (unit * 1_000_000))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=50, max_size=50))
def test_durations_match_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = df.select("a", "b", c.boundary_diff("MINUTE", "a", "b"), c.elapsed_diff("MINUTE", "a", "b"),
                    c.boundary_diff("HOUR", "a", "b"), c.elapsed_diff("HOUR", "a", "b")).collect()
    for a, b, cm, em, ch, eh in got:
        assert (cm, ch) == (crossed(a, b, 60), crossed(a, b, 3600))
        assert (em, eh) == (elapsed(a, b, 60), elapsed(a, b, 3600))


def test_hot_key_is_deduplicated_and_aggregated_exactly(spark):
    n = 30_000
    base = spark.range(n).repartition(16)
    hot = F.col("id") % 3 == 0
    trips = base.select(
        F.when(hot, F.lit(1)).otherwise((F.col("id") % 7).cast("int")).alias("vendor_id"),
        F.when(hot, F.lit("2021-01-01 10:00:00")).otherwise(F.lit("2021-01-01 11:00:00")).cast("timestamp_ntz")
        .alias("pickup_datetime"),
        F.when(hot, F.lit(5)).otherwise((F.col("id") % 1000).cast("int")).alias("pickup_location_id"),
        F.lit("Green").alias("service_type"),
        (F.lit("2021-01-01 12:00:00").cast("timestamp_ntz") + F.make_interval(secs=F.col("id") % 977))
        .alias("dropoff_datetime"),
        F.col("id"))
    kept = dedupe_first(trips, ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"],
                        ["dropoff_datetime"], ["id"])
    hot_row = kept.where("vendor_id = 1 AND pickup_location_id = 5 AND hour(pickup_datetime) = 10").collect()
    assert len(hot_row) == 1 and hot_row[0]["id"] == 0
    assert kept.count() == 1 + trips.where(~hot).select("vendor_id", "pickup_location_id").distinct().count()

    fact = trips.select(F.when(hot, F.lit("Hot Zone")).otherwise(F.lit("Other")).alias("pickup_zone"),
                        "pickup_datetime", "service_type",
                        *[F.lit(1).cast("decimal(18,3)").alias(a) for a in (
                            "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                            "improvement_surcharge", "total_amount")],
                        F.lit(2).alias("passenger_count"), F.lit(1.5).cast("decimal(18,3)").alias("trip_distance"))
    mart = {r["pickup_zone"]: r for r in wh.monthly_zone_revenue(fact).collect()}
    assert mart["Hot Zone"]["total_monthly_trips"] == n // 3
    assert float(mart["Hot Zone"]["revenue_monthly_total_amount"]) == n // 3
