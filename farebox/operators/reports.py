"""Questions asked of trip tables: counts, extremes, top-k and shares.

Each function returns a small result frame; every one is an aggregation
(with map-side partial aggregation) or a distributed top-k, never a
driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import boundary_diff, elapsed_diff, file_month
from farebox.operators.lookups import add_zone_roles, bounded_broadcast


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_where(df: DataFrame, condition: Column, alias: str = "trips") -> DataFrame:
    """Rows satisfying ``condition`` (NULL does not count)."""
    return df.agg(F.count_if(condition).alias(alias))


def count_distinct_non_null(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def longest_trip_day(trips: DataFrame, pickup: str, distance: str, below: float = 100.0) -> DataFrame:
    """Pickup date of the longest trip strictly under ``below``; ties go to the earliest date."""
    rows = trips.where(F.col(distance) < below).select(
        F.col(distance).alias("_d"), F.col(pickup).cast("date").alias("pickup_date"))
    return rows.orderBy(F.col("_d").desc(), F.col("pickup_date").asc()).limit(1).select("pickup_date")


def top_zone_by_total(trips: DataFrame, zones: DataFrame, location: str, amount: str) -> DataFrame:
    """Zone name with the largest summed amount; trips without a zone are dropped.

    Amounts are summed as exact cents; ties go to the name first in order,
    NULL name last.
    """
    named = add_zone_roles(trips, zones, {location: "pu"}, how="inner", fields=("zone",))
    per_zone = named.groupBy(F.col("pu_zone").alias("zone")).agg(
        F.sum(F.col(amount).cast("decimal(18,2)")).cast("decimal(38,2)").alias("total_amount"))
    return per_zone.orderBy(F.col("total_amount").desc_nulls_last(), F.col("zone").asc_nulls_last()).limit(1)


def largest_tip_dropoff(trips: DataFrame, zones: DataFrame, pickup_zone_id: int, pu: str, do: str,
                        tip: str) -> DataFrame:
    """From trips whose pickup zone carries the name of ``pickup_zone_id``, the
    drop-off zone of the trip with the largest tip (NULL tips last, ties by
    drop-off zone name).  Trips lacking either zone are dropped."""
    named = add_zone_roles(trips, zones, {pu: "pu", do: "do"}, how="inner", fields=("zone",))
    target = bounded_broadcast(zones.where(F.col("LocationID") == pickup_zone_id).select(F.col("Zone").alias("_target")))
    picked = named.join(target, F.col("pu_zone") == F.col("_target"), "inner")
    return (picked.select(F.col("pu_zone"), F.col(tip).cast("double").alias("tip_amount"), F.col("do_zone"))
            .orderBy(F.col("tip_amount").desc_nulls_last(), F.col("do_zone").asc_nulls_last()).limit(1))


def longest_trip_hours(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Longest trip in hours from whole elapsed minutes, to six decimals."""
    minutes = elapsed_diff("MINUTE", pickup, dropoff)
    return trips.agg((F.max(minutes).cast("decimal(20,0)") / F.lit(60.0).cast("decimal(3,1)"))
                     .alias("_h")).select(F.round(F.col("_h"), 6).cast("double").alias("hours"))


def least_frequent_locations(trips: DataFrame, zones: DataFrame, location: str) -> DataFrame:
    """Every location id tied for the fewest trips, with its zone name.

    Counts per id come first (one row per id), so the minimum and the
    join back touch only the aggregated rows.  Ids are kept apart even when
    their names repeat; ids without trips never appear.
    """
    counts = trips.where(F.col(location).isNotNull()).groupBy(
        F.col(location).cast("int").alias("location_id")).agg(F.count(F.lit(1)).alias("frequency"))
    least = counts.agg(F.min("frequency").alias("_min"))
    kept = counts.join(F.broadcast(least), F.col("frequency") == F.col("_min")).drop("_min")
    named = add_zone_roles(kept, zones, {"location_id": "z"}, how="left", fields=("zone",))
    return named.select("location_id", F.col("z_zone").alias("zone"), "frequency")


def share_by_value(df: DataFrame, column: str, out_name: str) -> DataFrame:
    """Rows and percentage of all rows per exact value (NULL is one value), largest first.

    Meant for low-cardinality columns such as payment types: the grand total
    is a window over the aggregated rows (one per distinct value), so the
    input is scanned once.
    """
    from pyspark.sql import Window

    counts = df.groupBy(F.col(column).alias(out_name)).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    pct = F.round(F.lit(100.0) * F.col("trips") / total, 2)
    return counts.select(out_name, "trips", pct.alias("pct")).orderBy(F.col("trips").desc())


def rows_outside_file_month(parts: Sequence[DataFrame], file_col: str = "source_file",
                            pickup: str = "pickup") -> DataFrame:
    """Per monthly file: rows, rows picked up outside the file's month, and those before it."""
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    month = file_month(F.col(file_col))
    nxt = F.add_months(month, 1)
    ts = F.col(pickup)
    outside = (ts < month.cast("timestamp_ntz")) | (ts >= nxt.cast("timestamp_ntz"))
    return unioned.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(outside).alias("outside"),
        F.count_if(ts < month.cast("timestamp_ntz")).alias("earlier"),
    )


def durations(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Both duration measures per trip, in minutes and hours."""
    return trips.select(
        F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
        boundary_diff("MINUTE", pickup, dropoff).alias("minutes_crossed"),
        elapsed_diff("MINUTE", pickup, dropoff).alias("minutes_elapsed"),
        boundary_diff("HOUR", pickup, dropoff).alias("hours_crossed"),
        elapsed_diff("HOUR", pickup, dropoff).alias("hours_elapsed"),
    )
