"""The trip fact and its revenue mart, kept current as monthly files arrive.

Every load takes effect whole or not at all and leaves one version of the fact behind.  Late trips and wrong dates make
a month's files reach into other months: only the months that they touch are read, merged and summed up again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.dedupe import dedupe_first
from farebox.operators.lookups import bounded_broadcast
from farebox.operators.staging import stage_green, stage_yellow, union_services
from farebox.plans.warehouse import FACT_PARTITION, conformed_trips, fact_by_month, monthly_zone_revenue, with_partition
from farebox.schemas import STAGED_GREEN_COLUMNS, TRIP_KEY
from farebox.sinks.versions import Version, commit, read_version, version, versions

MART_KEY = ["pickup_zone", "revenue_month", "service_type"]
MEANS = ["avg_monthly_passenger_count", "avg_monthly_trip_distance"]
TIES = [c for c in STAGED_GREEN_COLUMNS if c not in TRIP_KEY and c != "dropoff_datetime"] + ["payment_type_description"]


def _among(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Trip keys to join with, and the condition that a trip has one of them."""
    return (keys.select(*[F.col(k).alias(f"_{k}") for k in TRIP_KEY]),
            reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in TRIP_KEY]))


def _met_again(stored: DataFrame, trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Keys of the stored trips that come again; ``is_new`` tells whether the row that came now takes their place."""
    # Few trips come again, so their keys are found first and only their rows are compared.
    again = stored.select(*TRIP_KEY).join(*_among(trips), "left_semi").checkpoint(eager=True)
    keys, same = _among(again)
    keys = bounded_broadcast(keys)
    old = stored.join(keys, same, "left_semi").select(*TRIP_KEY, "dropoff_datetime", *TIES, F.lit(False).alias("is_new"))
    new = conformed_trips(trips.join(keys, same, "left_semi"), payment_types).select(
        *TRIP_KEY, "dropoff_datetime", *TIES, F.lit(True).alias("is_new"))
    # Of two equal rows the stored one stays.
    first = dedupe_first(old.unionByName(new), TRIP_KEY, ["dropoff_datetime"], [*TIES, "is_new"])
    return with_partition(first).select(*TRIP_KEY, FACT_PARTITION, "is_new").checkpoint(eager=True)


def _without_stored(spark: SparkSession, path: str, before: Version, known: set[str | None], trips: DataFrame,
                    payment_types: DataFrame) -> tuple[DataFrame, DataFrame | None, set[str | None]]:
    """The trips that the fact lacks or that replace a stored one, what stays of the months with replaced trips, and these months."""
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").cast("string")
    met = _met_again(read_version(spark, path, before, known), trips.where(reduce(or_, map(month.eqNullSafe, known))), payment_types)
    renewed = {r[0] for r in met.where("is_new").select(F.col(FACT_PARTITION).cast("string")).distinct().collect()}
    keys, same = _among(met.where("NOT is_new"))
    new = trips.join(bounded_broadcast(keys), same, "left_anti")
    if not renewed:
        return new, None, renewed
    keys, same = _among(met.where("is_new"))
    few = bounded_broadcast(keys)
    kept = read_version(spark, path, before, renewed).join(few, same, "left_anti")
    # Rows that a join with many keys has mixed are dealt out by month again.
    return new, kept if few is not keys else kept.hint("rebalance", FACT_PARTITION), renewed


def load_fact_files(spark: SparkSession, path: str, green: DataFrame, yellow: DataFrame, zones: DataFrame,
                    payment_types: DataFrame, month: dt.date) -> set[str | None]:
    """Add the trips of a month's files to the fact at ``path``; returns the pickup months that they touch.

    Afterwards the fact equals ``fact_trips`` over all files loaded so far: of a trip that came before, the row with the
    earliest drop-off is kept.  Loading files again changes no trip.  The version notes the files' month.  Stored months
    gain their late trips as further files; one is written anew only if a stored trip of it is replaced.
    """
    trips = union_services(stage_green(green), stage_yellow(yellow)).persist()  # used several times below
    try:
        months = trips.select(F.trunc(F.col("pickup_datetime").cast("date"), "month").cast("string")).distinct()
        touched = {r[0] for r in months.collect()}
        before = version(spark, path)
        known = touched & before.values() if before else set()
        new, kept, renewed = _without_stored(spark, path, before, known, trips, payment_types) if known else (trips, None, set())
        rows = fact_by_month(conformed_trips(new, payment_types), zones)
        commit(path, rows if kept is None else kept.unionByName(rows), [FACT_PARTITION], before, renewed, {"month": month.isoformat()},
               dealt=True)
    finally:
        trips.unpersist()
    return touched


def fact_versions(spark: SparkSession, path: str) -> DataFrame:
    """Trips and revenue of every version of the fact, each read back from storage."""
    rows = None
    for number in versions(spark, path):
        found = version(spark, path, number)
        part = read_version(spark, path, found).agg(
            F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(28,3)").alias("revenue")).select(
            F.lit(number).alias("version"), F.lit(found.info["month"]).cast("date").alias("loaded_month"), "trips", "revenue")
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise ValueError(f"no fact table at {path}")
    return rows


def _differs(column: str) -> Column:
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if column not in MEANS:
        return ~old.eqNullSafe(new)
    # Means are sums of doubles, whose last digits depend on the order of the rows.
    return F.coalesce(F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new)), old.isNull() != new.isNull())


def renew_mart(spark: SparkSession, fact_path: str, mart_path: str, months: Collection[str | None]) -> DataFrame:
    """Recompute the revenue mart for some pickup months; returns its changes per month and service.

    ``zones`` counts the mart rows that are new or differ, ``trips_change`` and ``revenue_change`` say by how much the
    month's sums moved.  Other months are neither read nor written.
    """
    fact, before = read_version(spark, fact_path, version(spark, fact_path), months), version(spark, mart_path)
    mart = monthly_zone_revenue(fact.drop(FACT_PARTITION))
    commit(mart_path, mart, ["revenue_month"], before, months, one_file=True)
    new = read_version(spark, mart_path, version(spark, mart_path), months)
    old = read_version(spark, mart_path, before, months) if before else new.limit(0)
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in MART_KEY]
    both = new.alias("new").join(old.alias("old"), same_key[0] & same_key[1] & same_key[2], "left")
    changed = F.lit(False)
    for column in new.columns:
        changed = changed | _differs(column)

    def change(column: str) -> Column:
        return F.sum(F.coalesce(f"new.{column}", F.lit(0)) - F.coalesce(f"old.{column}", F.lit(0)))

    return both.where(changed).groupBy("new.revenue_month", "new.service_type").agg(
        F.count(F.lit(1)).alias("zones"), change("total_monthly_trips").cast("long").alias("trips_change"),
        change("revenue_monthly_total_amount").cast("decimal(28,3)").alias("revenue_change"))
