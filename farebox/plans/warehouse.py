"""The trip warehouse: staged services -> conformed trips -> fact -> revenue mart.

As one lazy plan, the build needs two shuffles: one to deduplicate trips on
their key and one to aggregate the mart.  The zone and payment lookups are
broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import boundary_diff, surrogate_key, vendor_name
from farebox.operators.dedupe import dedupe_first
from farebox.operators.filters import time_literal
from farebox.operators.lookups import add_zone_roles, bounded_broadcast, dim_zones, join_payment_lookup
from farebox.operators.quality import (
    DataQualityError,
    assert_contract,
    column_checks,
    check_unique,
    check_unique_combination,
    not_null_counts,
    rows_from_counts,
)
from farebox.operators.staging import stage_fhv, stage_green, stage_yellow, union_services
from farebox.schemas import FACT_TRIPS, STAGED_GREEN_COLUMNS, TRIP_KEY
from farebox.sinks.tables import (
    append_table,
    high_water_mark,
    merge_upsert,
    read_parquet_table,
    replace_catalog_table,
    replace_table,
    table_exists,
)
from farebox.sinks.versions import read_last_load, version

CONFORMED_COLUMNS = ["trip_id", "vendor_id", "service_type", *[c for c in STAGED_GREEN_COLUMNS if c != "vendor_id"],
                     "payment_type_description"]
FACT_COLUMNS = [f.name for f in FACT_TRIPS.fields]
SERVICES = ["Green", "Yellow"]


def conformed_trips(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Deduplicated green and yellow trips with a trip id and payment label.

    A NULL payment code becomes 0; a code without a lookup row is labelled
    ``Unknown``.  Per trip key (vendor, pickup time, pickup location,
    service) the row with the earliest drop-off is kept, NULL drop-off last.
    Amounts and durations are not corrected here.
    """
    labelled = join_payment_lookup(unioned, payment_types, "payment_type", "description",
                                   default_code=0, default_label="Unknown")
    deduped = dedupe_first(labelled, TRIP_KEY, ["dropoff_datetime"])
    with_id = deduped.withColumn("trip_id", surrogate_key(*TRIP_KEY))
    return with_id.select(*CONFORMED_COLUMNS)


def fact_trips(conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """The 27-column trip fact: zones and boroughs for both roles and the
    duration in minute boundaries crossed.  No trip is dropped."""
    joined = add_zone_roles(conformed, zones, {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"})
    joined = joined.withColumn("trip_duration_minutes",
                               boundary_diff("MINUTE", "pickup_datetime", "dropoff_datetime"))
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in FACT_TRIPS.fields])


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month of pickup and service.

    Ids sharing a zone name merge; trips without a zone form one group,
    labelled ``Unknown Zone`` after grouping.  Sums stay exact decimals and
    means are doubles over non-NULL values.
    """
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("revenue_month")
    amounts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
               "improvement_surcharge", "total_amount"]
    names = ["fare", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
             "improvement_surcharge", "total_amount"]
    agg = fact.groupBy("pickup_zone", month, "service_type").agg(
        *[F.sum(a).alias(f"revenue_monthly_{n}") for a, n in zip(amounts, names)],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )
    return agg.withColumn("pickup_zone", F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")))


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Each distinct vendor of the fact with its company name."""
    return fact.select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def monthly_trip_total(mart: DataFrame, service: str, month: str) -> DataFrame:
    """Trips of one service in one month, summed across zones (0 when none)."""
    rows = mart.where((F.col("service_type") == service)
                      & (F.col("revenue_month") == F.lit(month).cast("date")))
    return rows.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("long").alias("total_trips"))


def best_zone_of_year(mart: DataFrame, service: str, year: int) -> DataFrame:
    """The zone with a service's highest revenue in a year; ties by name."""
    rows = mart.where((F.col("service_type") == service) & (F.year("revenue_month") == year))
    per_zone = rows.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue"))
    return per_zone.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()).limit(1)


def fact_tests(fact: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """The declared data tests of the trip fact; ``zone_dim`` is the zone dimension.

    Not-null, accepted values and both zone relationships share one pass
    over the fact (zone ids are broadcast after a size check); uniqueness
    of ``trip_id`` is a second, grouped pass.
    """
    required = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]
    keys = bounded_broadcast(zone_dim.select(F.col("location_id").alias("_k")).distinct())
    df = fact.select(*required, "pickup_location_id", "dropoff_location_id")
    df = df.join(keys.select(F.col("_k").alias("_kp")), F.col("pickup_location_id") == F.col("_kp"), "left")
    df = df.join(keys.select(F.col("_k").alias("_kd")), F.col("dropoff_location_id") == F.col("_kd"), "left")
    service = F.col("service_type")
    agg = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(required)],
        F.count_distinct(F.when(~service.isin(SERVICES), service)).alias("_acc"),
        F.count_if(F.col("pickup_location_id").isNotNull() & F.col("_kp").isNull()).alias("_rp"),
        F.count_if(F.col("dropoff_location_id").isNotNull() & F.col("_kd").isNull()).alias("_rd"),
    )
    one_pass = rows_from_counts(agg, [("not_null", c, f"_nn{i}") for i, c in enumerate(required)]
                                + [("accepted_values", "service_type", "_acc"),
                                   ("relationships", "pickup_location_id", "_rp"),
                                   ("relationships", "dropoff_location_id", "_rd")])
    return one_pass.unionByName(check_unique(fact, "trip_id")).select(F.lit("fact_trips").alias("model"), "*")


def mart_tests(mart: DataFrame) -> DataFrame:
    """The declared data tests of the revenue mart."""
    parts = [
        column_checks(mart, ["pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
                             "total_monthly_trips"], {"service_type": SERVICES}),
        check_unique_combination(mart, ["pickup_zone", "revenue_month", "service_type"]),
    ]
    return _union(parts).select(F.lit("monthly_zone_revenue").alias("model"), "*")


def staging_tests(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Declared not-null tests of the three staged layouts."""
    parts = [
        not_null_counts(green, ["vendor_id", "pickup_datetime"]).select(F.lit("stage_green_trips").alias("model"), "*"),
        not_null_counts(yellow, ["vendor_id", "pickup_datetime"]).select(F.lit("stage_yellow_trips").alias("model"), "*"),
        not_null_counts(fhv, ["dispatching_base_num", "affiliated_base_number", "pickup_datetime"])
        .select(F.lit("stage_fhv_trips").alias("model"), "*"),
    ]
    return _union(parts)


def conformed_tests(conformed: DataFrame) -> DataFrame:
    """Declared tests of the conformed trips."""
    parts = [
        column_checks(conformed, ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"],
                      {"service_type": SERVICES}),
        check_unique(conformed, "trip_id"),
    ]
    return _union(parts).select(F.lit("conformed_trips").alias("model"), "*")


def dimension_tests(zone_dim: DataFrame, vendors: DataFrame) -> DataFrame:
    """Declared key tests of the zone and vendor dimensions."""
    parts = [
        not_null_counts(zone_dim, ["location_id"]).unionByName(check_unique(zone_dim, "location_id"))
        .select(F.lit("dim_zones").alias("model"), "*"),
        not_null_counts(vendors, ["vendor_id"]).unionByName(check_unique(vendors, "vendor_id"))
        .select(F.lit("dim_vendors").alias("model"), "*"),
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class BuildResult:
    """Outcome of a warehouse build: one row per model and the test rows."""

    models: list[tuple[str, str, int | None]] = field(default_factory=list)
    tests: list[DataFrame] = field(default_factory=list)
    ok: bool = True


def load_raw_tables(spark: SparkSession, inputs: dict[str, DataFrame], out_dir: str,
                    database: str | None = None) -> dict[str, str]:
    """Write one raw table per service, replacing any earlier one; returns their paths.

    Each input frame stands for a service's monthly files, already aligned
    by column name (see ``sources.files.scan_union_by_name``).  With
    ``database``, the tables are also registered there, creating the
    database when it is absent.
    """
    paths = {}
    for service, df in inputs.items():
        path = f"{out_dir}/raw_{service}"
        if database:
            replace_catalog_table(spark, df, database, f"{service}_tripdata", path, f"{out_dir}/{database}.db")
        else:
            replace_table(df, path)
        paths[service] = path
    return paths


def build_warehouse(spark: SparkSession, green_raw: DataFrame, yellow_raw: DataFrame, fhv_raw: DataFrame,
                    zones: DataFrame, payment_types: DataFrame, out_dir: str) -> BuildResult:
    """Run the whole warehouse: raw tables, staging, models, then their tests.

    Models are built in dependency order and each is written as a table,
    replacing the previous one.  After a model its tests run; when one fails,
    every model depending on it is skipped and the result is not ok.
    """
    result = BuildResult()
    raw = load_raw_tables(spark, {"green": green_raw, "yellow": yellow_raw, "fhv": fhv_raw}, out_dir)

    def write(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = f"{out_dir}/{name}"
        replace_table(df, path, partition_by, dealt=True)
        stored = read_parquet_table(spark, path)
        result.models.append((name, "success", stored.count()))
        return stored

    def skip(name: str) -> None:
        result.models.append((name, "skipped", None))

    zones_t = write("dim_zones", dim_zones(zones))
    write("stage_fhv_trips", stage_fhv(spark.read.parquet(raw["fhv"])))
    unioned = union_services(stage_green(spark.read.parquet(raw["green"])),
                             stage_yellow(spark.read.parquet(raw["yellow"])))
    conformed = write("conformed_trips", conformed_trips(unioned, payment_types))
    # Stored as refresh_fact_trips keeps it, so that later runs can merge into it.
    fact = write("fact_trips", fact_by_month(conformed, zones), (FACT_PARTITION,)).drop(FACT_PARTITION)
    tests = fact_tests(fact, zones_t).cache()
    result.tests.append(tests)
    fact_ok = tests.where(F.col("status") != "pass").limit(1).count() == 0
    if fact_ok:
        write("dim_vendors", dim_vendors(fact))
        mart = write("monthly_zone_revenue", monthly_zone_revenue(fact))
        mt = mart_tests(mart).cache()
        result.tests.append(mt)
        result.ok = mt.where(F.col("status") != "pass").limit(1).count() == 0
    else:
        result.ok = False
        skip("dim_vendors")
        skip("monthly_zone_revenue")
    return result


FACT_PARTITION = "pickup_month"


def with_partition(fact: DataFrame) -> DataFrame:
    """The fact with its storage partition column, the first day of the pickup month."""
    return fact.withColumn(FACT_PARTITION, F.trunc(F.col("pickup_datetime").cast("date"), "month"))


def fact_by_month(conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """The fact with its partition column, checked against its contract and dealt out by pickup month, ready to be stored.

    Trips move before they get their id, zones and boroughs, which would be more than half of what is shuffled.
    """
    dealt = with_partition(conformed.drop("trip_id")).hint("rebalance", FACT_PARTITION)
    fact = fact_trips(dealt.withColumn("trip_id", surrogate_key(*TRIP_KEY)), zones)
    assert_contract(fact, FACT_TRIPS, "fact_trips")
    return with_partition(fact)


def refresh_fact_trips(spark: SparkSession, path: str, conformed: DataFrame, zones: DataFrame,
                       look_back: str | None = None) -> None:
    """Keep the fact table at ``path`` current.

    An absent or empty table gets a full build.  Otherwise only conformed
    trips picked up strictly after the table's latest pickup are built and
    merged on ``trip_id`` (matches replaced, others inserted), rewriting only
    the months they fall in.  The mark is read from the newest month
    partition, not from the whole table.  ``look_back`` (e.g. ``"3 days"``) widens the
    mark to catch late rows; the default keeps the strict rule.  The fact
    contract is checked before every write.
    """
    existing = read_parquet_table(spark, path) if table_exists(spark, path) else None
    if existing is not None and existing.limit(1).count() == 0:
        existing = None
    if existing is None:
        replace_table(fact_by_month(conformed, zones), path, [FACT_PARTITION], dealt=True)
        return
    mark = high_water_mark(spark, path, "pickup_datetime", FACT_PARTITION)
    source = conformed
    if mark is not None:
        bound = time_literal(mark)
        if look_back:
            bound = bound - F.expr(f"INTERVAL {look_back}")
        source = conformed.where(F.col("pickup_datetime") > bound)
    # trip_id is a key of (vendor, pickup, location, service), so a trip never changes month.
    merge_upsert(spark, path, fact_by_month(source, zones), ["trip_id"], FACT_PARTITION, partition_follows_key=True, dealt=True)


def backfill_late_trips(spark: SparkSession, path: str, conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the trips whose key the fact table at ``path`` lacks; returns the added rows.

    The strict refresh skips trips that arrive after later pickups were loaded.  Rows already in the table stay as
    they are, and running this again adds nothing.  Only the table's key columns are read.
    """
    known = read_parquet_table(spark, path, merge_schema=False).select(*[F.col(k).alias(f"_{k}") for k in TRIP_KEY])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in TRIP_KEY])
    late = conformed.drop("trip_id").join(known, same, "left_anti")
    append_table(fact_by_month(late, zones), path, [FACT_PARTITION], dealt=True)
    return read_last_load(spark, path, version(spark, path)).drop(FACT_PARTITION)


def refresh_warehouse(spark: SparkSession, green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame,
                      payment_types: DataFrame, out_dir: str) -> DataFrame:
    """Build the warehouse below ``out_dir``, or bring the one there up to date; returns its data tests.

    The first run writes the zone dimension, fact, vendor dimension and revenue mart in full.  Later runs merge
    newer trips into the fact and replace the others.  Failing tests are reported and hold nothing back.
    """
    conformed = conformed_trips(union_services(stage_green(green_raw), stage_yellow(yellow_raw)), payment_types)
    replace_table(dim_zones(zones), f"{out_dir}/dim_zones")
    refresh_fact_trips(spark, f"{out_dir}/fact_trips", conformed, zones)
    fact = read_fact(spark, f"{out_dir}/fact_trips", merge_schema=False)
    replace_table(dim_vendors(fact), f"{out_dir}/dim_vendors")
    replace_table(monthly_zone_revenue(fact), f"{out_dir}/monthly_zone_revenue")
    mart = spark.read.parquet(f"{out_dir}/monthly_zone_revenue")
    tests = fact_tests(fact, dim_zones(zones)).unionByName(mart_tests(mart))
    replace_table(tests, f"{out_dir}/data_tests")
    return spark.read.parquet(f"{out_dir}/data_tests")


def read_fact(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """The stored fact without its partition column.

    Schema merging picks up columns added by later refreshes; a fact written
    once under its fixed layout can skip it.
    """
    return read_parquet_table(spark, path, merge_schema).drop(FACT_PARTITION)


__all__ = [
    "BuildResult", "DataQualityError", "backfill_late_trips", "build_warehouse", "conformed_trips", "dim_vendors", "fact_trips",
    "fact_tests", "mart_tests", "monthly_zone_revenue", "refresh_fact_trips", "refresh_warehouse",
    "read_fact",
]
