"""Warehouse jobs: staging, conformed trips, fact, marts and their tests.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw
tables as ``<name>.parquet``.  The ``*_SQL`` constants state the same
results in plain SQL (DuckDB dialect) over those tables; the test-suite
compares the jobs with them.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import tables as t
from farebox.jobs.common import load, start, work_dir
from farebox.operators import lookups, staging
from farebox.operators.dedupe import dedupe_first
from farebox.operators.filters import filter_after_high_water
from farebox.operators.quality import assert_contract, check_unique, check_unique_combination, contract_rows
from farebox.plans import warehouse as wh
from farebox.schemas import FACT_TRIPS, TRIP_KEY
from farebox.sinks.tables import append_new_columns, merge_upsert, read_parquet_table, replace_table

# --- SQL statements of the results ----------------------------------------------

_MONEY = "CAST({c} AS DECIMAL(18,3)) AS {c}"

STAGED_GREEN_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_MONEY.format(c='trip_distance')}, CAST(trip_type AS INTEGER) AS trip_type,
       {_MONEY.format(c='fare_amount')}, {_MONEY.format(c='extra')}, {_MONEY.format(c='mta_tax')},
       {_MONEY.format(c='tip_amount')}, {_MONEY.format(c='tolls_amount')}, {_MONEY.format(c='ehail_fee')},
       {_MONEY.format(c='improvement_surcharge')}, {_MONEY.format(c='total_amount')},
       CAST(payment_type AS INTEGER) AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGED_YELLOW_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_MONEY.format(c='trip_distance')},
       {_MONEY.format(c='fare_amount')}, {_MONEY.format(c='extra')}, {_MONEY.format(c='mta_tax')},
       {_MONEY.format(c='tip_amount')}, {_MONEY.format(c='tolls_amount')},
       {_MONEY.format(c='improvement_surcharge')}, {_MONEY.format(c='total_amount')},
       CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGED_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       PUlocationID AS pickup_location_id, DOlocationID AS dropoff_location_id,
       SR_Flag AS shared_ride_flag, coalesce(Affiliated_base_number, dispatching_base_num) AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

_UNION_COLUMNS = ("vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
                  "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, "
                  "extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, "
                  "payment_type")

UNION_SERVICES_SQL = f"""
SELECT {_UNION_COLUMNS}, 'Green' AS service_type FROM ({STAGED_GREEN_SQL}) g
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, 1 AS trip_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, improvement_surcharge, total_amount,
       payment_type, 'Yellow' AS service_type
FROM ({STAGED_YELLOW_SQL}) y
"""

_TIE_ORDER = ("rate_code_id, dropoff_location_id, store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
              "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, "
              "total_amount, payment_type")


def _nulls_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


DEDUPE_TRIPS_SQL = f"""
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, dropoff_datetime, fare_amount, total_amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
                               ORDER BY dropoff_datetime ASC NULLS LAST, {_nulls_last(_TIE_ORDER)}) AS rn
  FROM ({UNION_SERVICES_SQL}) u
) WHERE rn = 1
"""

CONFORMED_TRIPS_SQL = f"""
WITH labelled AS (
  SELECT u.* REPLACE (coalesce(u.payment_type, 0) AS payment_type),
         coalesce(pt.description, 'Unknown') AS payment_type_description
  FROM ({UNION_SERVICES_SQL}) u
  LEFT JOIN payment_types pt ON coalesce(u.payment_type, 0) = pt.payment_type
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
                               ORDER BY dropoff_datetime ASC NULLS LAST, {_nulls_last(_TIE_ORDER)},
                                        payment_type_description ASC NULLS LAST) AS rn
  FROM labelled
)
SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(service_type, '_dbt_utils_surrogate_key_null_'))) AS trip_id,
       vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
       payment_type_description
FROM ranked WHERE rn = 1
"""

FACT_TRIPS_SQL = f"""
WITH c AS ({CONFORMED_TRIPS_SQL})
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
       c.pickup_location_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       c.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count, c.trip_distance,
       c.trip_type, CAST(date_diff('minute', c.pickup_datetime, c.dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee, c.improvement_surcharge,
       c.total_amount, c.payment_type, c.payment_type_description
FROM c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.LocationID
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, revenue_month, service_type,
       revenue_monthly_fare, revenue_monthly_extra, revenue_monthly_mta_tax, revenue_monthly_tip_amount,
       revenue_monthly_tolls_amount, revenue_monthly_ehail_fee, revenue_monthly_improvement_surcharge,
       revenue_monthly_total_amount, total_monthly_trips, avg_monthly_passenger_count, avg_monthly_trip_distance
FROM (
  SELECT pickup_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
         CAST(sum(fare_amount) AS DECIMAL(28,3)) AS revenue_monthly_fare,
         CAST(sum(extra) AS DECIMAL(28,3)) AS revenue_monthly_extra,
         CAST(sum(mta_tax) AS DECIMAL(28,3)) AS revenue_monthly_mta_tax,
         CAST(sum(tip_amount) AS DECIMAL(28,3)) AS revenue_monthly_tip_amount,
         CAST(sum(tolls_amount) AS DECIMAL(28,3)) AS revenue_monthly_tolls_amount,
         CAST(sum(ehail_fee) AS DECIMAL(28,3)) AS revenue_monthly_ehail_fee,
         CAST(sum(improvement_surcharge) AS DECIMAL(28,3)) AS revenue_monthly_improvement_surcharge,
         CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue_monthly_total_amount,
         CAST(count(*) AS BIGINT) AS total_monthly_trips,
         avg(CAST(passenger_count AS DOUBLE)) AS avg_monthly_passenger_count,
         avg(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
  FROM ({FACT_TRIPS_SQL}) f
  GROUP BY 1, 2, 3
)
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

DIM_VENDORS_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({FACT_TRIPS_SQL}) f
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS total_trips
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND revenue_month = DATE '2020-10-01'
"""

BEST_ZONE_OF_YEAR_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS total_revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND year(revenue_month) = 2020
GROUP BY pickup_zone
ORDER BY total_revenue DESC NULLS LAST, pickup_zone ASC NULLS LAST
LIMIT 1
"""

CHECK_UNIQUE_TRIP_ID_SQL = f"""
SELECT 'unique' AS "check", 'trip_id' AS "column", CAST(count(*) AS BIGINT) AS failures,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT trip_id FROM ({FACT_TRIPS_SQL}) f WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)
"""

CHECK_MART_KEY_UNIQUE_SQL = f"""
SELECT 'unique_combination' AS "check", 'pickup_zone,revenue_month,service_type' AS "column",
       CAST(count(*) AS BIGINT) AS failures, CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT 1 FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
      GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1)
"""

COUNT_FHV_TRIPS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS trips FROM ({STAGED_FHV_SQL}) s
WHERE pickup_datetime >= TIMESTAMP '2021-01-01' AND pickup_datetime < TIMESTAMP '2022-01-01'
"""

# --- jobs ------------------------------------------------------------------------


def _unioned(spark: SparkSession, root: str) -> DataFrame:
    return staging.union_services(staging.stage_green(load(spark, root, t.GREEN)),
                                  staging.stage_yellow(load(spark, root, t.YELLOW)))


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    return wh.conformed_trips(_unioned(spark, root), load(spark, root, t.PAYMENT_TYPES))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return wh.fact_trips(_conformed(spark, root), load(spark, root, t.ZONES))


def _stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact, check its contract, write it and return the stored table."""
    path = f"{work_dir(spark, 'fact_trips')}/fact_trips"
    # Stored by pickup month, the layout the incremental refresh merges into.
    replace_table(wh.fact_by_month(_conformed(spark, root), load(spark, root, t.ZONES)), path, [wh.FACT_PARTITION], dealt=True)
    return wh.read_fact(spark, path, merge_schema=False)


def _stored_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart straight from the fact plan (dedup shuffle, then aggregate) and store it."""
    fact = _fact(spark, root)
    assert_contract(fact, FACT_TRIPS, "fact_trips")
    mart = wh.monthly_zone_revenue(fact)
    path = f"{work_dir(spark, 'monthly_zone_revenue')}/monthly_zone_revenue"
    replace_table(mart, path)
    return spark.read.parquet(path)


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with a vendor, renamed to snake_case and cast to declared types."""
    start(spark)
    return staging.stage_green(load(spark, root, t.GREEN))


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a vendor, renamed and cast (17 columns)."""
    start(spark)
    return staging.stage_yellow(load(spark, root, t.YELLOW))


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips with a dispatching base; affiliated base defaults to it."""
    start(spark)
    return staging.stage_fhv(load(spark, root, t.FHV))


def count_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips picked up in 2021."""
    start(spark)
    staged = staging.stage_fhv(load(spark, root, t.FHV))
    year = staged.where((F.col("pickup_datetime") >= F.lit("2021-01-01").cast("timestamp_ntz"))
                        & (F.col("pickup_datetime") < F.lit("2022-01-01").cast("timestamp_ntz")))
    return year.agg(F.count(F.lit(1)).alias("trips"))


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup with declared types, written as a table and read back."""
    start(spark)
    path = f"{work_dir(spark, 'dim_zones')}/dim_zones"
    replace_table(lookups.dim_zones(load(spark, root, t.ZONES)), path)
    return spark.read.parquet(path)


def union_services(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips in one 20-column layout."""
    start(spark)
    return _unioned(spark, root)


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    """One trip per key: the earliest drop-off wins."""
    start(spark)
    kept = dedupe_first(_unioned(spark, root), TRIP_KEY, ["dropoff_datetime"])
    return kept.select(*TRIP_KEY, "dropoff_datetime", "fare_amount", "total_amount")


def conformed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated green and yellow trips with trip id and payment label."""
    start(spark)
    return _conformed(spark, root)


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact, contract-checked, written and read back."""
    start(spark)
    return _stored_fact(spark, root)


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The revenue mart, written as a table (replacing the last) and read back."""
    start(spark)
    return _stored_mart(spark, root)


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors of the fact with their company names."""
    start(spark)
    return wh.dim_vendors(_fact(spark, root))


def monthly_trip_total(spark: SparkSession, root: str) -> DataFrame:
    """Green trips of October 2020, re-aggregated from the mart."""
    start(spark)
    return wh.monthly_trip_total(wh.monthly_zone_revenue(_fact(spark, root)), "Green", "2020-10-01")


def best_zone_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Zone with the highest green revenue in 2020."""
    start(spark)
    return wh.best_zone_of_year(wh.monthly_zone_revenue(_fact(spark, root)), "Green", 2020)


def check_unique_trip_id(spark: SparkSession, root: str) -> DataFrame:
    """trip_id of the fact never repeats."""
    start(spark)
    return check_unique(_fact(spark, root), "trip_id")


def check_mart_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """One mart row per zone, month and service."""
    start(spark)
    return check_unique_combination(wh.monthly_zone_revenue(_fact(spark, root)),
                                    ["pickup_zone", "revenue_month", "service_type"])


def check_fact_contract(spark: SparkSession, root: str) -> DataFrame:
    """The fact frame about to be written against its declared 27 columns."""
    start(spark)
    return contract_rows(spark, _fact(spark, root), FACT_TRIPS)


def warehouse_tests(spark: SparkSession, root: str) -> DataFrame:
    """Every declared data test of the fact and the revenue mart."""
    start(spark)
    fact = _stored_fact(spark, root)
    mart = wh.monthly_zone_revenue(fact)
    return wh.fact_tests(fact, lookups.dim_zones(load(spark, root, t.ZONES))).unionByName(wh.mart_tests(mart))


class DataTestsFailed(UserWarning):
    """A run finished, but data tests failed; the command line then exits with 1."""


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole warehouse run; one row per model with its status and stored rows."""
    start(spark)
    out = work_dir(spark, "warehouse")
    result = wh.build_warehouse(
        spark, load(spark, root, t.GREEN), load(spark, root, t.YELLOW), load(spark, root, t.FHV),
        load(spark, root, t.ZONES), load(spark, root, t.PAYMENT_TYPES), out)
    if not result.ok:
        warnings.warn("data tests failed; see warehouse_tests", DataTestsFailed, stacklevel=2)
    return spark.createDataFrame(result.models, "model string, status string, rows bigint")


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """One raw table per service, columns aligned by name; rows and columns stored."""
    start(spark)
    out = work_dir(spark, "raw")
    inputs = {"yellow": load(spark, root, t.YELLOW), "green": load(spark, root, t.GREEN),
              "fhv": load(spark, root, t.FHV)}
    database = f"raw_{os.path.basename(out).split('-')[-1]}"
    wh.load_raw_tables(spark, inputs, out, database)
    rows = []
    for service in inputs:
        stored = spark.table(f"{database}.{service}_tripdata")
        rows.append((service, stored.count(), len(stored.columns)))
    return spark.createDataFrame(rows, "service string, rows_loaded bigint, columns_loaded int")


def new_trips_since_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Conformed trips picked up after the latest pickup of a 2020 fact table."""
    start(spark)
    fact = _stored_fact(spark, root)
    target = fact.where(F.col("pickup_datetime") < F.lit("2021-01-01").cast("timestamp_ntz"))
    conformed = spark.read.parquet(_conformed_path(spark, root))
    return filter_after_high_water(conformed, target, "pickup_datetime").select(
        "trip_id", "service_type", "pickup_datetime")


def _conformed_path(spark: SparkSession, root: str) -> str:
    path = f"{work_dir(spark, 'conformed_trips')}/conformed_trips"
    replace_table(_conformed(spark, root), path)
    return path


def merge_upsert_trips(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the second half of 2021 (June overlapping) into a fact holding trips before July."""
    start(spark)
    fact = _stored_fact(spark, root)
    part = F.trunc(F.col("pickup_datetime").cast("date"), "month")
    target_path = f"{work_dir(spark, 'merge_upsert')}/fact_trips"
    target = fact.where(F.col("pickup_datetime") < F.lit("2021-07-01").cast("timestamp_ntz"))
    replace_table(target.withColumn(wh.FACT_PARTITION, part), target_path, [wh.FACT_PARTITION], dealt=True)
    source = fact.where((F.col("pickup_datetime") >= F.lit("2021-06-01").cast("timestamp_ntz"))
                        & (F.col("pickup_datetime") < F.lit("2022-01-01").cast("timestamp_ntz")))
    merge_upsert(spark, target_path, source.withColumn(wh.FACT_PARTITION, part), ["trip_id"], wh.FACT_PARTITION,
                 partition_follows_key=True, dealt=True)
    return read_parquet_table(spark, target_path).select("trip_id", "service_type", "pickup_datetime", "total_amount")


def append_new_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """A 2020 fact written without the payment label gains it from 2021 rows."""
    start(spark)
    fact = _stored_fact(spark, root)
    path = f"{work_dir(spark, 'append_new_columns')}/fact_trips"
    old = fact.where(F.col("pickup_datetime") < F.lit("2021-01-01").cast("timestamp_ntz"))
    replace_table(old.drop("payment_type_description"), path)
    new = fact.where(F.col("pickup_datetime") >= F.lit("2021-01-01").cast("timestamp_ntz"))
    append_new_columns(spark, path, new)
    return read_parquet_table(spark, path).select("trip_id", "pickup_datetime", "payment_type_description")


def refresh_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Full build on trips before 2021, then an incremental refresh on all trips."""
    start(spark)
    conformed = spark.read.parquet(_conformed_path(spark, root))
    zones = load(spark, root, t.ZONES)
    path = f"{work_dir(spark, 'refresh_fact_trips')}/fact_trips"
    first = conformed.where(F.col("pickup_datetime") < F.lit("2021-01-01").cast("timestamp_ntz"))
    wh.refresh_fact_trips(spark, path, first, zones)
    wh.refresh_fact_trips(spark, path, conformed, zones)
    return wh.read_fact(spark, path).select(
        "trip_id", "vendor_id", "service_type", "pickup_location_id", "pickup_datetime", "dropoff_datetime",
        "trip_duration_minutes", "total_amount", "payment_type", "payment_type_description")


MERGE_UPSERT_TRIPS_SQL = f"""
SELECT trip_id, service_type, pickup_datetime, total_amount FROM ({FACT_TRIPS_SQL}) f
WHERE pickup_datetime < TIMESTAMP '2022-01-01'
"""

APPEND_NEW_COLUMNS_SQL = f"""
SELECT trip_id, pickup_datetime,
       CASE WHEN pickup_datetime >= TIMESTAMP '2021-01-01' THEN payment_type_description END
         AS payment_type_description
FROM ({FACT_TRIPS_SQL}) f
"""

NEW_TRIPS_SINCE_HIGH_WATER_SQL = f"""
WITH c AS ({CONFORMED_TRIPS_SQL})
SELECT trip_id, service_type, pickup_datetime FROM c
WHERE pickup_datetime > coalesce((SELECT max(pickup_datetime) FROM c WHERE pickup_datetime < TIMESTAMP '2021-01-01'),
                                 TIMESTAMP '0001-01-01')
"""

REFRESH_FACT_TRIPS_SQL = f"""
SELECT trip_id, vendor_id, service_type, pickup_location_id, pickup_datetime, dropoff_datetime,
       trip_duration_minutes, total_amount, payment_type, payment_type_description
FROM ({FACT_TRIPS_SQL}) f
"""


COUNT_MART_ROWS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
"""


def count_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the revenue mart (one per zone name, month and service)."""
    start(spark)
    return _stored_mart(spark, root).agg(F.count(F.lit(1)).alias("rows"))


def model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Every declared data test of every warehouse model, one row per test.

    Staged layouts, conformed trips, both dimensions, the fact and the mart;
    the conformed trips and fact are stored once and tested from storage.
    """
    start(spark)
    green = staging.stage_green(load(spark, root, t.GREEN))
    yellow = staging.stage_yellow(load(spark, root, t.YELLOW))
    fhv = staging.stage_fhv(load(spark, root, t.FHV))
    conformed = spark.read.parquet(_conformed_path(spark, root))
    zone_dim = lookups.dim_zones(load(spark, root, t.ZONES))
    fact = wh.fact_trips(conformed, load(spark, root, t.ZONES))
    path = f"{work_dir(spark, 'model_tests')}/fact_trips"
    replace_table(fact, path)
    fact = spark.read.parquet(path)
    return (wh.staging_tests(green, yellow, fhv)
            .unionByName(wh.conformed_tests(conformed))
            .unionByName(wh.dimension_tests(zone_dim, wh.dim_vendors(fact)))
            .unionByName(wh.fact_tests(fact, zone_dim))
            .unionByName(wh.mart_tests(wh.monthly_zone_revenue(fact))))


def _test_rows(model: str, checks: list[tuple[str, str, str]]) -> str:
    parts = [f"SELECT '{model}' AS model, '{c}' AS \"check\", '{col}' AS \"column\", CAST(({expr}) AS BIGINT) AS failures"
             for c, col, expr in checks]
    return " UNION ALL ".join(parts)


_FACT_CHECKS = [("not_null", c, f"SELECT count(*) FROM fact WHERE {c} IS NULL")
                for c in ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")] + [
    ("unique", "trip_id", "SELECT count(*) FROM (SELECT trip_id FROM fact WHERE trip_id IS NOT NULL "
                          "GROUP BY trip_id HAVING count(*) > 1)"),
    ("accepted_values", "service_type", "SELECT count(DISTINCT service_type) FROM fact "
                                        "WHERE service_type NOT IN ('Green', 'Yellow')"),
    ("relationships", "pickup_location_id", "SELECT count(*) FROM fact WHERE pickup_location_id IS NOT NULL "
                                            "AND pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones)"),
    ("relationships", "dropoff_location_id", "SELECT count(*) FROM fact WHERE dropoff_location_id IS NOT NULL "
                                             "AND dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones)"),
]
_MART_CHECKS = [("not_null", c, f"SELECT count(*) FROM mart WHERE {c} IS NULL")
                for c in ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
                          "total_monthly_trips")] + [
    ("accepted_values", "service_type", "SELECT count(DISTINCT service_type) FROM mart "
                                        "WHERE service_type NOT IN ('Green', 'Yellow')"),
    ("unique_combination", "pickup_zone,revenue_month,service_type",
     "SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY pickup_zone, revenue_month, service_type "
     "HAVING count(*) > 1)"),
]

WAREHOUSE_TESTS_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}), mart AS ({MONTHLY_ZONE_REVENUE_SQL}),
t AS ({_test_rows("fact_trips", _FACT_CHECKS)} UNION ALL {_test_rows("monthly_zone_revenue", _MART_CHECKS)})
SELECT model, "check", "column", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""

LOAD_RAW_TABLES_SQL = """
SELECT 'yellow' AS service, CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM (DESCRIBE yellow_trips)) AS INTEGER) AS columns_loaded FROM yellow_trips
UNION ALL SELECT 'green', CAST(count(*) AS BIGINT), CAST((SELECT count(*) FROM (DESCRIBE green_trips)) AS INTEGER)
FROM green_trips
UNION ALL SELECT 'fhv', CAST(count(*) AS BIGINT), CAST((SELECT count(*) FROM (DESCRIBE fhv_trips)) AS INTEGER)
FROM fhv_trips
"""

WAREHOUSE_BUILD_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
orphans AS (SELECT count(*) AS n FROM fact
            WHERE (pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones))
               OR (dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones))
               OR trip_id IS NULL OR vendor_id IS NULL OR service_type IS NULL OR pickup_datetime IS NULL
               OR total_amount IS NULL)
SELECT 'dim_zones' AS model, 'success' AS status, CAST(count(*) AS BIGINT) AS rows FROM taxi_zones
UNION ALL SELECT 'stage_fhv_trips', 'success', CAST(count(*) AS BIGINT) FROM ({STAGED_FHV_SQL}) s
UNION ALL SELECT 'conformed_trips', 'success', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'fact_trips', 'success', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'dim_vendors', CASE WHEN (SELECT n FROM orphans) > 0 THEN 'skipped' ELSE 'success' END,
                 CASE WHEN (SELECT n FROM orphans) > 0 THEN NULL
                      ELSE (SELECT CAST(count(DISTINCT vendor_id) AS BIGINT) FROM fact) END
UNION ALL SELECT 'monthly_zone_revenue', CASE WHEN (SELECT n FROM orphans) > 0 THEN 'skipped' ELSE 'success' END,
                 CASE WHEN (SELECT n FROM orphans) > 0 THEN NULL
                      ELSE (SELECT CAST(count(*) AS BIGINT) FROM ({MONTHLY_ZONE_REVENUE_SQL}) m) END
"""


FHV_TRIPS_BY_BASE_SQL = f"""
SELECT upper(trim(dispatching_base_num)) AS base, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       CAST(count(DISTINCT dispatching_base_num) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE shared_ride_flag = 1) AS BIGINT) AS shared_trips
FROM ({STAGED_FHV_SQL}) s
GROUP BY 1, 2
"""


def fhv_trips_by_base(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips per dispatching base and pickup month.

    Base numbers arrive in several spellings (lower case, trailing spaces);
    they are compared trimmed and upper-cased, and ``spellings`` says how
    many raw spellings each base merged.
    """
    start(spark)
    staged = staging.stage_fhv(load(spark, root, t.FHV))
    base = F.upper(F.trim(F.col("dispatching_base_num")))
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month")
    return staged.groupBy(base.alias("base"), month.alias("month")).agg(
        F.count_distinct("dispatching_base_num").alias("spellings"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("shared_ride_flag") == 1).alias("shared_trips"))
