"""Quality checks over the raw source tables.

Each job returns one row per checked (table, column) with the number of
failures and ``'pass'`` / ``'fail'``.  Checks of one table share one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import tables as t
from farebox.functions.columns import boundary_diff, elapsed_diff
from farebox.jobs.common import load, start
from farebox.sinks.tables import table_exists
from farebox.operators.quality import (
    any_negative,
    check_unique,
    not_null_counts,
    relationship_counts,
    status,
)

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "total_amount", "congestion_surcharge"]
NEGATIVE_AMOUNT_COLUMNS = {t.YELLOW: _AMOUNTS + ["airport_fee"], t.GREEN: _AMOUNTS + ["ehail_fee"]}

CHECK_DROPOFF_AFTER_PICKUP_SQL = """
SELECT 'yellow_trips' AS table_name,
       CAST(count(*) FILTER (WHERE NOT (tpep_dropoff_datetime > tpep_pickup_datetime)) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT) AS null_dropoffs,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE NOT (tpep_dropoff_datetime > tpep_pickup_datetime)) = 0
            THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'green_trips',
       CAST(count(*) FILTER (WHERE NOT (lpep_dropoff_datetime > lpep_pickup_datetime)) AS BIGINT),
       CAST(count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS BIGINT),
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE NOT (lpep_dropoff_datetime > lpep_pickup_datetime)) = 0
            THEN 'pass' ELSE 'fail' END
FROM green_trips
"""

CHECK_TRIP_DURATION_SQL = """
SELECT table_name, CAST(count(*) FILTER (WHERE date_diff('hour', p, d) > 24) AS BIGINT) AS failures,
       CASE WHEN count(*) FILTER (WHERE date_diff('hour', p, d) > 24) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT 'yellow_trips' AS table_name, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips
      UNION ALL SELECT 'green_trips', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
      UNION ALL SELECT 'fhv_trips', pickup_datetime, dropOff_datetime FROM fhv_trips)
GROUP BY table_name
"""

CHECK_NEGATIVE_AMOUNTS_SQL = """
SELECT table_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'yellow_trips' AS table_name,
         count(*) FILTER (WHERE least(fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                                      total_amount, congestion_surcharge, airport_fee) < 0) AS failures
  FROM yellow_trips
  UNION ALL
  SELECT 'green_trips',
         count(*) FILTER (WHERE least(fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                                      total_amount, congestion_surcharge, ehail_fee) < 0)
  FROM green_trips
)
"""

CHECK_NOT_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM {n}"
    for n in t.SOURCE_TABLES)

_NOT_NULL_YELLOW = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                    "payment_type", "total_amount"]

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT 'not_null' AS \"check\", '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM yellow_trips"
    for c in _NOT_NULL_YELLOW)

CHECK_PAYMENT_LOOKUP_SQL = """
SELECT "check", "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'not_null' AS "check", 'payment_type_id' AS "column",
         count(*) FILTER (WHERE payment_type_id IS NULL) AS failures FROM payment_methods
  UNION ALL
  SELECT 'unique', 'payment_type_id', count(*)
  FROM (SELECT payment_type_id FROM payment_methods WHERE payment_type_id IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'not_null', 'payment_type_name', count(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_methods
)
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT table_name, 'accepted_values' AS "check", "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'yellow_trips' AS table_name, 'payment_type' AS "column",
         count(DISTINCT payment_type) FILTER (WHERE payment_type NOT IN (0,1,2,3,4,5,6)) AS failures FROM yellow_trips
  UNION ALL SELECT 'yellow_trips', 'VendorID',
         count(DISTINCT VendorID) FILTER (WHERE VendorID NOT IN (1,2,4)) FROM yellow_trips
  UNION ALL SELECT 'green_trips', 'payment_type',
         count(DISTINCT payment_type) FILTER (WHERE payment_type NOT IN (0,1,2,3,4,5,6)) FROM green_trips
  UNION ALL SELECT 'green_trips', 'VendorID',
         count(DISTINCT VendorID) FILTER (WHERE VendorID NOT IN (1,2,4)) FROM green_trips
)
"""

CHECK_ZONE_RELATIONSHIP_SQL = """
SELECT table_name, 'relationships' AS "check", "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'yellow_trips' AS table_name, 'PULocationID' AS "column", count(*) AS failures FROM yellow_trips
    WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
  UNION ALL SELECT 'yellow_trips', 'DOLocationID', count(*) FROM yellow_trips
    WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)
  UNION ALL SELECT 'green_trips', 'PULocationID', count(*) FROM green_trips
    WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
  UNION ALL SELECT 'green_trips', 'DOLocationID', count(*) FROM green_trips
    WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)
  UNION ALL SELECT 'fhv_trips', 'PUlocationID', count(*) FROM fhv_trips
    WHERE PUlocationID IS NOT NULL AND PUlocationID NOT IN (SELECT LocationID FROM taxi_zones)
  UNION ALL SELECT 'fhv_trips', 'DOlocationID', count(*) FROM fhv_trips
    WHERE DOlocationID IS NOT NULL AND DOlocationID NOT IN (SELECT LocationID FROM taxi_zones)
)
"""

CHECK_SOURCE_FRESHNESS_SQL = """
SELECT table_name, max_pickup, age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT table_name, max(p) AS max_pickup,
         CAST(date_sub('hour', max(p), TIMESTAMP '2022-01-02 00:00:00') AS BIGINT) AS age_hours
  FROM (SELECT 'yellow_trips' AS table_name, tpep_pickup_datetime AS p FROM yellow_trips
        UNION ALL SELECT 'green_trips', lpep_pickup_datetime FROM green_trips
        UNION ALL SELECT 'fhv_trips', pickup_datetime FROM fhv_trips)
  GROUP BY table_name
)
"""


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_dropoff_after_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Every drop-off strictly after its pickup, per raw table; an empty table fails."""
    start(spark)
    parts = []
    for name in (t.YELLOW, t.GREEN):
        p, d = F.col(t.PICKUP_COLUMN[name]), F.col(t.DROPOFF_COLUMN[name])
        df = load(spark, root, name, t.PICKUP_COLUMN[name], t.DROPOFF_COLUMN[name])
        agg = df.agg(F.count_if(~(d > p)).alias("failures"), F.count_if(d.isNull()).alias("null_dropoffs"),
                     F.count(F.lit(1)).alias("_n"))
        parts.append(agg.select(
            F.lit(name).alias("table_name"), "failures", "null_dropoffs",
            F.when((F.col("_n") > 0) & (F.col("failures") == 0), "pass").otherwise("fail").alias("status")))
    return _union(parts)


def check_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Trips crossing more than 24 hour boundaries, per raw table."""
    start(spark)
    parts = []
    for name in t.TRIP_TABLES:
        df = load(spark, root, name, t.PICKUP_COLUMN[name], t.DROPOFF_COLUMN[name])
        agg = df.agg(F.count_if(boundary_diff("HOUR", t.PICKUP_COLUMN[name], t.DROPOFF_COLUMN[name]) > 24)
                     .alias("failures"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "failures", status(F.col("failures")).alias("status")))
    return _union(parts)


def check_negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Trips with at least one negative amount (NULLs ignored), per raw table."""
    start(spark)
    parts = []
    for name, cols in NEGATIVE_AMOUNT_COLUMNS.items():
        df = load(spark, root, name, *cols)
        agg = df.agg(F.count_if(any_negative(cols)).alias("failures"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "failures", status(F.col("failures")).alias("status")))
    return _union(parts)


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Each source table has at least one row; a missing table counts 0 rows and fails."""
    start(spark)
    parts = []
    for name in t.SOURCE_TABLES:
        if table_exists(spark, t.table_path(root, name)):
            agg = load(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            agg = spark.range(1).select(F.lit(0).cast("long").alias("row_count"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count",
                                F.when(F.col("row_count") > 0, "pass").otherwise("fail").alias("status")))
    return _union(parts)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL rows per required yellow column."""
    start(spark)
    return not_null_counts(load(spark, root, t.YELLOW, *_NOT_NULL_YELLOW), _NOT_NULL_YELLOW)


def check_payment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Payment lookup codes unique and not NULL, names not NULL."""
    start(spark)
    pm = load(spark, root, t.PAYMENT_METHODS)
    nn = not_null_counts(pm, ["payment_type_id", "payment_type_name"])
    return nn.unionByName(check_unique(pm, "payment_type_id"))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw payment codes and vendor ids outside their allowed lists."""
    start(spark)
    parts = []
    for name in (t.YELLOW, t.GREEN):
        df = load(spark, root, name, "payment_type", "VendorID")
        agg = df.agg(
            F.count_distinct(F.when(~F.col("payment_type").isin(list(range(7))), F.col("payment_type"))).alias("_p"),
            F.count_distinct(F.when(~F.col("VendorID").isin([1, 2, 4]), F.col("VendorID"))).alias("_v"))
        rows = agg.select(F.explode(F.array(
            F.struct(F.lit("payment_type").alias("column"), F.col("_p").alias("failures")),
            F.struct(F.lit("VendorID").alias("column"), F.col("_v").alias("failures")),
        )).alias("r")).select("r.*")
        parts.append(rows.select(F.lit(name).alias("table_name"), F.lit("accepted_values").alias("check"),
                                 "column", "failures", status(F.col("failures")).alias("status")))
    return _union(parts)


def check_zone_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose location ids have no zone, per location column."""
    start(spark)
    zones = load(spark, root, t.ZONES)
    cols = {t.YELLOW: ["PULocationID", "DOLocationID"], t.GREEN: ["PULocationID", "DOLocationID"],
            t.FHV: ["PUlocationID", "DOlocationID"]}
    parts = []
    for name, cs in cols.items():
        r = relationship_counts(load(spark, root, name, *cs), cs, zones, "LocationID")
        parts.append(r.select(F.lit(name).alias("table_name"), "check", "column", "failures", "status"))
    return _union(parts)


def check_source_freshness(spark: SparkSession, root: str, now: str = "2022-01-02 00:00:00",
                           warn_hours: int = 24, error_hours: int = 48) -> DataFrame:
    """Age of the newest pickup per raw table graded pass, warn or error."""
    start(spark)
    now_col = F.lit(now).cast("timestamp_ntz")
    parts = []
    for name in t.TRIP_TABLES:
        agg = load(spark, root, name, t.PICKUP_COLUMN[name]).agg(F.max(t.PICKUP_COLUMN[name]).alias("max_pickup"))
        age = elapsed_diff("HOUR", F.col("max_pickup"), now_col)
        parts.append(agg.select(
            F.lit(name).alias("table_name"), "max_pickup", age.alias("age_hours"),
            F.when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass").alias("status")))
    return _union(parts)
