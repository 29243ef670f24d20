"""Questions over the raw trip tables: counts, extremes, top zones and files.

Each job takes ``(spark, data_dir)``.  Filters on pickup times and file
names are literals, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import tables as t
from farebox.functions.columns import fingerprint_text
from farebox.jobs.common import load, start
from farebox.operators import reports
from farebox.operators.filters import filter_dates, filter_time_range, filter_valid_trips
from farebox.operators.lookups import bounded_broadcast

NOV_2021 = ("2021-11-01", "2021-12-01")

COUNT_SHORT_TRIPS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2021-11-01' AND lpep_pickup_datetime < TIMESTAMP '2021-12-01'
  AND trip_distance <= 1.0
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2021-11-01' AND lpep_pickup_datetime < TIMESTAMP '2021-12-01'
  AND trip_distance < 100
ORDER BY trip_distance DESC, pickup_date ASC LIMIT 1
"""

TOP_ZONE_ON_DAY_SQL = """
SELECT z.Zone AS zone, CAST(sum(CAST(g.total_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_amount
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2021-11-18' AND g.lpep_pickup_datetime < TIMESTAMP '2021-11-19'
GROUP BY z.Zone ORDER BY total_amount DESC NULLS LAST, zone ASC NULLS LAST LIMIT 1
"""

LARGEST_TIP_DROPOFF_SQL = """
SELECT pz.Zone AS pu_zone, g.tip_amount, dz.Zone AS do_zone
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2021-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2021-12-01'
  AND pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 41)
ORDER BY g.tip_amount DESC NULLS LAST, do_zone ASC NULLS LAST LIMIT 1
"""

COUNT_TRIPS_ON_DAY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2021-11-15' AND tpep_pickup_datetime < TIMESTAMP '2021-11-16'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT round(max(date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) / 60.0, 6) AS hours
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2021-11.csv'
"""

LEAST_FREQUENT_ZONES_SQL = """
WITH c AS (SELECT CAST(PULocationID AS INTEGER) AS location_id, CAST(count(*) AS BIGINT) AS frequency
           FROM yellow_trips WHERE source_file = 'yellow_tripdata_2021-11.csv' AND PULocationID IS NOT NULL
           GROUP BY 1)
SELECT c.location_id, z.Zone AS zone, c.frequency FROM c LEFT JOIN taxi_zones z ON c.location_id = z.LocationID
WHERE c.frequency = (SELECT min(frequency) FROM c)
"""

COUNT_ZERO_FARES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM yellow_trips
WHERE source_file IN ('yellow_tripdata_2020-01.csv', 'yellow_tripdata_2020-02.csv', 'yellow_tripdata_2020-03.csv',
                      'yellow_tripdata_2020-04.csv', 'yellow_tripdata_2020-05.csv', 'yellow_tripdata_2020-06.csv')
  AND fare_amount = 0
"""

COUNT_DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS locations FROM yellow_trips
"""

DISTINCT_VENDORS_BY_DROPOFF_SQL = """
SELECT DISTINCT VendorID AS vendor_id FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2021-03-01' AND DATE '2021-03-15'
"""

COUNT_BY_SOURCE_FILE_SQL = """
SELECT table_name, fragment, CAST(count(*) FILTER (WHERE strpos(source_file, fragment) > 0) AS BIGINT) AS rows
FROM (SELECT 'yellow_trips' AS table_name, source_file FROM yellow_trips
      UNION ALL SELECT 'green_trips', source_file FROM green_trips) s,
     (VALUES ('2020'), ('2021-03')) f(fragment)
GROUP BY 1, 2
"""

ROWS_OUTSIDE_FILE_MONTH_SQL = """
WITH r AS (
  SELECT source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT source_file, pickup_datetime FROM fhv_trips
), m AS (SELECT source_file, pickup, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE) AS mon FROM r)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pickup < mon OR pickup >= mon + INTERVAL 1 MONTH) AS BIGINT) AS outside,
       CAST(count(*) FILTER (WHERE pickup < mon) AS BIGINT) AS earlier
FROM m GROUP BY source_file
"""

COUNT_RAW_ROWS_SQL = """
SELECT 'yellow_trips' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM yellow_trips
UNION ALL SELECT 'green_trips', CAST(count(*) AS BIGINT) FROM green_trips
UNION ALL SELECT 'fhv_trips', CAST(count(*) AS BIGINT) FROM fhv_trips
"""

FINGERPRINT_COLLISIONS_SQL = """
WITH f AS (
  SELECT coalesce(CAST(VendorID AS VARCHAR), '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
         || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '') || coalesce(CAST(PULocationID AS VARCHAR), '')
         || coalesce(CAST(DOLocationID AS VARCHAR), '') AS fingerprint_text,
         VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
  FROM yellow_trips
)
SELECT fingerprint_text, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)) AS BIGINT)
         AS variants
FROM f GROUP BY fingerprint_text
HAVING count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)) > 1
"""

LABEL_PAYMENTS_SQL = """
WITH c AS (SELECT payment_type, CAST(count(*) AS BIGINT) AS trips FROM yellow_trips GROUP BY payment_type)
SELECT c.payment_type, CAST(coalesce(c.payment_type, 0) AS INTEGER) AS wh_code,
       coalesce(pt.description, 'Unknown') AS wh_label,
       CAST(coalesce(c.payment_type, 5) AS INTEGER) AS ir_code, pm.payment_type_name AS ir_label, c.trips
FROM c
LEFT JOIN payment_types pt ON coalesce(c.payment_type, 0) = pt.payment_type
LEFT JOIN payment_methods pm ON coalesce(c.payment_type, 5) = pm.payment_type_id
"""

VALID_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM yellow_trips
WHERE VendorID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND date_diff('hour', tpep_pickup_datetime, tpep_dropoff_datetime) <= 24
"""

TRIP_DURATIONS_SQL = """
SELECT lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       date_diff('minute', lpep_pickup_datetime, lpep_dropoff_datetime) AS minutes_crossed,
       date_sub('minute', lpep_pickup_datetime, lpep_dropoff_datetime) AS minutes_elapsed,
       date_diff('hour', lpep_pickup_datetime, lpep_dropoff_datetime) AS hours_crossed,
       date_sub('hour', lpep_pickup_datetime, lpep_dropoff_datetime) AS hours_elapsed
FROM green_trips
"""


def count_short_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green trips of November 2021 with distance at most one mile."""
    start(spark)
    g = filter_time_range(load(spark, root, t.GREEN), "lpep_pickup_datetime", *NOV_2021)
    return reports.count_where(g, F.col("trip_distance") <= 1.0)


def longest_trip_day(spark: SparkSession, root: str) -> DataFrame:
    """Pickup date of November 2021's longest green trip under 100 miles."""
    start(spark)
    g = filter_time_range(load(spark, root, t.GREEN), "lpep_pickup_datetime", *NOV_2021)
    return reports.longest_trip_day(g, "lpep_pickup_datetime", "trip_distance")


def top_zone_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Zone with the largest green total amount on 2021-11-18."""
    start(spark)
    g = filter_dates(load(spark, root, t.GREEN), "lpep_pickup_datetime", "2021-11-18")
    return reports.top_zone_by_total(g, load(spark, root, t.ZONES), "PULocationID", "total_amount")


def largest_tip_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off zone of the largest-tip green trip from zone 41's name, November 2021."""
    start(spark)
    g = filter_time_range(load(spark, root, t.GREEN), "lpep_pickup_datetime", *NOV_2021)
    return reports.largest_tip_dropoff(g, load(spark, root, t.ZONES), 41, "PULocationID", "DOLocationID",
                                       "tip_amount")


def count_trips_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips that started on 2021-11-15, whatever their file."""
    start(spark)
    y = filter_time_range(load(spark, root, t.YELLOW), "tpep_pickup_datetime", "2021-11-15", "2021-11-16")
    return reports.count_rows(y, "trips")


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest trip of the November 2021 yellow file in hours."""
    start(spark)
    y = load(spark, root, t.YELLOW).where(F.col("source_file") == "yellow_tripdata_2021-11.csv")
    return reports.longest_trip_hours(y, "tpep_pickup_datetime", "tpep_dropoff_datetime")


def least_frequent_zones(spark: SparkSession, root: str) -> DataFrame:
    """Pickup locations tied for the fewest trips in the November 2021 yellow file."""
    start(spark)
    y = load(spark, root, t.YELLOW).where(F.col("source_file") == "yellow_tripdata_2021-11.csv")
    return reports.least_frequent_locations(y, load(spark, root, t.ZONES), "PULocationID")


def count_zero_fares(spark: SparkSession, root: str) -> DataFrame:
    """Zero fares in the yellow files of January to June 2020."""
    start(spark)
    files = [f"yellow_tripdata_2020-{m:02d}.csv" for m in range(1, 7)]
    y = load(spark, root, t.YELLOW).where(F.col("source_file").isin(files))
    return reports.count_where(y, F.col("fare_amount") == 0)


def count_distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct pickup location ids over all yellow trips."""
    start(spark)
    return reports.count_distinct_non_null(load(spark, root, t.YELLOW, "PULocationID"), "PULocationID", "locations")


def distinct_vendors_by_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Vendors of yellow trips dropped off from 2021-03-01 to 2021-03-15 inclusive."""
    start(spark)
    y = filter_dates(load(spark, root, t.YELLOW), "tpep_dropoff_datetime", "2021-03-01", "2021-03-15")
    return y.select(F.col("VendorID").alias("vendor_id")).distinct()


def count_by_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows per file-name fragment, by the file the rows came in."""
    start(spark)
    fragments = ["2020", "2021-03"]
    out = None
    for name in (t.YELLOW, t.GREEN):
        df = load(spark, root, name, "source_file")
        agg = df.agg(*[F.count_if(F.instr(F.col("source_file"), f) > 0).alias(f"_f{i}")
                       for i, f in enumerate(fragments)])
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f).alias("fragment"), F.col(f"_f{i}").alias("rows"))
            for i, f in enumerate(fragments)])).alias("r")).select("r.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def rows_outside_file_month(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file, rows picked up outside (and before) the file's month."""
    start(spark)
    parts = [load(spark, root, name).select("source_file", F.col(t.PICKUP_COLUMN[name]).alias("pickup"))
             for name in t.TRIP_TABLES]
    return reports.rows_outside_file_month(parts)


def count_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw trip table."""
    start(spark)
    out = None
    for name in t.TRIP_TABLES:
        c = load(spark, root, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def fingerprint_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint texts that distinct yellow trips share for want of a separator."""
    start(spark)
    cols = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    y = load(spark, root, t.YELLOW, *cols)
    fp = y.select(fingerprint_text(*cols).alias("fingerprint_text"), F.struct(*cols).alias("_tuple"))
    grouped = fp.groupBy("fingerprint_text").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_tuple").alias("variants"))
    return grouped.where(F.col("variants") > 1)


def label_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment codes of yellow trips labelled under both defaulting settings."""
    start(spark)
    counts = load(spark, root, t.YELLOW, "payment_type").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"))
    wh = bounded_broadcast(load(spark, root, t.PAYMENT_TYPES).select(
        F.col("payment_type").cast("int").alias("_wc"), F.col("description").alias("wh_label")))
    ir = bounded_broadcast(load(spark, root, t.PAYMENT_METHODS).select(
        F.col("payment_type_id").cast("int").alias("_ic"), F.col("payment_type_name").alias("ir_label")))
    df = counts.withColumns({
        "wh_code": F.coalesce(F.col("payment_type"), F.lit(0)).cast("int"),
        "ir_code": F.coalesce(F.col("payment_type"), F.lit(5)).cast("int"),
    })
    df = df.join(wh, F.col("wh_code") == F.col("_wc"), "left").join(ir, F.col("ir_code") == F.col("_ic"), "left")
    return df.select("payment_type", "wh_code", F.coalesce("wh_label", F.lit("Unknown")).alias("wh_label"),
                     "ir_code", "ir_label", "trips")


def valid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow trips that pass the interval cleansing's validity rules."""
    start(spark)
    y = load(spark, root, t.YELLOW)
    v = filter_valid_trips(y, "VendorID", "PULocationID", "DOLocationID", "tpep_pickup_datetime",
                           "tpep_dropoff_datetime")
    return v.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                    "total_amount", "source_file")


def trip_durations(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries crossed and whole units elapsed per green trip."""
    start(spark)
    return reports.durations(load(spark, root, t.GREEN), "lpep_pickup_datetime", "lpep_dropoff_datetime")
