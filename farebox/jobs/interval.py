"""Interval-refresh jobs over the first quarter of 2021.

The window is ``[2021-01-01, 2021-04-01)`` and the raw months are chosen by
the month in each file's name.  The load time is fixed so that re-runs are
comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox import tables as t
from farebox.jobs import warehouse
from farebox.jobs.common import load, start, work_dir
from farebox.operators.filters import filter_time_range
from farebox.plans import interval as iv
from farebox.sinks.tables import read_parquet_table, replace_interval, replace_table

WINDOW = ("2021-01-01", "2021-04-01")
EXTRACTED_AT = "2022-01-05 00:00:00"
CLEANSED_COLUMNS = ["trip_id", "service_type", "vendor_id", "pickup_location_id", "dropoff_location_id",
                    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "payment_type",
                    "fare_amount", "tip_amount", "total_amount", "airport_fee", "congestion_surcharge",
                    "payment_description"]

_DEC = "CAST({c} AS DECIMAL(18,3)) AS {c}"
_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "total_amount", "airport_fee", "congestion_surcharge"]


def _ingest_select(table: str, prefix: str, has_ehail: bool, has_trip_type: bool, has_airport: bool) -> str:
    files = ", ".join(f"'{table.split('_')[0]}_tripdata_2021-0{m}.csv'" for m in (1, 2, 3))
    amounts = ", ".join(
        _DEC.format(c=a) if (a != "ehail_fee" or has_ehail) and (a != "airport_fee" or has_airport)
        else f"CAST(NULL AS DECIMAL(18,3)) AS {a}" for a in _AMOUNTS)
    trip_type = "CAST(trip_type AS INTEGER)" if has_trip_type else "CAST(NULL AS INTEGER)"
    return f"""
SELECT lower(split_part(source_file, '_', 1)) AS service_type, TIMESTAMP '{EXTRACTED_AT}' AS extracted_at,
       CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, {trip_type} AS trip_type,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(payment_type AS INTEGER) AS payment_type, {amounts}
FROM {table} WHERE source_file IN ({files})"""


INGEST_TRIP_MONTHS_SQL = (_ingest_select("green_trips", "lpep", True, True, False) + "\nUNION ALL\n"
                          + _ingest_select("yellow_trips", "tpep", False, False, True))

_TIE = ("rate_code_id, dropoff_location_id, store_and_fwd_flag, passenger_count, trip_type, trip_distance, "
        "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, "
        "total_amount, airport_fee, congestion_surcharge, payment_description")

CLEANSED_TRIPS_SQL = f"""
WITH raw AS ({INGEST_TRIP_MONTHS_SQL}),
valid AS (
  SELECT * FROM raw
  WHERE pickup_datetime >= TIMESTAMP '2021-01-01' AND pickup_datetime < TIMESTAMP '2021-04-01'
    AND vendor_id IS NOT NULL AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    AND dropoff_datetime > pickup_datetime AND date_diff('hour', pickup_datetime, dropoff_datetime) <= 24
),
fixed AS (
  SELECT * REPLACE (coalesce(abs(payment_type), 5) AS payment_type, abs(fare_amount) AS fare_amount,
                    abs(extra) AS extra, abs(mta_tax) AS mta_tax, abs(tip_amount) AS tip_amount,
                    abs(tolls_amount) AS tolls_amount, abs(ehail_fee) AS ehail_fee,
                    abs(improvement_surcharge) AS improvement_surcharge, abs(total_amount) AS total_amount,
                    abs(airport_fee) AS airport_fee, abs(congestion_surcharge) AS congestion_surcharge)
  FROM valid
),
labelled AS (
  SELECT f.*, pm.payment_type_name AS payment_description
  FROM fixed f LEFT JOIN payment_methods pm ON f.payment_type = pm.payment_type_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
                               ORDER BY dropoff_datetime ASC NULLS LAST,
                                        {", ".join(c.strip() + " ASC NULLS LAST" for c in _TIE.split(","))}) AS rn
  FROM labelled
)
SELECT * EXCLUDE (rn)
FROM ranked WHERE rn = 1
"""

CLEANSE_TRIPS_SQL = f"""
SELECT {", ".join(CLEANSED_COLUMNS[1:])} FROM ({CLEANSED_TRIPS_SQL}) c
"""

PAYMENT_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS date, service_type, payment_type, payment_description,
       CAST(count(*) AS BIGINT) AS total_rides, CAST(round(sum(total_amount), 2) AS DECIMAL(28,2)) AS revenue
FROM ({CLEANSED_TRIPS_SQL}) c
GROUP BY 1, 2, 3, 4
ORDER BY date
"""

REFRESH_PAYMENT_REPORT_SQL = PAYMENT_REPORT_SQL

REPLACE_INTERVAL_SQL = f"""
SELECT service_type, pickup_datetime, total_amount FROM ({CLEANSED_TRIPS_SQL}) c
WHERE NOT (pickup_datetime >= TIMESTAMP '2021-02-10' AND pickup_datetime < TIMESTAMP '2021-02-11')
"""

PAYMENT_REPORT_CHECKS_SQL = f"""
WITH r AS ({PAYMENT_REPORT_SQL}),
counts AS (
  SELECT 'not_null' AS "check", 'date' AS "column", count(*) FILTER (WHERE date IS NULL) AS failures FROM r
  UNION ALL SELECT 'not_null', 'service_type', count(*) FILTER (WHERE service_type IS NULL) FROM r
  UNION ALL SELECT 'not_null', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM r
  UNION ALL SELECT 'unique_combination', 'date,service_type,payment_type', count(*)
    FROM (SELECT 1 FROM r GROUP BY date, service_type, payment_type HAVING count(*) > 1)
  UNION ALL SELECT 'non_negative', 'total_rides', count(*) FILTER (WHERE total_rides < 0) FROM r
  UNION ALL SELECT 'non_negative', 'revenue', count(*) FILTER (WHERE revenue < 0) FROM r
)
SELECT "check", "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
"""


def _services(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"green": load(spark, root, t.GREEN), "yellow": load(spark, root, t.YELLOW)}


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    return iv.normalize_months(_services(spark, root), iv.month_starts(*WINDOW), EXTRACTED_AT)


def _cleansed(spark: SparkSession, root: str) -> DataFrame:
    return iv.cleanse_trips(_ingested(spark, root), load(spark, root, t.PAYMENT_METHODS), *WINDOW)


def _staged_table(spark: SparkSession, root: str) -> str:
    """Write the cleansed window into a fresh staged table (delete then insert)."""
    path = f"{work_dir(spark, 'cleansed_trips')}/trips"
    replace_interval(spark, path, iv.with_pickup_date(_cleansed(spark, root)), "pickup_datetime", *WINDOW,
                     iv.STAGED_PARTITION)
    return path


def ingest_trip_months(spark: SparkSession, root: str) -> DataFrame:
    """Append the 2021-01 to 2021-03 green and yellow files to a normalized raw table."""
    start(spark)
    path = f"{work_dir(spark, 'ingest')}/raw_trips"
    iv.append_raw(_ingested(spark, root), path)
    return iv.read_raw(spark, path)


def cleanse_trips(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed trips of the first quarter of 2021, stored by window replacement."""
    start(spark)
    return read_parquet_table(spark, _staged_table(spark, root)).select(*CLEANSED_COLUMNS)


def payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Rides and revenue per month, service and payment method."""
    start(spark)
    staged = read_parquet_table(spark, _staged_table(spark, root))
    return iv.payment_report(staged, *WINDOW)


def staging_checks(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks on the cleansed trips."""
    start(spark)
    return iv.staging_checks(_cleansed(spark, root))


def payment_report_checks(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks on the payment report."""
    start(spark)
    return iv.report_checks(iv.payment_report(_cleansed(spark, root), *WINDOW))


def refresh_payment_report(spark: SparkSession, root: str) -> DataFrame:
    """The interval run done twice in a row; the report after the second run."""
    start(spark)
    work = work_dir(spark, "interval")
    services = _services(spark, root)
    pm = load(spark, root, t.PAYMENT_METHODS)
    iv.run_interval(spark, services, pm, *WINDOW, work, EXTRACTED_AT)
    return iv.run_interval(spark, services, pm, *WINDOW, work, EXTRACTED_AT).orderBy("date")


def replace_interval_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace one day of the cleansed table with an empty window."""
    start(spark)
    path = _staged_table(spark, root)
    staged = read_parquet_table(spark, path)
    empty = staged.limit(0)
    replace_interval(spark, path, empty, "pickup_datetime", "2021-02-10", "2021-02-11", iv.STAGED_PARTITION)
    return read_parquet_table(spark, path).select("trip_id", "service_type", "pickup_datetime", "total_amount")


DAILY_PAYMENT_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS date, service_type, payment_type, payment_description,
       CAST(count(*) AS BIGINT) AS total_rides, CAST(round(sum(total_amount), 2) AS DECIMAL(28,2)) AS revenue
FROM ({CLEANSED_TRIPS_SQL}) c
GROUP BY 1, 2, 3, 4
ORDER BY date
"""


def daily_payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Rides and revenue per day, service and payment method over the cleansed first quarter of 2021."""
    start(spark)
    staged = read_parquet_table(spark, _staged_table(spark, root))
    return iv.payment_report(staged, *WINDOW, grain="day")


_REJECTED_COLUMNS = ("service_type, vendor_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
                     "dropoff_datetime")

QUARANTINE_TRIPS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN vendor_id IS NULL THEN 'no_vendor'
                 WHEN pickup_location_id IS NULL THEN 'no_pickup_location'
                 WHEN dropoff_location_id IS NULL THEN 'no_dropoff_location'
                 WHEN dropoff_datetime IS NULL OR dropoff_datetime <= pickup_datetime THEN 'dropoff_not_after_pickup'
                 WHEN date_diff('hour', pickup_datetime, dropoff_datetime) > 24 THEN 'too_long'
                 WHEN pickup_datetime < TIMESTAMP '2021-01-01' OR pickup_datetime >= TIMESTAMP '2021-04-01'
                   THEN 'outside_window' END AS reason
  FROM ({INGEST_TRIP_MONTHS_SQL}) i
),
v AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
                               ORDER BY dropoff_datetime, rate_code_id NULLS LAST, dropoff_location_id) AS rn
  FROM r WHERE reason IS NULL
)
SELECT reason, {_REJECTED_COLUMNS} FROM r WHERE reason IS NOT NULL
UNION ALL SELECT 'duplicate', {_REJECTED_COLUMNS} FROM v WHERE rn > 1
"""


def quarantine_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every ingested trip that the cleansing drops, stored with the reason."""
    start(spark)
    path = f"{work_dir(spark, 'quarantine')}/rejected_trips"
    replace_table(iv.rejected_trips(ingest_trip_months(spark, root), *WINDOW), path)
    return read_parquet_table(spark, path, merge_schema=False)


RECONCILE_FACT_AND_REPORT_SQL = f"""
WITH f AS (SELECT * REPLACE (lower(service_type) AS service_type) FROM ({warehouse.FACT_TRIPS_SQL}) t
           WHERE pickup_datetime >= TIMESTAMP '2021-01-01' AND pickup_datetime < TIMESTAMP '2021-04-01'),
j AS (
  SELECT f.pickup_datetime, f.service_type, f.total_amount AS a, c.total_amount AS b,
         CASE WHEN c.vendor_id IS NULL THEN 'missing'
              WHEN f.total_amount IS NOT DISTINCT FROM c.total_amount THEN 'same' ELSE 'changed' END AS outcome
  FROM f LEFT JOIN ({CLEANSED_TRIPS_SQL}) c
    ON f.vendor_id = c.vendor_id AND f.pickup_datetime = c.pickup_datetime
       AND f.pickup_location_id = c.pickup_location_id AND f.service_type = c.service_type
)
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, service_type, outcome,
       CAST(count(*) AS BIGINT) AS trips, sum(a) AS fact_revenue, sum(b) AS report_revenue
FROM j GROUP BY 1, 2, 3
"""


def reconcile_fact_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Why the trip fact and the payment report disagree over the first quarter of 2021."""
    start(spark)
    fact = filter_time_range(warehouse.fact_trips(spark, root), "pickup_datetime", *WINDOW)
    return iv.reconcile(fact, _cleansed(spark, root))
