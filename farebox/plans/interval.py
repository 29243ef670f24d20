"""Interval refresh: raw months -> cleansed trips -> monthly payment report.

Raw green and yellow months are appended to one normalized raw table.  The
cleansed table is refreshed one time window at a time (delete the window,
insert it recomputed) and the report one whole month at a time, so a re-run
of the same window gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import boundary_diff, hash_key
from farebox.operators.dedupe import dedupe_first, dropped_by_dedupe
from farebox.operators.filters import absolute_amounts, filter_time_range, filter_valid_trips, time_literal
from farebox.operators.lookups import join_payment_lookup
from farebox.operators.quality import (
    CHECK_COLUMNS,
    assert_checks_pass,
    check_non_negative,
    check_unique_combination,
    not_null_counts,
    trip_check_counts,
)
from farebox.operators.staging import normalize_trips
from farebox.schemas import CLEANSED_AMOUNTS, NORMALIZED_TRIPS
from farebox.sinks.tables import append_table, read_parquet_table, replace_interval, table_exists

CLEANSE_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
RAW_PARTITION = "pickup_month"
STAGED_PARTITION = "pickup_date"
REPORT_KEY = ["date", "service_type", "payment_type"]


def month_starts(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every calendar month that ``[start, end)`` touches, as first days.

    15 January to 1 February gives January only; 15 January to 2 February
    gives January and February.
    """
    s = dt.date.fromisoformat(str(start)[:10])
    e_ts = dt.datetime.fromisoformat(str(end))
    last = (e_ts - dt.timedelta(microseconds=1)).date()
    out, cur = [], s.replace(day=1)
    while cur <= last:
        out.append(cur)
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def month_file_names(service: str, months: Sequence[dt.date]) -> list[str]:
    """Base names of a service's monthly files, ``<service>_tripdata_YYYY-MM.csv``."""
    return [f"{service}_tripdata_{m:%Y-%m}.csv" for m in months]


def normalize_months(tables: dict[str, DataFrame], months: Sequence[dt.date], extracted_at: str | None,
                     file_column: str = "source_file") -> DataFrame:
    """Rows of the chosen monthly files of each service in the normalized layout.

    ``tables`` maps a service (``green``, ``yellow``) to its raw rows tagged
    with the file they came in; files are chosen by the month in their name,
    not by pickup, and months without a file simply add nothing.
    """
    out = None
    for service, raw in tables.items():
        chosen = raw.where(F.col(file_column).isin(month_file_names(service, months)))
        norm = normalize_trips(chosen, extracted_at, file_column)
        out = norm if out is None else out.unionByName(norm)
    return out


def cleanse_trips(raw: DataFrame, payment_methods: DataFrame, start, end) -> DataFrame:
    """Cleansed trips of ``[start, end)``.

    Invalid rows are dropped before deduplication; the payment code and ten
    amounts become absolute values; a NULL code becomes 5 and takes its name
    from the payment lookup (NULL when unmatched); one row per trip key is
    kept (earliest drop-off); ``trip_id`` is a 64-bit key of service, pickup
    time, both locations and vendor.  The window filter is applied first:
    pickup time is part of the key, so no group spans the window's edge.
    """
    windowed = filter_time_range(raw, "pickup_datetime", start, end)
    valid = filter_valid_trips(windowed)
    fixed = absolute_amounts(valid, ["payment_type", *CLEANSED_AMOUNTS])
    labelled = join_payment_lookup(fixed, payment_methods, "payment_type_id", "payment_type_name",
                                   default_code=5, default_label=None, out_label="payment_description")
    deduped = dedupe_first(labelled, CLEANSE_KEY, ["dropoff_datetime"],
                           [f.name for f in NORMALIZED_TRIPS.fields
                            if f.name not in CLEANSE_KEY and f.name != "dropoff_datetime"]
                           + ["payment_description"])
    trip_id = hash_key("service_type", "pickup_datetime", "pickup_location_id", "dropoff_location_id", "vendor_id")
    return deduped.select(trip_id.alias("trip_id"), *[f.name for f in NORMALIZED_TRIPS.fields], "payment_description")


def rejected_trips(raw: DataFrame, start, end) -> DataFrame:
    """The rows of ``raw`` that ``cleanse_trips`` drops, each with the first reason that applies.

    Rows here and rows of ``cleanse_trips`` add up to those of ``raw``.  Values are as ingested.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    inside = (pickup >= time_literal(start)) & (pickup < time_literal(end))
    reason = (F.when(F.col("vendor_id").isNull(), "no_vendor")
              .when(F.col("pickup_location_id").isNull(), "no_pickup_location")
              .when(F.col("dropoff_location_id").isNull(), "no_dropoff_location")
              .when(~F.coalesce(dropoff > pickup, F.lit(False)), "dropoff_not_after_pickup")
              .when(boundary_diff("HOUR", "pickup_datetime", "dropoff_datetime") > 24, "too_long")
              .when(~inside, "outside_window"))
    # The columns that decide which row of a key is kept, as far as they can change what is returned.
    order = ["extracted_at", "rate_code_id", "dropoff_location_id"]
    columns = ["service_type", "vendor_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime",
               "dropoff_datetime"]
    rows = raw.select(reason.alias("reason"), *columns, "extracted_at", "rate_code_id")
    copies = dropped_by_dedupe(rows.where("reason is null"), CLEANSE_KEY, ["dropoff_datetime"], order)
    return (rows.where("reason is not null")
            .unionByName(copies.withColumn("reason", F.lit("duplicate"))).select("reason", *columns))


def reconcile(fact: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Trips and revenue per month, service and outcome: how the fact's trips fare in the cleansed trips.

    ``missing`` trips are not there, ``changed`` ones have another total amount, the others are the ``same``.
    Services are compared in lower case.  ``report_revenue`` is what the cleansed trips, and so the payment
    report, count for these trips.
    """
    theirs = cleansed.select(F.lower("service_type").alias("service_type"), *CLEANSE_KEY[:3],
                             F.col("total_amount").alias("_reported"), F.lit(True).alias("_found"))
    ours = fact.select(F.lower("service_type").alias("service_type"), *CLEANSE_KEY[:3], "total_amount")
    same = F.col("total_amount").eqNullSafe(F.col("_reported"))
    outcome = F.when(F.col("_found").isNull(), "missing").when(same, "same").otherwise("changed")
    return ours.join(theirs, CLEANSE_KEY, "left").groupBy(
        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month"), "service_type", outcome.alias("outcome")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(28,3)").alias("fact_revenue"),
          F.sum("_reported").cast("decimal(28,3)").alias("report_revenue"))


def payment_report(cleansed: DataFrame, start, end, grain: str = "month") -> DataFrame:
    """Rides and revenue per period, service and payment method, by date.

    ``grain`` is ``month`` (the default) or ``day``.  Revenue is the exact
    sum of total amounts rounded to cents.
    """
    rows = filter_time_range(cleansed, "pickup_datetime", start, end)
    period = F.trunc(F.col("pickup_datetime").cast("date"), grain) if grain == "month" \
        else F.col("pickup_datetime").cast("date")
    agg = rows.groupBy(period.alias("date"), "service_type", "payment_type", "payment_description").agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.round(F.sum("total_amount"), 2).cast("decimal(28,2)").alias("revenue"))
    return agg.orderBy("date")


def staging_checks(cleansed: DataFrame) -> DataFrame:
    """Quality checks on cleansed trips: required columns, non-empty, drop-off
    after pickup, at most 24 hour boundaries and non-negative amounts."""
    return trip_check_counts(cleansed, "pickup_datetime", "dropoff_datetime", CLEANSED_AMOUNTS,
                             not_null=["trip_id", "service_type", "pickup_datetime", "dropoff_datetime"]
                             ).select(*CHECK_COLUMNS)


def report_checks(report: DataFrame) -> DataFrame:
    """Quality checks on the payment report: key columns, unique key, non-negative figures."""
    return (not_null_counts(report, REPORT_KEY)
            .unionByName(check_unique_combination(report, REPORT_KEY))
            .unionByName(check_non_negative(report, ["total_rides", "revenue"])))


def append_raw(rows: DataFrame, raw_path: str) -> None:
    """Append normalized rows to the raw table, stored by month of pickup.

    Appending the same months twice stores them twice; the cleansing's
    deduplication removes the copies.
    """
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month")
    append_table(rows.withColumn(RAW_PARTITION, month), raw_path, [RAW_PARTITION])


def read_raw(spark: SparkSession, raw_path: str, start=None, end=None) -> DataFrame:
    """The raw table, read only in the pickup months that ``[start, end)`` touches."""
    raw = read_parquet_table(spark, raw_path, merge_schema=False)
    if start is not None and end is not None:
        months = month_starts(start, end)
        raw = raw.where(F.col(RAW_PARTITION).isin([m.isoformat() for m in months]))
    return raw.drop(RAW_PARTITION)


def with_pickup_date(df: DataFrame) -> DataFrame:
    return df.withColumn(STAGED_PARTITION, F.col("pickup_datetime").cast("date"))


def refresh_window(spark: SparkSession, raw_path: str, staged_path: str, report_path: str,
                   payment_methods: DataFrame, start, end) -> DataFrame:
    """Replace the cleansed window and the report months it touches; check both.

    Returns the report rows of the refreshed months.  Any failing check
    raises before the report is written.  Where the rest of the window's months
    has no cleansed trips yet, whole months are cleansed, so that the report
    never holds a part of a month.
    """
    months = month_starts(start, end)
    m_start = months[0].isoformat()
    m_end = (months[-1].replace(day=28) + dt.timedelta(days=4)).replace(day=1).isoformat()
    for edge in {months[0], months[-1]}:
        after = (edge.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        known = read_parquet_table(spark, staged_path) if table_exists(spark, staged_path) else None
        inside = (F.col("pickup_datetime") >= time_literal(start)) & (F.col("pickup_datetime") < time_literal(end))
        if known is None or not filter_time_range(known, "pickup_datetime", edge.isoformat(), after.isoformat()) \
                .where(~inside).limit(1).count():
            start, end = min(str(start), edge.isoformat()), max(str(end), after.isoformat())
    raw = read_raw(spark, raw_path, start, end)
    cleansed = with_pickup_date(cleanse_trips(raw, payment_methods, start, end))
    replace_interval(spark, staged_path, cleansed, "pickup_datetime", start, end, STAGED_PARTITION)
    staged = read_parquet_table(spark, staged_path)
    assert_checks_pass(staging_checks(filter_time_range(staged, "pickup_datetime", start, end)), "cleansed trips")
    # The report has one row per month, service and payment method: small enough to cache
    # while it is checked and written.
    report = payment_report(staged, m_start, m_end).cache()
    try:
        assert_checks_pass(report_checks(report), "payment report")
        replace_interval(spark, report_path, report.withColumn("_month", F.col("date")), "date", m_start, m_end,
                         "_month", partition_grain="month")
    finally:
        report.unpersist()
    return read_parquet_table(spark, report_path).drop("_month")


def run_interval(spark: SparkSession, tables: dict[str, DataFrame], payment_methods: DataFrame,
                 start, end, work: str, extracted_at: str | None = None) -> DataFrame:
    """One interval run: append the window's raw months, then :func:`refresh_window`."""
    raw_path, staged_path, report_path = f"{work}/raw_trips", f"{work}/trips", f"{work}/trips_report"
    append_raw(normalize_months(tables, month_starts(start, end), extracted_at), raw_path)
    return refresh_window(spark, raw_path, staged_path, report_path, payment_methods, start, end)
