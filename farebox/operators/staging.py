"""Staging: give each raw trip layout snake_case names and declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import money, service_from_filename, whole_number
from farebox.schemas import NORMALIZED_TRIPS, STAGED_GREEN_COLUMNS

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def _staged(pickup: str, dropoff: str, with_green_only: bool) -> list[Column]:
    cols = [
        whole_number("VendorID").alias("vendor_id"),
        whole_number("RatecodeID").alias("rate_code_id"),
        whole_number("PULocationID").alias("pickup_location_id"),
        whole_number("DOLocationID").alias("dropoff_location_id"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        whole_number("passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
    ]
    if with_green_only:
        cols.append(whole_number("trip_type").alias("trip_type"))
    cols += [money(c).alias(c) for c in _AMOUNTS]
    if with_green_only:
        cols.append(money("ehail_fee").alias("ehail_fee"))
    cols += [
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        whole_number("payment_type").alias("payment_type"),
    ]
    return cols


def stage_green(raw: DataFrame) -> DataFrame:
    """Raw green trips with a vendor, renamed and cast; nothing else is filtered."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        *_staged("lpep_pickup_datetime", "lpep_dropoff_datetime", True))


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Raw yellow trips with a vendor; 17 columns, no trip type or e-hail fee."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        *_staged("tpep_pickup_datetime", "tpep_dropoff_datetime", False))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips with a dispatching base; the affiliated base defaults to it.

    Base numbers are kept exactly as delivered (case and spaces included).
    Column names resolve case-insensitively (``PUlocationID``).
    """
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        whole_number("PUlocationID").alias("pickup_location_id"),
        whole_number("DOlocationID").alias("dropoff_location_id"),
        whole_number("SR_Flag").alias("shared_ride_flag"),
        F.coalesce(F.col("Affiliated_base_number").cast("string"),
                   F.col("dispatching_base_num").cast("string")).alias("affiliated_base_number"),
    )


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Stack staged green and yellow trips (all rows) tagged by service.

    Yellow trips get trip type 1 and an e-hail fee of 0.
    """
    g = green.select(*STAGED_GREEN_COLUMNS, F.lit("Green").alias("service_type"))
    y = yellow.withColumns({
        "trip_type": F.lit(1).cast("int"),
        "ehail_fee": F.lit(0).cast("decimal(18,3)"),
    }).select(*STAGED_GREEN_COLUMNS, F.lit("Yellow").alias("service_type"))
    return g.unionByName(y)


def _col_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    present = {f.name.lower() for f in df.schema.fields}
    if name.lower() in present:
        return F.col(name)
    return F.lit(None).cast(data_type)


def normalize_trips(raw: DataFrame, extracted_at: Column | str | None = None,
                    file_column: str = "source_file") -> DataFrame:
    """One layout for raw green and yellow rows (the interval pipeline's raw table).

    ``raw`` may hold either layout or both (unioned by name); columns that a
    layout lacks read NULL.  The service comes from the file name, pickup and
    drop-off from whichever layout's column is set.  Integer columns round
    half to even, trip distance stays a double and amounts become exact
    decimals.  No row is dropped.
    """
    if extracted_at is None:
        stamp = F.localtimestamp()
    elif isinstance(extracted_at, str):
        stamp = F.lit(extracted_at).cast("timestamp_ntz")
    else:
        stamp = extracted_at

    def c(name: str, data_type: str = "double") -> Column:
        return _col_or_null(raw, name, data_type)

    out = raw.select(
        service_from_filename(F.col(file_column)).alias("service_type"),
        stamp.cast("timestamp_ntz").alias("extracted_at"),
        whole_number(c("VendorID")).alias("vendor_id"),
        whole_number(c("RatecodeID")).alias("rate_code_id"),
        whole_number(c("PULocationID")).alias("pickup_location_id"),
        whole_number(c("DOLocationID")).alias("dropoff_location_id"),
        F.coalesce(c("lpep_pickup_datetime", "timestamp_ntz"), c("tpep_pickup_datetime", "timestamp_ntz"))
        .cast("timestamp_ntz").alias("pickup_datetime"),
        F.coalesce(c("lpep_dropoff_datetime", "timestamp_ntz"), c("tpep_dropoff_datetime", "timestamp_ntz"))
        .cast("timestamp_ntz").alias("dropoff_datetime"),
        c("store_and_fwd_flag", "string").cast("string").alias("store_and_fwd_flag"),
        whole_number(c("passenger_count")).alias("passenger_count"),
        whole_number(c("trip_type")).alias("trip_type"),
        c("trip_distance").cast("double").alias("trip_distance"),
        whole_number(c("payment_type")).alias("payment_type"),
        *[money(c(a)).alias(a) for a in (
            "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "total_amount", "airport_fee", "congestion_surcharge")],
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in NORMALIZED_TRIPS.fields])
