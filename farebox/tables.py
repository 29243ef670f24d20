"""Names of the raw tables and how to read them from a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
PAYMENT_TYPES = "payment_types"
PAYMENT_METHODS = "payment_methods"
RIDE_MESSAGES = "ride_messages"
TOPIC_MESSAGES = "topic_messages"
API_PAGES = "api_pages"

TRIP_TABLES = (YELLOW, GREEN, FHV)
SOURCE_TABLES = (YELLOW, GREEN, FHV, ZONES, PAYMENT_TYPES, PAYMENT_METHODS, RIDE_MESSAGES, API_PAGES)

# Pickup and drop-off column of each raw trip layout.
PICKUP_COLUMN = {YELLOW: "tpep_pickup_datetime", GREEN: "lpep_pickup_datetime", FHV: "pickup_datetime"}
DROPOFF_COLUMN = {YELLOW: "tpep_dropoff_datetime", GREEN: "lpep_dropoff_datetime", FHV: "dropOff_datetime"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally only some columns.

    Selecting the columns right after the scan lets Catalyst prune the
    Parquet read schema to them.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df
