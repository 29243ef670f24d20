"""Load the lookups from CSV files into tables with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import LOOKUPS
from farebox.sources.files import load_seed

NAMES = {"taxi_zones": "Zone", "payment_types": "description", "payment_methods": "payment_type_name"}


def load_lookup_files(spark: SparkSession, files: dict[str, str], out_dir: str) -> DataFrame:
    """Replace the table of every lookup named in ``files`` by its CSV file; returns all codes and names.

    A value that does not fit its declared type fails the load and leaves the earlier table as it was.
    """
    rows = None
    for lookup, path in files.items():
        table = load_seed(spark, path, LOOKUPS[lookup], f"{out_dir}/{lookup}")
        part = table.select(F.lit(lookup).alias("lookup"), F.col(table.columns[0]).alias("code"), F.col(NAMES[lookup]).alias("name"))
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise ValueError("no lookup files")
    return rows
