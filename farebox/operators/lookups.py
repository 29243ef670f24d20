"""Joins against the small lookups (zones, payment codes).

Lookups are broadcast only after their size has been checked; a lookup that
grows past the bound is joined by a regular shuffle join instead, which
adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup may have to be broadcast.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads no more than ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with snake_case names and declared types.

    ``NA`` and ``N/A`` are real values and are kept as text.
    """
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def add_zone_roles(trips: DataFrame, zones: DataFrame, roles: dict[str, str], how: str = "left",
                   fields: Sequence[str] = ("borough", "zone")) -> DataFrame:
    """Join the zone dimension once per role.

    ``roles`` maps a trip column holding a location id to the prefix of the
    added columns, e.g. ``{"pickup_location_id": "pickup"}`` adds
    ``pickup_borough`` and ``pickup_zone``.  ``how="left"`` keeps trips
    without a zone (their fields are NULL); ``how="inner"`` drops them.
    """
    dim = dim_zones(zones)
    small = bounded_broadcast(dim.select("location_id", *fields))
    out = trips
    for column, prefix in roles.items():
        role = small.select(
            F.col("location_id").alias(f"_{prefix}_lid"),
            *[F.col(f).alias(f"{prefix}_{f}") for f in fields],
        )
        out = out.join(role, out[column].cast("int") == role[f"_{prefix}_lid"], how).drop(f"_{prefix}_lid")
    return out


def join_payment_lookup(trips: DataFrame, lookup: DataFrame, code_column: str, label_column: str,
                        default_code: int | None, default_label: str | None,
                        out_code: str = "payment_type", out_label: str = "payment_type_description") -> DataFrame:
    """Label payment codes through a lookup.

    A NULL code becomes ``default_code`` first and the defaulted code
    replaces the original; a code with no lookup row gets ``default_label``.
    """
    code: Column = F.col(out_code)
    if default_code is not None:
        code = F.coalesce(code, F.lit(default_code))
    df = trips.withColumn(out_code, code.cast("int"))
    small = bounded_broadcast(lookup.select(
        F.col(code_column).cast("int").alias("_pay_code"),
        F.col(label_column).cast("string").alias("_pay_label"),
    ))
    df = df.join(small, df[out_code] == small["_pay_code"], "left").drop("_pay_code")
    label = F.col("_pay_label")
    if default_label is not None:
        label = F.coalesce(label, F.lit(default_label))
    return df.withColumn(out_label, label).drop("_pay_label")
