"""Row filters: time windows, calendar days and the validity rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import boundary_diff

TimeLike = str | dt.datetime | dt.date


def time_literal(value: TimeLike):
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def _date(value: TimeLike):
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def filter_time_range(df: DataFrame, ts_col: str, start: TimeLike, end: TimeLike) -> DataFrame:
    """Half-open ``[start, end)`` on a time column.

    Both bounds are literals, so the predicate reaches the Parquet scan as a
    pushed filter and prunes row groups.
    """
    return df.where((F.col(ts_col) >= time_literal(start)) & (F.col(ts_col) < time_literal(end)))


def filter_dates(df: DataFrame, ts_col: str, first: TimeLike, last: TimeLike | None = None) -> DataFrame:
    """Calendar days ``first`` to ``last``, both included (one day by default).

    Expressed as a half-open time range so that it is pushed to the scan.
    """
    last = first if last is None else last
    first_d = _date(first)
    end_d = F.date_add(_date(last), 1)
    return df.where((F.col(ts_col) >= first_d.cast("timestamp_ntz")) & (F.col(ts_col) < end_d.cast("timestamp_ntz")))


def filter_valid_trips(df: DataFrame, vendor: str = "vendor_id", pu: str = "pickup_location_id",
                       do: str = "dropoff_location_id", pickup: str = "pickup_datetime",
                       dropoff: str = "dropoff_datetime", max_hours: int = 24) -> DataFrame:
    """Trips with a vendor and both locations, drop-off strictly after pickup,
    and at most ``max_hours`` hour boundaries crossed between them."""
    return df.where(
        F.col(vendor).isNotNull() & F.col(pu).isNotNull() & F.col(do).isNotNull()
        & (F.col(dropoff) > F.col(pickup))
        & (boundary_diff("HOUR", pickup, dropoff) <= max_hours)
    )


def absolute_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each listed column by its absolute value; NULL stays NULL."""
    return df.withColumns({c: F.abs(F.col(c)) for c in columns})


def filter_after_high_water(source: DataFrame, target: DataFrame | None, ts_col: str) -> DataFrame:
    """Source rows strictly later than the target's latest ``ts_col``.

    The mark is one scalar aggregate over the target.  An absent target, or
    one without a single value, lets every row through.
    """
    if target is None:
        return source
    mark = target.agg(F.max(ts_col).alias("m")).collect()[0]["m"]
    if mark is None:
        return source
    return source.where(F.col(ts_col) > time_literal(mark))
