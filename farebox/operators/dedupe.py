"""Keep one row per key.

The first row per key is picked with ``row_number() == 1``.  Spark plans
this as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so a key repeated across many input partitions ships at most one
row per partition: a hot key cannot pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 tie_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULL counts as a value).

    The row kept is the first by ``order_by`` ascending with NULL last; rows
    still tied are ordered by ``tie_columns`` (default: every other column,
    in frame order, NULL last), which makes the choice deterministic.
    """
    return _numbered(df, keys, order_by, tie_columns).where(F.col("_rn") == 1).drop("_rn")


def dropped_by_dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                      tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The rows that ``dedupe_first`` with the same arguments leaves out."""
    return _numbered(df, keys, order_by, tie_columns).where(F.col("_rn") > 1).drop("_rn")


def _numbered(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
              tie_columns: Sequence[str] | None) -> DataFrame:
    keys = list(keys)
    order = list(order_by)
    if tie_columns is None:
        tie_columns = [c for c in df.columns if c not in keys and c not in order]
    ordering: list[Column] = [F.col(c).asc_nulls_last() for c in [*order, *tie_columns]]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w))
