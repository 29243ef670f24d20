"""Global order over partitions, without a total sort of wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_below(value: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted bounds are at most the value, by binary search; a null value counts none."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(value >= F.lit(bounds[middle]), _count_below(value, bounds[middle + 1:], first + middle + 1)) \
        .otherwise(_count_below(value, bounds[:middle], first))


def block_bounds(df: DataFrame, key: str, blocks: int) -> list:
    """Up to ``blocks - 1`` distinct keys that cut the rows into parts of about equal size."""
    shares = [i / blocks for i in range(1, blocks)]
    if not shares:
        return []
    return sorted(set(df.agg(F.percentile_approx(key, shares, max(10_000, 20 * blocks))).collect()[0][0] or []))


def in_blocks(df: DataFrame, key: str, blocks: int) -> DataFrame:
    """Rows dealt to ``blocks`` partitions by ascending key and sorted in each; ``_block`` holds the partition's number.

    Rows with an equal key meet in one partition; null keys come first.
    """
    bounds = block_bounds(df, key, blocks)
    return (df.withColumn("_block", _count_below(F.col(key), bounds)).repartitionById(blocks, F.col("_block"))
            .sortWithinPartitions(F.col(key).asc_nulls_first()))


def default_blocks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
