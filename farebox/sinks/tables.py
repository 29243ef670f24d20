"""Parquet tables: replace, append, partition-aware merges and interval refresh.

Tables partitioned by a column are versioned (see ``farebox.sinks.versions``): a merge writes the new content of the
partitions that it touches once, and the change takes effect as a whole.  Readers of ``read_parquet_table`` never see a
part of it.  Tables without partitions are plain folders of Parquet files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.filters import filter_time_range, time_literal
from farebox.sinks.versions import Version, commit, read_version, version


def read_parquet_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """The newest version of a partitioned table, or a plain folder of Parquet files.

    With ``merge_schema`` (the default) files of a plain folder written before a column was
    added read NULL for it; tables whose layout never changes can skip the
    footer scan that this needs.  Versioned tables know their columns.
    """
    found = version(spark, path)
    if found:
        return read_version(spark, path, found)
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a table; any other failure to read it is raised."""
    if version(spark, path):
        return True
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), dealt: bool = False) -> None:
    """Create or replace a table with the rows of ``df``.

    With partition columns, rows are first rebalanced on them so each
    partition is written by few tasks, while adaptive execution still splits
    a partition that holds a large share of the rows.  ``dealt`` says that
    they lie by partition already and need not move.
    """
    if partition_by:
        commit(path, df, partition_by, dealt=dealt)
    else:
        df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), dealt: bool = False) -> None:
    """Append rows; running it twice stores the rows twice, by design.  ``dealt`` as in ``replace_table``."""
    if partition_by:
        commit(path, df, partition_by, _versioned(df.sparkSession, path, partition_by), replaced=(), dealt=dealt)
    else:
        df.write.mode("append").parquet(path)


def _versioned(spark: SparkSession, path: str, partition_by: Sequence[str]) -> Version | None:
    """The newest version of a table; a plain folder of Parquet files is copied into its first one."""
    found = version(spark, path)
    if found is None and table_exists(spark, path):
        found = commit(path, read_parquet_table(spark, path), partition_by)
    return found


def write_repartitioned(df: DataFrame, path: str, n: int = 4) -> None:
    """Overwrite a folder with exactly ``n`` data files of nearly equal size.

    A round-robin repartition spreads rows evenly regardless of their values.
    """
    df.repartition(n).write.mode("overwrite").parquet(path)


def write_partitioned_clustered(df: DataFrame, path: str, partition_col: str, cluster_by: Sequence[str],
                                split_by: Sequence[str] = ()) -> None:
    """Replace a table partitioned by ``partition_col``, rows ordered by ``cluster_by`` in each partition.

    Rows are range-partitioned on the partition column, the clustering
    columns and ``split_by``, so a partition holding a large share of the
    rows is spread over several tasks whose files hold consecutive vendor
    ranges; sorting within files gives tight Parquet min/max statistics, so
    filters on the clustering columns skip row groups.
    """
    order = [partition_col, *cluster_by, *split_by]
    (df.repartitionByRange(*order)
       .sortWithinPartitions(*order)
       .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def replace_catalog_table(spark: SparkSession, df: DataFrame, database: str, name: str, location: str,
                          database_location: str | None = None) -> DataFrame:
    """Create the database if absent, then create or replace ``database.name`` stored at ``location``."""
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    df.write.mode("overwrite").option("path", location).saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def _distinct_values(df: DataFrame, column: str) -> set[str | None]:
    # The distinct partition values of a change set as text: one per day or month.
    return {r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()}


def merge_upsert(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
                 partition_col: str, partition_follows_key: bool = False, dealt: bool = False) -> None:
    """Upsert ``source`` into a partitioned table on ``keys``.

    Each source row replaces the target row with its key or is inserted;
    other target rows stay.  Only partitions that receive a source row, or
    that hold a row whose key moves, are written anew.  When the partition is a
    function of the key (``partition_follows_key``), no key can move and the
    target is read only in the partitions the source touches.  New source
    columns are added to the table (old rows read NULL); none is dropped.
    Merging the same source again changes nothing.  NULL matches NULL in a key;
    a key that occurs twice in the source raises.  The rows of a source that
    already lies by partition (``dealt``) don't move.
    """
    keys = list(keys)
    source = source.checkpoint(eager=True)  # used several times below
    if source.groupBy(*keys).count().where("count > 1").limit(1).count():
        raise ValueError(f"the source has several rows with one key ({', '.join(keys)})")
    before = _versioned(spark, path, [partition_col])
    if before is None:
        commit(path, source, [partition_col], dealt=dealt)
        return
    src_keys = source.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    touched = source.select(partition_col)
    if not partition_follows_key:
        target = read_version(spark, path, before)
        touched = touched.unionByName(target.join(src_keys, same_key, "left_semi").select(partition_col))
    affected = _distinct_values(touched, partition_col)
    if affected:
        keep = read_version(spark, path, before, affected).join(src_keys, same_key, "left_anti")
        if dealt:
            keep = keep.hint("rebalance", partition_col)
        commit(path, keep.unionByName(source, allowMissingColumns=True), [partition_col], before, affected, dealt=dealt)


def partition_values(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    """Values of a partition column as text, nulls left out; no data column is read."""
    found = version(spark, path)
    if found:
        return sorted(v for v in found.values() if v is not None)
    if not table_exists(spark, path):
        return []
    values = spark.read.parquet(path).select(F.col(partition_col).cast("string")).distinct()
    return sorted(r[0] for r in values.collect() if r[0] is not None)


def high_water_mark(spark: SparkSession, path: str, ts_col: str, partition_col: str):
    """Latest ``ts_col`` of a table partitioned by a floor of it (a day or month of ``ts_col``).

    Partitions are tried from the newest down, so usually only the newest
    partition is read instead of the whole column.  ``None`` for an empty table.
    """
    values = partition_values(spark, path, partition_col)
    table = read_parquet_table(spark, path, merge_schema=False)
    for v in sorted(values, reverse=True):
        mark = table.where(F.col(partition_col) == F.lit(v).cast("date")).agg(F.max(ts_col)).collect()[0][0]
        if mark is not None:
            return mark
    return None


def _reached(start, end, grain: str) -> tuple[str, str, set[str]]:
    """First and last day or month that ``[start, end)`` reaches, and those of them that it covers only in part."""
    def floor(time: dt.datetime) -> dt.datetime:
        return time.replace(day=1 if grain == "month" else time.day, hour=0, minute=0, second=0, microsecond=0)

    first, after = (dt.datetime.fromisoformat(str(t)) for t in (start, end))
    lo, hi = floor(first), floor(after - dt.timedelta(microseconds=1))
    return f"{lo:%Y-%m-%d}", f"{hi:%Y-%m-%d}", {f"{t:%Y-%m-%d}" for t, cut in ((lo, first != lo), (hi, floor(after) == hi)) if cut}


def replace_interval(spark: SparkSession, path: str, source: DataFrame, ts_col: str, start, end,
                     partition_col: str, partition_grain: str | None = "day") -> None:
    """Delete the table's rows with ``ts_col`` in ``[start, end)`` and insert the source's rows in it.

    Both sides use the same half-open window; source rows outside it are
    ignored.  Only partitions overlapping the window are rewritten, and a
    partition left without rows disappears.  When the partition column is the
    day or month of ``ts_col`` (``partition_grain``), the window itself tells
    which partitions it covers; those entirely inside it are replaced unread.
    """
    incoming = filter_time_range(source, ts_col, start, end)
    before = _versioned(spark, path, [partition_col])
    if before is None:
        commit(path, incoming, [partition_col])
        return
    in_window = (F.col(ts_col) >= time_literal(start)) & (F.col(ts_col) < time_literal(end))
    if partition_grain:
        lo, hi, edges = _reached(start, end, partition_grain)
        covered = {v for v in before.values() if v is not None and lo <= v <= hi}
    else:
        covered = edges = _distinct_values(read_version(spark, path, before).where(in_window), partition_col)
    outside = read_version(spark, path, before, edges).where(~in_window | F.col(ts_col).isNull())
    new = outside.unionByName(incoming, allowMissingColumns=True)
    commit(path, new, [partition_col], before, covered)


def merge_insert_only(spark: SparkSession, path: str, source: DataFrame, key: str,
                      partition_by: Sequence[str] = ()) -> None:
    """Append the source rows whose ``key`` is absent from the table; never update.

    Copies of one key inside the source are all inserted.  An append stages
    its files and commits them when the job ends, so the plan may read the
    table it appends to.
    """
    if table_exists(spark, path):
        existing = read_parquet_table(spark, path).select(key).distinct()
        source = source.join(existing, key, "left_anti")
    append_table(source, path, partition_by)


def append_new_columns(spark: SparkSession, path: str, source: DataFrame,
                       partition_by: Sequence[str] = ()) -> None:
    """Append rows whose layout may add columns: the table gains them, old rows read NULL.

    Columns the source lacks are filled with NULL, so no column is dropped.
    """
    if table_exists(spark, path):
        target_schema = read_parquet_table(spark, path).schema
        for f in target_schema.fields:
            if f.name not in source.columns:
                source = source.withColumn(f.name, F.lit(None).cast(f.dataType))
    append_table(source, path, partition_by)
