"""File sources: Parquet and CSV month files, external tables and file listings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.layouts import file_layouts


def scan_parquet(spark: SparkSession, paths: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet files, optionally only some columns (pruned from the read schema)."""
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def scan_csv_typed(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV with a header and declared types.

    Fields are read as text (extra trailing fields are ignored, an empty
    field is NULL, text such as ``NA`` stays text) and then cast strictly,
    so a value that does not fit its declared type fails the job.  Quoted
    text may hold commas, doubled quotes and line breaks, so a file is read
    by a single task.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", "true").option("mode", "PERMISSIVE")
           .option("multiLine", "true").option("escape", '"').csv(list(paths)))
    return raw.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_csv_inferred(spark: SparkSession, paths: Sequence[str], infer: bool = True) -> DataFrame:
    """Plain or gzipped CSV named by its header; types inferred, or all text."""
    return spark.read.option("header", "true").option("inferSchema", str(infer).lower()).csv(list(paths))


def scan_with_filename(df: DataFrame, column: str = "filename") -> DataFrame:
    """Tag each row with the base name of the file it was read from."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def scan_union_by_name(spark: SparkSession, paths: Sequence[str], file_format: str = "parquet",
                       filename_column: str | None = None) -> DataFrame:
    """Files whose columns drift: one scan per distinct layout, aligned by name, gaps NULL.

    Files are grouped by the schema their own metadata declares (for CSV,
    the header), which one Spark job reads from all of them, so years of
    monthly files become a handful of scans.
    Unioning by name widens numeric types (a long and a double column give
    a double) where a merged Parquet schema would fail.
    """
    groups: dict[tuple | None, list[str]] = {}
    for p, layout in file_layouts(spark, paths, file_format).items():
        groups.setdefault(layout, []).append(p)
    if None in groups:
        raise FileNotFoundError(", ".join(groups[None]))
    out = None
    for group in groups.values():
        df = spark.read.format(file_format).option("header", "true").load(group)
        if filename_column:
            df = scan_with_filename(df, filename_column)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no files to scan")
    return out


def calendar_months(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First days of every calendar month from ``start`` to ``end``, both included."""
    s = dt.date.fromisoformat(str(start)[:10]).replace(day=1)
    e = dt.date.fromisoformat(str(end)[:10]).replace(day=1)
    out = []
    while s <= e:
        out.append(s)
        s = (s.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def _exists(spark: SparkSession, path: str, file_format: str) -> bool:
    try:
        spark.read.format(file_format).option("header", "true").load(path).schema
        return True
    except AnalysisException:
        return False


def scan_months(spark: SparkSession, path_template: str, services: Sequence[str], start, end,
                on_missing: str = "skip", file_format: str = "parquet") -> DataFrame:
    """Monthly files of each service from ``start`` to ``end`` (calendar months, inclusive).

    ``path_template`` names one file, e.g. ``"/data/{service}_tripdata_{month:%Y-%m}.parquet"``.
    A missing month is skipped, or raises with ``on_missing="error"``.  Files
    are aligned by column name and tagged with their base name.
    """
    wanted = [path_template.format(service=service, month=month) for service in services for month in calendar_months(start, end)]
    paths = [p for p, layout in file_layouts(spark, wanted, file_format).items() if layout is not None]
    if on_missing == "error" and len(paths) < len(wanted):
        raise FileNotFoundError(", ".join(sorted(set(wanted) - set(paths))))
    return scan_union_by_name(spark, paths, file_format, "filename")


def external_table(spark: SparkSession, name: str, location: str, file_format: str = "parquet",
                   schema: T.StructType | None = None) -> DataFrame:
    """Register files as a table without copying them; the schema comes from the files unless given.

    Dropping the table later leaves the files in place.
    """
    kwargs = {"schema": schema} if schema is not None else {}
    return spark.catalog.createTable(name, path=location, source=file_format, **kwargs)


def file_inventory(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """Data files of a folder with their size in MiB (bytes / 1024^2).

    Only the listing is read: the file contents are never loaded.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select(F.substring_index(F.col("path"), "/", -1).alias("file"),
                        (F.col("length") / F.lit(1048576.0)).alias("size_mib"))


def load_seed(spark: SparkSession, path: str, schema: T.StructType, target: str) -> DataFrame:
    """Load a lookup CSV with declared types and store it as a Parquet table; returns the stored table."""
    # All values are read before an earlier table is replaced, so a wrong one leaves it as it was.
    scan_csv_typed(spark, [path], schema).coalesce(1).checkpoint(eager=True).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL (CTEs included) in which ``{name}`` refers to a bound DataFrame."""
    return spark.sql(query, **frames)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for SQL without storing its rows."""
    df.createOrReplaceTempView(name)
    return df


def csv_to_parquet(spark: SparkSession, months: dict[str, str], infer: bool = True) -> list[str]:
    """Convert monthly CSV files (plain or gzipped) to Parquet folders, skipping done months.

    ``months`` maps each CSV path to its Parquet folder.  A folder that
    already holds data is left untouched; CSV files are kept.  Returns the
    folders written by this call.  Each month is one Spark job, reading and
    writing in parallel; a gzipped file is read by a single task.
    """
    written = []
    for csv_path, folder in months.items():
        if _exists(spark, folder, "parquet"):
            continue
        # A folder without data is what a copy that died leaves behind.
        scan_csv_inferred(spark, [csv_path], infer).write.mode("overwrite").parquet(folder)
        written.append(folder)
    return written
