"""Partitioned Parquet tables whose every change takes effect whole or not at all.

A change writes its rows into a new folder and then one line of text that names all folders of the new version.  That
line is a single file, so readers see the version before it or the one with it, also while a change is running or after
it died.  Nothing is deleted: earlier versions stay readable, and what a broken-off change wrote is named by no version.

The layout below a table's path is ``_data/_load=<id>/<column>=<value>/`` for rows and ``_versions/version=<n>/`` for
the log.  Plain Parquet readers see neither and fail, instead of mixing versions.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """What one version of a table consists of.

    ``folders`` maps each partition folder to its number of files, ``loads`` each load to its number of partition
    folders.  ``info`` is whatever the writer noted with the change.
    """

    number: int
    schema: T.StructType
    partition_by: list[str]
    folders: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    info: dict = field(default_factory=dict)

    def value(self, folder: str) -> str | None:
        """A folder's value of the first partition column, as text."""
        text = unquote(re.search(f"/{re.escape(self.partition_by[0])}=([^/]*)", folder)[1])
        return None if text == NULL_PARTITION else text

    def values(self) -> set[str | None]:
        """All values of the first partition column, known without reading a row."""
        return {self.value(f) for f in self.folders}


def _files(df: DataFrame) -> list[str]:
    return [unquote(f) for f in df.inputFiles()]


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Numbers of a table's versions and the files that describe them; only the listing is read."""
    try:
        files = _files(spark.read.text(f"{path}/_versions"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return dict(sorted((int(re.search(r"/version=(\d+)/[^/]*$", f)[1]), f) for f in files))


def version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """One version of a table, the newest by default; None if there is none."""
    known = versions(spark, path)
    if not known or (number is not None and number not in known):
        return None
    number = max(known) if number is None else number
    entry = json.loads(spark.read.option("wholetext", True).text(known[number]).collect()[0][0])
    return Version(number, T.StructType.fromJson(entry.pop("schema")), **entry)


def read_version(spark: SparkSession, path: str, found: Version, only: Collection[str | None] | None = None) -> DataFrame:
    """The rows of a version, or of its partitions with ``only`` these values.  Rows written before a column was added
    have NULL there."""
    folders = [f for f in found.folders if only is None or found.value(f) in only]
    if not folders:
        return spark.createDataFrame([], found.schema)
    # A load that is used as a whole is listed as one folder.
    used = Counter(f.split("/")[0] for f in folders)
    whole = {load for load, n in used.items() if n == found.loads[load]}
    roots = sorted(whole) + [f for f in folders if f.split("/")[0] not in whole]
    schema = T.StructType([*found.schema.fields, T.StructField("_load", T.StringType())])
    rows = spark.read.schema(schema).option("basePath", f"{path}/_data").parquet(*(f"{path}/_data/{r}" for r in roots))
    return rows.select(*(F.col(f"`{f.name}`") for f in found.schema.fields))


def read_last_load(spark: SparkSession, path: str, found: Version) -> DataFrame:
    """The rows that the change behind a version wrote."""
    load = list(found.loads)[-1]
    return read_version(spark, path, replace(found, folders={f: n for f, n in found.folders.items() if f.startswith(f"{load}/")}))


def commit(path: str, content: DataFrame, partition_by: Sequence[str], before: Version | None = None,
           replaced: Collection[str | None] | None = None, info: dict | None = None, one_file: bool = False,
           dealt: bool = False) -> Version:
    """Write ``content`` and make it part of a new version.

    The partitions of ``before`` whose value is in ``replaced`` are left out of it, all of them if it is None.  So a
    partition without new rows disappears.  ``one_file`` writes one file per partition; else adaptive execution splits
    large ones.  Rows that already lie by partition (``dealt``), such as those of another table like this one, are written
    where they are, without a shuffle.
    """
    spark, load = content.sparkSession, f"_load={uuid.uuid4().hex[:12]}"
    if one_file:
        rows = content.repartition(*partition_by)
    else:
        rows = content if dealt else content.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(f"{path}/_data/{load}")
    files = _files(spark.read.schema(content.schema).parquet(f"{path}/_data/{load}"))
    new = Counter(f[f.rindex(load):f.rindex("/")] for f in files)
    kept = {} if before is None or replaced is None else {f: n for f, n in before.folders.items() if before.value(f) not in replaced}
    fields = {f.name: f for f in (before.schema.fields if before else [])} | {f.name: f for f in content.schema.fields}
    loads = {} if before is None else {k: n for k, n in before.loads.items() if any(f.startswith(k) for f in kept)}
    after = Version(max(versions(spark, path), default=0) + 1, T.StructType([T.StructField(f.name, f.dataType) for f in fields.values()]),
                    list(partition_by), kept | dict(new), loads | {load: len(new)}, info or {})
    _publish(spark, path, after)
    return after


def _publish(spark: SparkSession, path: str, new: Version) -> None:
    """Name a version in the log, from which on readers use it."""
    entry = vars(new) | {"schema": new.schema.jsonValue()}
    text = json.dumps({k: v for k, v in entry.items() if k != "number"})
    spark.range(1).select(F.lit(text).alias("value")).coalesce(1).write.mode("overwrite").text(f"{path}/_versions/version={new.number}")


def compact(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame] | None = None) -> Version | None:
    """Rewrite every partition that has several files as one file, in a new version with the same ``info``.

    ``combine`` may merge rows on the way, for example add up partial counts.
    """
    found = version(spark, path)
    if found is None:
        return None
    files: Counter = Counter()
    for folder, n in found.folders.items():
        files[found.value(folder)] += n
    many = {value for value, n in files.items() if n > 1}
    if not many:
        return found
    rows = read_version(spark, path, found, many)
    return commit(path, combine(rows) if combine else rows, found.partition_by, found, many, found.info, one_file=True)
