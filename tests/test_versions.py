"""Versioned tables: changes take effect whole or not at all, and earlier versions stay readable."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sinks import tables, versions

DAYS = [dt.date(2021, 1, d) for d in range(1, 5)]


def rows(spark, *values) -> DataFrame:
    return spark.createDataFrame([(k, DAYS[d], n) for k, d, n in values], "key string, day date, n int")


def read(spark, path, number=None) -> list[tuple]:
    df = versions.read_version(spark, path, versions.version(spark, path, number))
    return sorted((r.key, DAYS.index(r.day), r.n) for r in df.collect())


START = [("a", 0, 1), ("b", 0, 1), ("c", 1, 1), ("d", 2, 1)]


@pytest.mark.parametrize("dies", ["before the data is complete", "before the version is named", "not"])
def test_readers_see_the_old_or_the_new_table(spark, tmp_dir, monkeypatch, dies):
    path = f"{tmp_dir}/t"
    tables.replace_table(rows(spark, *START), path, ["day"])
    open_reader = tables.read_parquet_table(spark, path)
    source = rows(spark, ("a", 0, 5), ("d", 3, 7))  # "d" leaves its old day without rows
    with monkeypatch.context() as broken:
        if dies == "before the version is named":
            broken.setattr(versions, "_publish", lambda *_: 1 / 0)
        elif dies == "before the data is complete":
            source = source.withColumn("n", F.when(F.col("key") == "a", F.raise_error(F.lit("lost"))).otherwise(F.col("n")).cast("int"))
            broken.setattr(DataFrame, "checkpoint", lambda df, eager: df)
        if dies == "not":
            tables.merge_upsert(spark, path, source, ["key"], "day")
        else:
            with pytest.raises(Exception):
                tables.merge_upsert(spark, path, source, ["key"], "day")
            assert read(spark, path) == START
    assert sorted((r.key, r.n) for r in open_reader.collect()) == [(k, n) for k, _, n in START]
    if dies == "not":
        assert read(spark, path) == [("a", 0, 5), ("b", 0, 1), ("c", 1, 1), ("d", 3, 7)]
        assert tables.partition_values(spark, path, "day") == ["2021-01-01", "2021-01-02", "2021-01-04"]
        assert read(spark, path, 1) == START


def test_a_broken_off_merge_can_be_repeated(spark, tmp_dir, monkeypatch):
    path = f"{tmp_dir}/t"
    tables.replace_table(rows(spark, *START), path, ["day"])
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(versions, "_publish", lambda *_: 1 / 0)
        tables.append_table(rows(spark, ("e", 0, 1)), path, ["day"])
    tables.append_table(rows(spark, ("e", 0, 1)), path, ["day"])
    assert read(spark, path) == sorted([*START, ("e", 0, 1)]) and list(versions.versions(spark, path)) == [1, 2]


def test_replaced_interval_reads_only_days_that_it_cuts(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    times = [dt.datetime(2021, 1, d, h) for d in (1, 2, 3) for h in (0, 12)]
    full = spark.createDataFrame([(t,) for t in times], "at timestamp_ntz").withColumn("day", F.col("at").cast("date"))
    tables.replace_table(full, path, ["day"])
    for start, end in (("2021-01-01 06:00:00", "2021-01-03"), ("2021-01-02", "2021-01-02 12:00:00"), ("2021-01-01", "2021-02-01")):
        tables.replace_interval(spark, path, full.limit(0), "at", start, end, "day")
        left = [t for t in times if not dt.datetime.fromisoformat(start) <= t < dt.datetime.fromisoformat(end)]
        assert sorted(r.at for r in tables.read_parquet_table(spark, path).collect()) == left
        assert tables.partition_values(spark, path, "day") == sorted({str(t.date()) for t in left})
        tables.replace_interval(spark, path, full, "at", start, end, "day")
        assert sorted(r.at for r in tables.read_parquet_table(spark, path).collect()) == times


def test_a_plain_folder_becomes_the_first_version(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    rows(spark, *START).write.partitionBy("day").parquet(path)
    tables.merge_upsert(spark, path, rows(spark, ("c", 1, 9)).withColumn("extra", F.lit("x")), ["key"], "day")
    assert read(spark, path) == [("a", 0, 1), ("b", 0, 1), ("c", 1, 9), ("d", 2, 1)]
    assert {r.key: r.extra for r in tables.read_parquet_table(spark, path).collect()} == {"a": None, "b": None, "c": "x", "d": None}


def test_odd_partition_values_and_empty_tables(spark, tmp_dir):
    values = ["a b/c=d:%41", "é", None, "2021"]
    path = f"{tmp_dir}/t"
    tables.replace_table(spark.createDataFrame([(v, 1) for v in values], "part string, n int"), path, ["part"])
    assert tables.partition_values(spark, path, "part") == sorted(values[:2] + values[3:])
    tables.merge_upsert(spark, path, spark.createDataFrame([(values[0], 2), (None, 3)], "part string, n int"), ["part"], "part")
    got = sorted((r.part or "", r.n) for r in tables.read_parquet_table(spark, path).collect())
    assert got == [("", 3), ("2021", 1), (values[0], 2), ("é", 1)]
    tables.replace_table(spark.createDataFrame([], "part string, n int"), path, ["part"])
    assert tables.read_parquet_table(spark, path).count() == 0 and tables.table_exists(spark, path)


def test_compaction_keeps_rows_and_leaves_one_file_per_partition(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    for i in range(4):
        tables.append_table(rows(spark, ("a", 0, i), (f"k{i}", i % 2, 1)), path, ["day"])
    before = read(spark, path)
    versions.compact(spark, path)
    assert read(spark, path) == before
    assert set(versions.version(spark, path).folders.values()) == {1} and len(versions.version(spark, path).folders) == 2
    versions.compact(spark, path)
    assert list(versions.versions(spark, path)) == [1, 2, 3, 4, 5]


def test_rows_that_lie_by_partition_are_written_where_they_are(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    two = spark.range(0, 4, 1, 2).select(F.col("id").cast("string").alias("key"), F.lit(DAYS[0]).alias("day"), F.lit(1).alias("n"))
    tables.replace_table(two, path, ["day"], dealt=True)
    tables.merge_upsert(spark, path, two.where("key <> '0'").withColumn("n", F.lit(2)), ["key"], "day", partition_follows_key=True, dealt=True)
    assert list(versions.version(spark, path, 1).folders.values()) == [2]
    assert read(spark, path) == [("0", 0, 1), ("1", 0, 2), ("2", 0, 2), ("3", 0, 2)]
