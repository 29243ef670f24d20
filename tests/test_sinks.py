"""Table maintenance laws: idempotent merges, window replacement, insert-only loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from farebox.sinks import tables
from farebox.sources import files


def ts(text):
    return dt.datetime.fromisoformat(text)


def trips(spark, rows):
    df = spark.createDataFrame(rows, "trip_id string, pickup_datetime timestamp_ntz, amount int")
    return df.withColumn("pickup_date", F.col("pickup_datetime").cast("date"))


def read(spark, path):
    return sorted(tuple(r) for r in tables.read_parquet_table(spark, path)
                  .select("trip_id", "pickup_datetime", "amount").collect())


def test_upsert_replaces_matches_and_is_idempotent(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    tables.replace_table(trips(spark, [("a", ts("2021-01-01 10:00:00"), 1), ("b", ts("2021-01-02 10:00:00"), 2),
                                       ("c", ts("2021-01-03 10:00:00"), 3)]), path, ["pickup_date"])
    source = trips(spark, [("b", ts("2021-01-02 10:00:00"), 20), ("d", ts("2021-01-04 10:00:00"), 4),
                           ("a", ts("2021-01-05 10:00:00"), 10)])
    tables.merge_upsert(spark, path, source, ["trip_id"], "pickup_date")
    once = read(spark, path)
    tables.merge_upsert(spark, path, source, ["trip_id"], "pickup_date")
    assert read(spark, path) == once == [
        ("a", ts("2021-01-05 10:00:00"), 10), ("b", ts("2021-01-02 10:00:00"), 20),
        ("c", ts("2021-01-03 10:00:00"), 3), ("d", ts("2021-01-04 10:00:00"), 4)]


def test_replace_interval_empties_a_day_and_restores_it(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    rows = [("a", ts("2021-02-09 23:59:59"), 1), ("b", ts("2021-02-10 00:00:00"), 2),
            ("c", ts("2021-02-10 23:00:00"), 3), ("d", ts("2021-02-11 00:00:00"), 4)]
    full = trips(spark, rows)
    tables.replace_table(full, path, ["pickup_date"])
    tables.replace_interval(spark, path, full.limit(0), "pickup_datetime", "2021-02-10", "2021-02-11", "pickup_date")
    assert [r[0] for r in read(spark, path)] == ["a", "d"]
    tables.replace_interval(spark, path, full, "pickup_datetime", "2021-02-10", "2021-02-11", "pickup_date")
    assert read(spark, path) == sorted(rows)


def test_insert_only_merge_keeps_copies_within_a_load(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    batch = spark.createDataFrame([("k1", 1), ("k1", 1), ("k2", 2)], "key string, v int")
    tables.merge_insert_only(spark, path, batch, "key")
    tables.merge_insert_only(spark, path, batch, "key")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("k1", 1), ("k1", 1), ("k2", 2)]


def test_new_columns_are_added_and_old_rows_read_null(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    tables.replace_table(spark.createDataFrame([(1,)], "id int"), path)
    tables.append_new_columns(spark, path, spark.createDataFrame([(2, "x")], "id int, label string"))
    got = sorted(tuple(r) for r in tables.read_parquet_table(spark, path).select("id", "label").collect())
    assert got == [(1, None), (2, "x")]


def test_four_way_write_gives_even_files(spark, tmp_dir):
    path = f"{tmp_dir}/m"
    tables.write_repartitioned(spark.range(1000).withColumn("x", F.col("id") * 2), path, 4)
    per_file = spark.read.parquet(path).groupBy("_metadata.file_name").count().collect()
    assert len(per_file) == 4 and all(240 <= r["count"] <= 260 for r in per_file)
    inv = files.file_inventory(spark, path).collect()
    assert len(inv) == 4 and all(r["size_mib"] > 0 for r in inv)


def test_partition_filter_prunes_partitions(spark, tmp_dir):
    path = f"{tmp_dir}/p"
    df = spark.range(90).select(F.date_add(F.lit("2021-01-01").cast("date"), F.col("id").cast("int")).alias("d"),
                                (F.col("id") % 3).alias("vendor"))
    tables.write_partitioned_clustered(df, path, "d", ["vendor"])
    q = spark.read.parquet(path).where(F.col("d").between(F.lit("2021-03-01").cast("date"),
                                                        F.lit("2021-03-15").cast("date")))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert q.select("_metadata.file_path").distinct().count() == 15
    assert len([p for p in os.listdir(path) if p.startswith("d=")]) == 90


def test_clustered_files_are_ordered_by_vendor(spark, tmp_dir):
    import pyarrow.parquet as pq
    path = f"{tmp_dir}/c"
    df = spark.range(3000).select(F.lit("2021-03-01").cast("date").alias("d"),
                                  ((F.col("id") * 7919) % 5).alias("vendor"), F.col("id"))
    tables.write_partitioned_clustered(df, path, "d", ["vendor"], ["id"])
    folder = f"{path}/d=2021-03-01"
    parts = sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))
    last = -1
    for p in parts:
        vendors = pq.read_table(os.path.join(folder, p)).column("vendor").to_pylist()
        assert vendors == sorted(vendors) and vendors[0] >= last
        last = vendors[-1]


def test_high_water_mark_reads_the_newest_partition(spark, tmp_dir):
    path = f"{tmp_dir}/hw"
    rows = trips(spark, [("a", ts("2021-01-01 10:00:00"), 1), ("b", ts("2042-05-02 10:00:00"), 2),
                         ("c", ts("2021-06-03 10:00:00"), 3)])
    tables.replace_table(rows, path, ["pickup_date"])
    assert tables.high_water_mark(spark, path, "pickup_datetime", "pickup_date") == ts("2042-05-02 10:00:00")
    tables.replace_interval(spark, path, rows.limit(0), "pickup_datetime", "2042-05-02", "2042-05-03", "pickup_date")
    assert tables.high_water_mark(spark, path, "pickup_datetime", "pickup_date") == ts("2021-06-03 10:00:00")


def test_upsert_matches_null_keys_and_rejects_repeated_ones(spark, tmp_dir):
    path, columns = f"{tmp_dir}/t", "id int, day date, amount int"
    day = dt.date(2021, 1, 1)
    for amount in (1, 2):
        tables.merge_upsert(spark, path, spark.createDataFrame([(None, day, amount), (1, day, amount)], columns), ["id"], "day")
    assert sorted((r.id or 0, r.amount) for r in tables.read_parquet_table(spark, path).collect()) == [(0, 2), (1, 2)]
    with pytest.raises(ValueError):
        tables.merge_upsert(spark, path, spark.createDataFrame([(1, day, 3), (1, day, 4)], columns), ["id"], "day")
