"""File sources on small files written by the tests, including odd rows."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import calendar_parts, fill_default, safe_cast
from farebox.plans.lookup_files import load_lookup_files
from farebox.sources import files


def write(path: str, text: str, zipped: bool = False) -> str:
    opener = gzip.open if zipped else open
    with opener(path, "wt") as fh:
        fh.write(text)
    return path


ZONES = T.StructType([T.StructField("LocationID", T.IntegerType()), T.StructField("Borough", T.StringType()),
                      T.StructField("Zone", T.StringType()), T.StructField("service_zone", T.StringType())])


def test_typed_csv_keeps_na_text_and_ignores_extra_fields(spark, tmp_dir):
    # A made-up zone lookup in the seed's CSV layout.
    p = write(f"{tmp_dir}/zones.csv", "LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n"
                                      "264,Unknown,NA,N/A,extra\n265,N/A,,\n")
    rows = sorted(tuple(r) for r in files.scan_csv_typed(spark, [p], ZONES).collect())
    assert rows == [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "NA", "N/A"), (265, "N/A", None, None)]
    seed = files.load_seed(spark, p, ZONES, f"{tmp_dir}/seed")
    assert seed.count() == 3 and seed.schema["LocationID"].dataType == T.IntegerType()


def test_typed_csv_rejects_text_in_a_number_column(spark, tmp_dir):
    p = write(f"{tmp_dir}/bad.csv", "LocationID,Borough,Zone,service_zone\nx,EWR,Newark Airport,EWR\n")
    with pytest.raises(Exception):
        files.scan_csv_typed(spark, [p], ZONES).collect()


def test_month_scan_aligns_drifting_columns_and_skips_missing(spark, tmp_dir):
    spark.createDataFrame([(1, 2)], "VendorID long, fare long").write.parquet(f"{tmp_dir}/yellow_2021-01")
    spark.createDataFrame([(2, 3.5, 0.5)], "VendorID long, fare double, airport_fee double") \
        .write.parquet(f"{tmp_dir}/yellow_2021-02")
    df = files.scan_months(spark, tmp_dir + "/{service}_{month:%Y-%m}", ["yellow"], "2021-01-15", "2021-03-01")
    rows = sorted((r["VendorID"], r["fare"], r["airport_fee"]) for r in df.collect())
    assert rows == [(1, 2.0, None), (2, 3.5, 0.5)]
    assert df.schema["fare"].dataType == T.DoubleType()
    with pytest.raises(FileNotFoundError):
        files.scan_months(spark, tmp_dir + "/{service}_{month:%Y-%m}", ["yellow"], "2021-01-01", "2021-03-01",
                          on_missing="error")


def test_csv_months_convert_once(spark, tmp_dir):
    a = write(f"{tmp_dir}/green_2021-01.csv.gz", "VendorID,fare\n1,2.5\n2,\n", zipped=True)
    b = write(f"{tmp_dir}/green_2021-02.csv", "VendorID,fare\n1,3.0\n")
    months = {a: f"{tmp_dir}/pq/2021-01", b: f"{tmp_dir}/pq/2021-02"}
    assert len(files.csv_to_parquet(spark, months)) == 2
    assert files.csv_to_parquet(spark, months) == []
    assert spark.read.parquet(f"{tmp_dir}/pq/2021-01").count() == 2
    assert os.path.exists(a) and os.path.exists(b)


def test_external_table_reads_files_in_place(spark, tmp_dir):
    spark.range(5).write.parquet(f"{tmp_dir}/files")
    files.external_table(spark, "ext_range_test", f"{tmp_dir}/files")
    assert spark.table("ext_range_test").count() == 5
    spark.sql("DROP TABLE ext_range_test")
    assert spark.read.parquet(f"{tmp_dir}/files").count() == 5


def test_sql_over_frames_and_small_column_helpers(spark):
    df = spark.createDataFrame([("1.0", None), ("x", "B1")], "s string, base string")
    out = files.sql_over_frames(spark, "WITH t AS (SELECT * FROM {df}) SELECT count(*) AS n FROM t", df=df)
    assert out.collect()[0]["n"] == 2
    got = df.select(safe_cast("s", "double", strict=False), fill_default("base", "B0")).collect()
    assert [tuple(r) for r in got] == [(1.0, "B0"), (None, "B1")]
    day, month, year = calendar_parts(F.lit("2021-03-14 10:00:00").cast("timestamp_ntz"))
    r = spark.range(1).select(day, month, year).collect()[0]
    assert (str(r[0]), str(r[1]), r[2]) == ("2021-03-14", "2021-03-01", 2021)


def test_files_with_one_layout_share_a_scan(spark, tmp_dir):
    for m in ("01", "02", "03"):
        spark.createDataFrame([(1, 2.0)], "VendorID long, fare double").write.parquet(f"{tmp_dir}/y_2021-{m}")
    spark.createDataFrame([(2, 3, 0.5)], "VendorID long, fare long, airport_fee double").write.parquet(
        f"{tmp_dir}/y_2021-04")
    paths = [f"{tmp_dir}/y_2021-{m}" for m in ("01", "02", "03", "04")]
    df = files.scan_union_by_name(spark, paths, filename_column="filename")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2
    assert sorted((r["VendorID"], r["fare"], r["airport_fee"]) for r in df.collect()) == [
        (1, 2.0, None), (1, 2.0, None), (1, 2.0, None), (2, 3.0, 0.5)]


def test_missing_source_table_fails_the_not_empty_check(spark, tmp_dir):
    from farebox.jobs import checks
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{tmp_dir}/taxi_zones.parquet")
    got = {r["table_name"]: (r["row_count"], r["status"]) for r in checks.check_not_empty(spark, tmp_dir).collect()}
    assert got["taxi_zones"] == (1, "pass") and got["yellow_trips"] == (0, "fail")


def test_lookup_text_comes_back_whole_and_a_wrong_code_fails(spark, tmp_dir):
    # Made-up labels with all that CSV has to quote.
    p = write(f"{tmp_dir}/types.csv", 'payment_type,description\n0," a, ""b"" \nc "\n1,NA\n2,""\n3,\n4,back\\slash\n')
    got = {r.code: r.name for r in load_lookup_files(spark, {"payment_types": p}, f"{tmp_dir}/out").collect()}
    assert got == {0: ' a, "b" \nc ', 1: "NA", 2: None, 3: None, 4: "back\\slash"}
    bad = write(f"{tmp_dir}/bad.csv", "payment_type,description\none,x\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_lookup_files(spark, {"payment_types": bad}, f"{tmp_dir}/out")
    assert spark.read.parquet(f"{tmp_dir}/out/payment_types").count() == 5


def test_a_copy_that_died_is_made_again(spark, tmp_dir):
    p = write(f"{tmp_dir}/green_2021-01.csv", "VendorID,fare\n1,2.5\n")
    os.makedirs(f"{tmp_dir}/pq/_temporary")
    assert files.csv_to_parquet(spark, {p: f"{tmp_dir}/pq"}) == [f"{tmp_dir}/pq"]
    assert spark.read.parquet(f"{tmp_dir}/pq").count() == 1
