"""Physical plans: lookups broadcast, filters pushed, hot keys pre-limited, no Python UDFs."""

from __future__ import annotations

from farebox.jobs import analytics, interval, warehouse
from farebox.plans import warehouse as wh


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_mart_plan(spark, small):
    warehouse.start(spark)
    p = plan(wh.monthly_zone_revenue(warehouse._fact(spark, small)))
    assert p.count("BroadcastHashJoin") >= 3
    assert "WindowGroupLimit" in p and "Partial" in p or p.count("WindowGroupLimit") >= 2
    assert "partial_sum" in p
    assert p.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_time_filters_reach_the_scan(spark, small):
    p = plan(analytics.count_short_trips(spark, small))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in p
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in p


def test_file_name_filter_reaches_the_scan(spark, small):
    p = plan(analytics.longest_trip_hours(spark, small))
    assert "EqualTo(source_file,yellow_tripdata_2021-11.csv)" in p


def test_cleansing_filters_window_before_dedup(spark, small):
    p = plan(interval._cleansed(spark, small))
    assert "In(source_file, [green_tripdata_2021-01.csv" in p or "In(source_file, [green_tripda" in p
    assert "In(source_file, [yellow_tripd" in p
    assert p.count("WindowGroupLimit") == 2
    assert "BroadcastHashJoin" in p
