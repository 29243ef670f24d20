"""The paged REST source: the stop rule, parallel page ranges and snake_case names."""

from __future__ import annotations

import io
import json
import os
import urllib.error

import pytest
from pyspark.sql import functions as F

from farebox.sources import paged_api


def trip(i, payment="CASH"):
    # A made-up trip object in the endpoint's format.
    return {"vendor_name": "VTS", "Trip_Pickup_DateTime": f"2009-06-0{1 + i % 9} 10:00:00",
            "Trip_Dropoff_DateTime": "2009-06-01 10:20:00", "Passenger_Count": 1, "Trip_Distance": 1.5,
            "Start_Lon": -73.9, "Start_Lat": 40.7, "Rate_Code": None, "store_and_forward": None,
            "End_Lon": -73.8, "End_Lat": 40.6, "Payment_Type": payment, "Fare_Amt": 5.0, "surcharge": 0.5,
            "mta_tax": None, "Tip_Amt": None if i % 4 == 0 else 1.0, "Tolls_Amt": 0.0, "Total_Amt": 6.5}


def test_stop_rule_on_stored_pages(spark):
    pages = spark.createDataFrame(
        [(1, json.dumps([trip(0), trip(1)])), (2, json.dumps([trip(2, "Cash")])), (3, " [ ] "),
         (4, json.dumps([trip(3)])), (6, json.dumps([trip(4)]))], paged_api.PAGE_SCHEMA)
    rows = paged_api.parse_trip_pages(paged_api.readable_pages(pages))
    assert rows.count() == 3
    assert "rate_code" in rows.columns and "trip_pickup_date_time" in rows.columns
    gap = spark.createDataFrame([(1, json.dumps([trip(0)])), (3, json.dumps([trip(1)]))], paged_api.PAGE_SCHEMA)
    assert paged_api.parse_trip_pages(paged_api.readable_pages(gap)).count() == 1


def test_datasource_reads_every_page_once(spark, tmp_dir):
    for page, objs in {1: [trip(i) for i in range(3)], 2: [trip(i, "Credit") for i in range(3, 6)],
                       3: [], 4: [trip(9)]}.items():
        with open(os.path.join(tmp_dir, f"page_{page}.json"), "w") as fh:
            json.dump(objs, fh)
    df = paged_api.read_paged_api(spark, f"file://{tmp_dir}/page_{{page}}.json", pages_per_partition=1)
    assert df.count() == 6
    assert dict(df.groupBy("payment_type").count().collect()) == {"CASH": 3, "Credit": 3}
    assert df.schema["trip_pickup_date_time"].dataType.typeName() == "timestamp"
    assert df.agg(F.sum("tip_amt")).collect()[0][0] == 4.0


def test_snake_case():
    assert paged_api.snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert paged_api.snake_case("Total_Amt") == "total_amt"
    assert paged_api.snake_case("vendor_name") == "vendor_name"


def test_endpoint_without_pages_keeps_every_field(spark):
    pages = spark.createDataFrame([(2, json.dumps([trip(0)]))], paged_api.PAGE_SCHEMA)
    rows = paged_api.parse_trip_pages(paged_api.readable_pages(pages))
    assert rows.count() == 0 and "trip_pickup_date_time" in rows.columns


class Failing:
    """Answers like an endpoint that is overloaded for the first ``failures`` requests."""

    def __init__(self, failures, code=503):
        self.failures, self.code = failures, code

    def __call__(self, url, timeout):
        if self.failures:
            self.failures -= 1
            raise urllib.error.HTTPError(url, self.code, "busy", {}, None)
        return io.BytesIO(b"[1]")


def test_only_a_missing_page_ends_the_read(monkeypatch):
    monkeypatch.setattr(paged_api.time, "sleep", lambda seconds: None)
    monkeypatch.setattr(paged_api.urllib.request, "urlopen", Failing(2))
    assert paged_api._fetch("http://example.org/{page}", 1, 1.0) == "[1]"
    monkeypatch.setattr(paged_api.urllib.request, "urlopen", Failing(1, code=404))
    assert paged_api._fetch("http://example.org/{page}", 1, 1.0) is None
    monkeypatch.setattr(paged_api.urllib.request, "urlopen", Failing(99))
    with pytest.raises(urllib.error.HTTPError):
        paged_api._fetch("http://example.org/{page}", 1, 1.0)


def test_a_page_that_is_cut_off_fails(spark):
    # Deliberately truncated page, made up for the test.
    pages = spark.createDataFrame([(1, json.dumps([trip(0), trip(1)])[:-30])], paged_api.PAGE_SCHEMA)
    with pytest.raises(Exception):
        paged_api.parse_trip_pages(pages).collect()
