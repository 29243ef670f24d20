"""Trips from a paged REST endpoint.

Each numbered page is a JSON array of trip objects; the number of pages is
not known in advance and the first missing or empty page ends the read.

Two ways in:

* :class:`PagedJsonDataSource` (format ``paged_json``) fetches pages over
  HTTP (or any URL scheme ``urllib`` opens).  The last page is found on the
  driver with O(log n) probes, by doubling and then bisection; page ranges
  are then fetched in parallel by the executors, and the stop rule below
  still cuts the result at the first missing or empty page.
* :func:`readable_pages` applies the same stop rule to pages already stored
  as a ``(page_number, body)`` table, with joins instead of probes.

Either way, :func:`parse_trip_pages` turns page bodies into rows.
"""

from __future__ import annotations

import re
import time
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Fields of one trip object as the endpoint sends them.
TRIP_OBJECT = T.StructType([
    T.StructField("vendor_name", T.StringType()),
    T.StructField("Trip_Pickup_DateTime", T.StringType()),
    T.StructField("Trip_Dropoff_DateTime", T.StringType()),
    T.StructField("Passenger_Count", T.LongType()),
    T.StructField("Trip_Distance", T.DoubleType()),
    T.StructField("Start_Lon", T.DoubleType()),
    T.StructField("Start_Lat", T.DoubleType()),
    T.StructField("Rate_Code", T.StringType()),
    T.StructField("store_and_forward", T.StringType()),
    T.StructField("End_Lon", T.DoubleType()),
    T.StructField("End_Lat", T.DoubleType()),
    T.StructField("Payment_Type", T.StringType()),
    T.StructField("Fare_Amt", T.DoubleType()),
    T.StructField("surcharge", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("Tip_Amt", T.DoubleType()),
    T.StructField("Tolls_Amt", T.DoubleType()),
    T.StructField("Total_Amt", T.DoubleType()),
])
_TIME_FIELDS = {"Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"}
PAGE_SCHEMA = "page_number bigint, body string"


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``, ``Tip_Amt`` -> ``tip_amt``."""
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"_+", "_", s).lower()


def _is_empty_body(body):
    return F.regexp_like(F.coalesce(body, F.lit("")), F.lit(r"^\s*(\[\s*\])?\s*$"))


def readable_pages(pages: DataFrame) -> DataFrame:
    """Pages from 1 up to, not including, the first missing or empty page number.

    The page numbers and their emptiness (one small row per page) are
    materialized once; the stop page is found from them with an anti join.
    """
    nums = pages.select("page_number", _is_empty_body(F.col("body")).alias("_empty")).checkpoint(eager=True)
    present = nums.select(F.col("page_number").alias("_p"))
    gaps = nums.select((F.col("page_number") + 1).alias("_next")).join(
        present, F.col("_next") == F.col("_p"), "left_anti")
    stats = nums.agg(
        F.min(F.when(F.col("_empty"), F.col("page_number"))).alias("first_empty"),
        F.count_if(F.col("page_number") == 1).alias("has_first"),
    ).collect()[0]
    first_gap = gaps.agg(F.min("_next")).collect()[0][0]
    stop = 1 if not stats["has_first"] else first_gap
    if stats["first_empty"] is not None:
        stop = min(stop, stats["first_empty"]) if stop is not None else stats["first_empty"]
    keep = pages.where(F.col("page_number") >= 1)
    return keep if stop is None else keep.where(F.col("page_number") < stop)


def parse_trip_pages(pages: DataFrame) -> DataFrame:
    """One row per trip object of each page, repeats kept.

    Names become snake_case; times are read as UTC instants.  The columns are the same for any pages.  A page
    that is cut off, or holds a value of another type, fails the job.
    """
    objs = pages.select(F.explode(F.from_json(F.col("body"), T.ArrayType(TRIP_OBJECT), {"mode": "FAILFAST"})).alias("o"))
    cols = []
    for f in TRIP_OBJECT.fields:
        c = F.col(f"o.{f.name}")
        if f.name in _TIME_FIELDS:
            c = F.to_timestamp(F.concat(c, F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")
        cols.append(c.alias(snake_case(f.name)))
    return objs.select(*cols)


class _PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def _fetch(url_template: str, page: int, timeout: float, attempts: int = 4) -> str | None:
    """A page's body, or ``None`` if the endpoint has no such page.  Other errors are retried, then raised."""
    url = url_template.format(page=page)
    for attempt in range(1, attempts + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except OSError as e:
            if getattr(e, "code", None) in (404, 410) or isinstance(getattr(e, "reason", e), FileNotFoundError):
                return None
            if attempt == attempts:
                raise
            time.sleep(0.5 * 2 ** attempt)


def _has_rows(body: str | None) -> bool:
    return body is not None and re.fullmatch(r"\s*(\[\s*\])?\s*", body) is None


class _PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.first = int(options.get("first_page", "1"))
        self.per_partition = int(options.get("pages_per_partition", "8"))
        self.timeout = float(options.get("timeout", "30"))

    def _last_page(self) -> int:
        """Largest page with rows: double until a page is empty, then bisect."""
        if not _has_rows(_fetch(self.url, self.first, self.timeout)):
            return self.first - 1
        lo, step = self.first, 1
        while _has_rows(_fetch(self.url, lo + step, self.timeout)):
            lo, step = lo + step, step * 2
        hi = lo + step
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if _has_rows(_fetch(self.url, mid, self.timeout)):
                lo = mid
            else:
                hi = mid
        return lo

    def partitions(self):
        last = self._last_page()
        return [_PageRange(p, min(p + self.per_partition - 1, last))
                for p in range(self.first, last + 1, self.per_partition)]

    def read(self, partition: _PageRange) -> Iterator[tuple]:
        # Empty pages are returned too: the stop rule is applied afterwards,
        # in case a page inside the probed range turns out empty or missing.
        for page in range(partition.first, partition.last + 1):
            body = _fetch(self.url, page, self.timeout)
            if body is not None:
                yield (page, body)


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json").option("url", ".../trips?page={page}").load()``.

    Returns ``(page_number, body)`` rows; options ``first_page`` (default 1),
    ``pages_per_partition`` (default 8) and ``timeout`` seconds.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _PagedJsonReader(self.options)


def read_paged_api(spark, url_template: str, **options) -> DataFrame:
    """Trip rows of a paged endpoint, fetched in parallel once the last page is known."""
    spark.dataSource.register(PagedJsonDataSource)
    reader = spark.read.format("paged_json").option("url", url_template)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    # Stored once, so that the stop rule and the parsing fetch no page again.
    return parse_trip_pages(readable_pages(reader.load().checkpoint(eager=True)))
