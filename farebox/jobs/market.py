"""Refunds, market shares and demand forecasts over the trip tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox import tables as t
from farebox.jobs import warehouse
from farebox.jobs.common import load, start
from farebox.operators.staging import stage_fhv
from farebox.plans import market

DECEMBER = (dt.date(2021, 12, 1), 31)

MATCH_REFUNDS_SQL = f"""
SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       CAST(abs(total_amount) AS DECIMAL(18,3)) AS amount, CAST(count(*) FILTER (WHERE total_amount > 0) AS BIGINT) AS charges,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS refunds,
       CAST(least(count(*) FILTER (WHERE total_amount > 0), count(*) FILTER (WHERE total_amount < 0)) AS BIGINT) AS cancelled
FROM ({warehouse.UNION_SERVICES_SQL}) u WHERE total_amount <> 0
GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING count(*) FILTER (WHERE total_amount < 0) > 0
"""

SERVICE_MARKET_SHARE_SQL = f"""
WITH trips AS (
  SELECT service_type, pickup_datetime, pickup_location_id FROM ({warehouse.FACT_TRIPS_SQL}) f
  UNION ALL SELECT 'Fhv', pickup_datetime, pickup_location_id FROM (SELECT DISTINCT * FROM ({warehouse.STAGED_FHV_SQL}) s)
)
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, Borough AS borough, service_type, CAST(count(*) AS BIGINT) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', pickup_datetime) AS DATE), Borough) AS share
FROM trips LEFT JOIN taxi_zones ON pickup_location_id = LocationID GROUP BY 1, 2, 3
"""


def match_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of green and yellow trips with the charges that they cancel."""
    start(spark)
    return market.match_refunds(warehouse.union_services(spark, root))


def service_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each service's trips and share per month and pickup borough."""
    start(spark)
    return market.service_market_share(warehouse.fact_trips(spark, root), stage_fhv(load(spark, root, t.FHV)), load(spark, root, t.ZONES))


def forecast_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual trips of every zone for each day of December 2021."""
    start(spark)
    return market.forecast_zone_demand(warehouse.fact_trips(spark, root), load(spark, root, t.ZONES), *DECEMBER).drop("before_trips")


def zone_demand_error(spark: SparkSession, root: str) -> DataFrame:
    """Squared error of the December forecast, beside that of the trips 35 days earlier."""
    start(spark)
    return market.forecast_error(market.forecast_zone_demand(warehouse.fact_trips(spark, root), load(spark, root, t.ZONES), *DECEMBER))
