"""Ride-stream jobs: decode, windowed counts and tips, sessions, top-k and replays.

The topic is the ``ride_messages`` table of the data folder, streamed from
its earliest offset.  Each job runs its stream until it has caught up, then
reads its keyed result table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import tables as t
from farebox.functions.columns import utc_as_wall_clock, wall_clock_as_utc
from farebox.jobs.common import load, start, work_dir
from farebox.sinks.tables import read_parquet_table, replace_table, table_exists
from farebox.streaming import partitions as ps
from farebox.streaming import rides as rs
from farebox.streaming import sessions as ss

TUMBLING_KEY = ["window_start", "location_id"]

DECODE_RIDE_STREAM_SQL = """
SELECT msg_offset,
       strptime(json_extract_string(payload, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS pickup_time,
       strptime(json_extract_string(payload, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS dropoff_time,
       CAST(json_extract_string(payload, '$.PULocationID') AS INTEGER) AS PULocationID,
       CAST(json_extract_string(payload, '$.DOLocationID') AS INTEGER) AS DOLocationID,
       CAST(json_extract_string(payload, '$.passenger_count') AS INTEGER) AS passenger_count,
       CAST(json_extract_string(payload, '$.trip_distance') AS DOUBLE) AS trip_distance,
       CAST(json_extract_string(payload, '$.tip_amount') AS DOUBLE) AS tip_amount,
       CAST(json_extract_string(payload, '$.total_amount') AS DOUBLE) AS total_amount
FROM ride_messages
"""

TUMBLING_TRIP_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, pickup_time) AS window_start, PULocationID AS location_id,
       CAST(count(*) AS BIGINT) AS num_trips
FROM ({DECODE_RIDE_STREAM_SQL}) d GROUP BY 1, 2
"""

UPSERT_WINDOW_RESULTS_SQL = TUMBLING_TRIP_COUNTS_SQL

HOURLY_TIP_TOTALS_SQL = f"""
SELECT date_trunc('hour', pickup_time) AS window_start, sum(tip_amount) AS tip_amount
FROM ({DECODE_RIDE_STREAM_SQL}) d GROUP BY 1
"""

SESSION_TRIP_COUNTS_SQL = f"""
WITH d AS ({DECODE_RIDE_STREAM_SQL}),
g AS (
  SELECT PULocationID, pickup_time,
         CASE WHEN lag(pickup_time) OVER (PARTITION BY PULocationID ORDER BY pickup_time) IS NULL
                OR pickup_time - lag(pickup_time) OVER (PARTITION BY PULocationID ORDER BY pickup_time)
                   > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM d
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY PULocationID ORDER BY pickup_time
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT min(pickup_time) AS window_start, max(pickup_time) + INTERVAL 5 MINUTE AS window_end,
       PULocationID AS location_id, CAST(count(*) AS BIGINT) AS num_trips
FROM s GROUP BY PULocationID, sid
"""

BUSIEST_WINDOWS_SQL = f"""
SELECT * FROM ({TUMBLING_TRIP_COUNTS_SQL}) c
ORDER BY num_trips DESC, window_start ASC, location_id ASC NULLS LAST LIMIT 3
"""

LONGEST_SESSION_SQL = f"""
SELECT * FROM ({SESSION_TRIP_COUNTS_SQL}) s
ORDER BY num_trips DESC, window_start ASC, location_id ASC NULLS LAST LIMIT 1
"""

TOP_TIP_HOUR_SQL = f"""
SELECT tip_amount, window_start FROM ({HOURLY_TIP_TOTALS_SQL}) h
ORDER BY tip_amount DESC NULLS LAST, window_start ASC LIMIT 1
"""

COUNT_LONG_RIDES_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE trip_distance > 5.0) AS BIGINT) AS rides FROM ({DECODE_RIDE_STREAM_SQL}) d
"""

WATERMARK_DROPPED_RIDES_SQL = f"""
WITH d AS ({DECODE_RIDE_STREAM_SQL}),
m AS (SELECT msg_offset, pickup_time,
             max(pickup_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS mark
      FROM d)
SELECT msg_offset, pickup_time, time_bucket(INTERVAL 5 MINUTE, pickup_time) AS window_start
FROM m WHERE time_bucket(INTERVAL 5 MINUTE, pickup_time) + INTERVAL 5 MINUTE <= mark
"""

GREEN_RIDES_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CAST(trunc(coalesce(CAST(PULocationID AS DOUBLE), 0)) AS INTEGER) AS PULocationID,
       CAST(trunc(coalesce(CAST(DOLocationID AS DOUBLE), 0)) AS INTEGER) AS DOLocationID,
       CAST(trunc(CASE WHEN isnan(passenger_count) THEN 0 ELSE coalesce(passenger_count, 0) END) AS INTEGER)
         AS passenger_count,
       CASE WHEN isnan(trip_distance) THEN 0 ELSE coalesce(trip_distance, 0) END AS trip_distance,
       CASE WHEN isnan(tip_amount) THEN 0 ELSE coalesce(tip_amount, 0) END AS tip_amount,
       CASE WHEN isnan(total_amount) THEN 0 ELSE coalesce(total_amount, 0) END AS total_amount
FROM green_trips
"""

PUBLISH_RIDE_STREAM_SQL = f"{GREEN_RIDES_SQL}WHERE source_file = 'green_tripdata_2021-10.csv'"


def ride_topic(root: str) -> rs.Topic:
    """The ``ride_messages`` table of a data folder, one file or a folder of part files, read as a topic.

    A stream source takes a pattern where it would refuse a single file, hence the one-letter class.
    """
    return rs.Topic(path=f"{root.rstrip('/')}/{t.RIDE_MESSAGES}.parque[t]")


def _rides(spark: SparkSession, topic: rs.Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    return rs.with_event_time(rs.decode_rides(rs.read_topic(spark, topic, max_files_per_trigger)))


TUMBLING_SCHEMA = "window_start timestamp_ntz, location_id int, num_trips bigint"
TIPS_SCHEMA = "window_start timestamp_ntz, tip_amount double"


def run_tumbling_counts(spark: SparkSession, topic: rs.Topic, result: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> rs.RunReport:
    """Stream 5-minute counts per pickup location, micro-batch by micro-batch; ``read_counts`` adds them up.

    No state is kept between batches, so a late ride is counted like any other, also after a restart.
    """
    sink = rs.store_batches(result, rs.tumbling_trip_counts, TUMBLING_KEY)
    return rs.run_until_caught_up(_rides(spark, topic, max_files_per_trigger), sink, checkpoint, "append")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Trips per window and location over all stored batches."""
    parts = read_result(spark, path, "window_start", "location_id", "num_trips", schema=TUMBLING_SCHEMA)
    return parts.groupBy("window_start", "location_id").agg(F.sum("num_trips").alias("num_trips"))


def read_result(spark: SparkSession, path: str, *columns: str, schema=None) -> DataFrame:
    """A stream's result table; empty (with ``schema``) when the stream never wrote a batch."""
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return read_parquet_table(spark, path).select(*columns)


def _tumbling(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "tumbling")
    run_tumbling_counts(spark, ride_topic(root), f"{work}/counts", f"{work}/checkpoint")
    return read_counts(spark, f"{work}/counts")


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "hourly_tips")
    sink = rs.store_batches(f"{work}/tips", lambda rides: rs.tumbling_tip_totals(rides, "1 hour"), ["window_start"])
    rs.run_until_caught_up(_rides(spark, ride_topic(root)), sink, f"{work}/checkpoint", "append")
    parts = read_result(spark, f"{work}/tips", "window_start", "tip_amount", schema=TIPS_SCHEMA)
    return parts.groupBy("window_start").agg(F.sum("tip_amount").alias("tip_amount"))


def run_sessions(spark: SparkSession, topic: rs.Topic, result: str, checkpoint: str) -> rs.RunReport:
    """Stream sessions per pickup location into a table that late rides correct, also after a restart."""
    rides = rs.decode_rides(rs.read_topic(spark, topic)).withColumn("delivery", F.lit("1970-01-01").cast("timestamp_ntz"))
    return rs.run_until_caught_up(rides, ss.session_sink(spark, result, f"{result}_changes"), checkpoint, "append")


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "sessions")
    run_sessions(spark, ride_topic(root), f"{work}/sessions", f"{work}/checkpoint")
    return ss.read_sessions(spark, f"{work}/sessions").select("window_start", "window_end", "location_id", "num_trips")


def decode_ride_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into typed ride columns, streamed into a table."""
    start(spark)
    work = work_dir(spark, "decode")
    decoded = rs.decode_rides(rs.read_topic(spark, ride_topic(root)))
    q = (decoded.writeStream.format("parquet").option("path", f"{work}/rides")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if not table_exists(spark, f"{work}/rides"):
        return spark.createDataFrame([], decoded.schema)
    return spark.read.parquet(f"{work}/rides")


def count_long_rides(spark: SparkSession, root: str) -> DataFrame:
    """Messages with a distance above five, counted over everything available."""
    start(spark)
    work = work_dir(spark, "long_rides")
    decoded = rs.decode_rides(rs.read_topic(spark, ride_topic(root)))
    total = decoded.agg(F.count_if(F.col("trip_distance") > 5.0).alias("rides"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, f"{work}/count")

    rs.run_until_caught_up(total, replace, f"{work}/checkpoint", "complete")
    if not table_exists(spark, f"{work}/count"):
        return spark.range(1).select(F.lit(0).cast("long").alias("rides"))
    return spark.read.parquet(f"{work}/count")


def tumbling_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup location per 5-minute window."""
    start(spark)
    return _tumbling(spark, root)


def hourly_tip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tips per one-hour window."""
    start(spark)
    return _hourly(spark, root)


def session_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per pickup location (gap above five minutes)."""
    start(spark)
    return _sessions(spark, root)


def busiest_windows(spark: SparkSession, root: str) -> DataFrame:
    """The three largest 5-minute window counts."""
    start(spark)
    return _tumbling(spark, root).orderBy(F.col("num_trips").desc(), F.col("window_start").asc(),
                                          F.col("location_id").asc_nulls_last()).limit(3)


def longest_session(spark: SparkSession, root: str) -> DataFrame:
    """The session with the most trips."""
    start(spark)
    return _sessions(spark, root).orderBy(F.col("num_trips").desc(), F.col("window_start").asc(),
                                          F.col("location_id").asc_nulls_last()).limit(1)


def top_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hour with the highest total tips."""
    start(spark)
    return _hourly(spark, root).orderBy(F.col("tip_amount").desc_nulls_last(), F.col("window_start").asc()) \
        .limit(1).select("tip_amount", "window_start")


def upsert_window_results(spark: SparkSession, root: str) -> DataFrame:
    """The tumbling job run twice (fresh checkpoint) into one keyed table."""
    start(spark)
    work = work_dir(spark, "replay")
    topic = ride_topic(root)
    run_tumbling_counts(spark, topic, f"{work}/counts", f"{work}/checkpoint-1")
    run_tumbling_counts(spark, topic, f"{work}/counts", f"{work}/checkpoint-2")
    return read_counts(spark, f"{work}/counts")


def watermark_dropped_rides(spark: SparkSession, root: str) -> DataFrame:
    """Messages the 5-second watermark would drop from closed 5-minute windows."""
    start(spark)
    return rs.watermark_dropped(rs.decode_rides(load(spark, root, t.RIDE_MESSAGES)))


def publish_ride_stream(spark: SparkSession, root: str) -> DataFrame:
    """October 2021 green trips published as ride messages, read back and parsed."""
    start(spark)
    topic = rs.Topic(path=f"{work_dir(spark, 'publish')}/topic")
    trips = load(spark, root, t.GREEN).where(F.col("source_file") == "green_tripdata_2021-10.csv")
    rs.publish_rides(trips, topic)
    msgs = spark.read.parquet(topic.path)
    return msgs.select(rs.parse_payload(F.col("payload")).alias("r")).select("r.*")


LIVE_ZONE_REVENUE_SQL = f"""
SELECT date_trunc('hour', strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS window_start,
       coalesce(z.Zone, 'Unknown Zone') AS pickup_zone, CAST(count(*) AS BIGINT) AS num_trips,
       round(sum(total_amount), 2) AS revenue, round(sum(tip_amount), 2) AS tip_amount
FROM ({GREEN_RIDES_SQL}) m LEFT JOIN taxi_zones z ON m.PULocationID = z.LocationID
GROUP BY 1, 2
"""

ZONE_REVENUE_SCHEMA = ("window_start timestamp_ntz, pickup_zone string, num_trips bigint, revenue decimal(38,6), "
                       "tip_amount decimal(38,6)")


def run_zone_revenue(spark: SparkSession, topic: rs.Topic, zones: DataFrame, result: str, checkpoint: str) -> rs.RunReport:
    """Stream hourly revenue per pickup zone, one part per micro-batch; ``read_zone_revenue`` adds them up."""
    decoded = rs.decode_rides(rs.read_topic(spark, topic))
    return rs.run_until_caught_up(decoded, rs.store_batches(result, lambda rides: rs.zone_revenue(rides, zones),
                                                            ["window_start", "pickup_zone"]), checkpoint, "append")


def read_zone_revenue(spark: SparkSession, path: str) -> DataFrame:
    """One row per hour and pickup zone over all stored batches."""
    parts = read_result(spark, path, "window_start", "pickup_zone", "num_trips", "revenue", "tip_amount",
                        schema=ZONE_REVENUE_SCHEMA)
    return parts.groupBy("window_start", "pickup_zone").agg(
        F.sum("num_trips").alias("num_trips"), F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
        F.round(F.sum("tip_amount"), 2).cast("double").alias("tip_amount"))


def live_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """All green trips published to a topic and streamed into hourly revenue per pickup zone."""
    start(spark)
    work = work_dir(spark, "zone_revenue")
    topic = rs.Topic(path=f"{work}/topic")
    rs.publish_rides(load(spark, root, t.GREEN), topic)
    run_zone_revenue(spark, topic, load(spark, root, t.ZONES), f"{work}/revenue", f"{work}/checkpoint")
    replace_table(read_zone_revenue(spark, f"{work}/revenue"), f"{work}/zone_revenue")
    return spark.read.parquet(f"{work}/zone_revenue")


TOPIC_RIDES_SQL = """
SELECT message_id, partition_id, published_at,
       strptime(json_extract_string(payload, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS pickup_time,
       CAST(json_extract_string(payload, '$.PULocationID') AS INTEGER) AS location_id
FROM topic_messages
"""

LIVE_ZONE_SESSIONS_SQL = f"""
WITH m AS (SELECT date_trunc('hour', published_at) AS delivery, pickup_time, location_id FROM ({TOPIC_RIDES_SQL}) t),
d AS (SELECT DISTINCT delivery FROM m),
seen AS (SELECT d.delivery, location_id, pickup_time FROM m JOIN d ON m.delivery <= d.delivery),
g AS (
  SELECT *, CASE WHEN pickup_time - lag(pickup_time) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
  FROM seen WINDOW w AS (PARTITION BY delivery, location_id ORDER BY pickup_time)
),
n AS (SELECT *, sum(opens) OVER (PARTITION BY delivery, location_id ORDER BY pickup_time ROWS UNBOUNDED PRECEDING) AS number FROM g),
s AS (
  SELECT delivery, location_id, min(pickup_time) AS window_start, max(pickup_time) + INTERVAL 5 MINUTE AS window_end,
         CAST(count(*) AS BIGINT) AS num_trips
  FROM n GROUP BY delivery, location_id, number
),
following AS (SELECT delivery, lead(delivery) OVER (ORDER BY delivery) AS next FROM d),
changes AS (
  SELECT delivery, location_id, window_start, window_end, num_trips, 1 AS sign FROM s
  UNION ALL SELECT next, location_id, window_start, window_end, num_trips, -1 FROM s JOIN following USING (delivery) WHERE next IS NOT NULL
)
SELECT delivery, CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change, location_id, window_start, window_end, num_trips
FROM changes GROUP BY delivery, location_id, window_start, window_end, num_trips HAVING sum(sign) <> 0
"""

PARTITIONED_WINDOW_COUNTS_SQL = f"""
WITH m AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, pickup_time) AS window_start FROM ({TOPIC_RIDES_SQL}) t),
p AS (SELECT DISTINCT partition_id AS p FROM m),
seen AS (
  SELECT message_id, p, max(CASE WHEN partition_id = p THEN pickup_time END) OVER (
           PARTITION BY p ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM m CROSS JOIN p
),
w AS (
  SELECT message_id, CASE WHEN count(latest) = count(*) THEN min(latest) - INTERVAL 5 SECOND END AS mark FROM seen GROUP BY message_id
)
SELECT window_start, location_id,
       CAST(count(*) FILTER (WHERE mark IS NULL OR window_start + INTERVAL 5 MINUTE > mark) AS BIGINT) AS num_trips,
       CAST(count(*) FILTER (WHERE window_start + INTERVAL 5 MINUTE <= mark) AS BIGINT) AS late_trips
FROM m JOIN w USING (message_id) GROUP BY 1, 2
"""


def partitioned_topic(root: str) -> str:
    """The ``topic_messages`` table of a data folder as a stream source, see ``ride_topic``."""
    return f"{root.rstrip('/')}/{t.TOPIC_MESSAGES}.parque[t]"


def run_zone_sessions(spark: SparkSession, messages: DataFrame, result: str, checkpoint: str, restarts: int = 3) -> rs.RunReport:
    """Stream a topic's messages, delivered by the hour of publishing, into sessions and into what each delivery changed.

    A failed batch is started again from the checkpoint.
    """
    hour = F.date_trunc("hour", wall_clock_as_utc("published_at"))
    rides = rs.decode_rides(messages, "published_at").withColumn("delivery", utc_as_wall_clock(hour))
    return rs.run_until_caught_up(rides, ss.session_sink(spark, result, f"{result}_changes"), checkpoint, "append", restarts)


def live_zone_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every session that an hourly delivery of ride messages added, or removed because late rides changed it."""
    start(spark)
    work = work_dir(spark, "zone_sessions")
    run_zone_sessions(spark, rs.read_partitioned_topic(spark, partitioned_topic(root)), f"{work}/sessions", f"{work}/checkpoint")
    return ss.read_changes(spark, f"{work}/sessions_changes")


def partitioned_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup location and 5-minute window of a topic whose slowest partition closes the windows."""
    start(spark)
    work = work_dir(spark, "partitioned_windows")
    partitions = [r[0] for r in load(spark, root, t.TOPIC_MESSAGES, "partition_id").distinct().collect()]
    messages = rs.read_partitioned_topic(spark, partitioned_topic(root))
    ps.run_window_counts(spark, messages, partitions, f"{work}/counts", f"{work}/late_rides", f"{work}/checkpoint")
    return ps.read_window_counts(spark, f"{work}/counts", f"{work}/late_rides")
