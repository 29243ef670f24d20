"""Ride messages as a Structured Streaming job.

A *topic* is either a Kafka topic or, for replays and tests, a folder of
Parquet files holding ``(msg_offset, published_at, payload)`` rows.  The
jobs decode each JSON payload with a fail-fast parser, derive event time
from the pickup text and sum up each micro-batch per window.  Results go to
versioned tables through ``foreachBatch``; the version names the last batch
in it, so a replayed batch is not counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import parse_timestamp_text, time_text, utc_as_wall_clock, wall_clock_as_utc
from farebox.operators.lookups import MAX_BROADCAST_ROWS, bounded_broadcast
from farebox.schemas import PARTITIONED_MESSAGE, RIDE_MESSAGE, TOPIC_MESSAGE
from farebox.sinks.tables import table_exists
from farebox.sinks.versions import commit, compact, version

WATERMARK_DELAY = "5 seconds"

_RIDE_FIELDS = [f.name for f in RIDE_MESSAGE.fields]


# --- codec ------------------------------------------------------------------------

def _number_or_zero(c: Column) -> Column:
    # Missing numbers (NULL or NaN) become 0.
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))


def _required_text(c: Column, what: str) -> Column:
    return F.when(c.isNull(), F.raise_error(F.lit(f"ride has no {what}"))).otherwise(time_text(c))


def coerce_rides(trips: DataFrame, pickup: str = "lpep_pickup_datetime",
                 dropoff: str = "lpep_dropoff_datetime") -> DataFrame:
    """Trip rows as the eight ride fields.

    Times become ``yyyy-MM-dd HH:mm:ss`` text.  The pickup is the event
    time, so a NULL pickup raises; a NULL drop-off is sent as JSON null.
    Missing numbers become 0 and fractional integer fields are truncated
    toward zero.
    """
    return trips.select(
        _required_text(F.col(pickup), "pickup time").alias("lpep_pickup_datetime"),
        time_text(F.col(dropoff)).alias("lpep_dropoff_datetime"),
        _number_or_zero(F.col("PULocationID")).cast("int").alias("PULocationID"),
        _number_or_zero(F.col("DOLocationID")).cast("int").alias("DOLocationID"),
        _number_or_zero(F.col("passenger_count")).cast("int").alias("passenger_count"),
        _number_or_zero(F.col("trip_distance")).alias("trip_distance"),
        _number_or_zero(F.col("tip_amount")).alias("tip_amount"),
        _number_or_zero(F.col("total_amount")).alias("total_amount"),
    )


def encode_rides(rides: DataFrame) -> DataFrame:
    """One JSON object per ride with every field present (``value`` column)."""
    return rides.select(F.to_json(F.struct(*_RIDE_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def parse_payload(payload: Column) -> Column:
    """The ride struct of a JSON payload; a malformed payload fails the job."""
    return F.from_json(payload, RIDE_MESSAGE, {"mode": "FAILFAST"})


def decode_rides(messages: DataFrame, *kept: str) -> DataFrame:
    """Typed ride columns, with both times parsed, for each message (batch or stream), after its ``kept`` columns.

    A payload that is blank, or an object without a pickup time, fails the job as a malformed one does.
    """
    ride = parse_payload(F.col("payload"))
    checked = F.when(ride["lpep_pickup_datetime"].isNull(),
                     F.raise_error(F.concat(F.lit("not a ride, at offset "), F.col("msg_offset")))).otherwise(ride)
    r = messages.select("msg_offset", *kept, checked.alias("r"))
    return r.select(
        "msg_offset", *kept,
        parse_timestamp_text(F.col("r.lpep_pickup_datetime")).alias("pickup_time"),
        parse_timestamp_text(F.col("r.lpep_dropoff_datetime")).alias("dropoff_time"),
        F.col("r.PULocationID").alias("PULocationID"),
        F.col("r.DOLocationID").alias("DOLocationID"),
        F.col("r.passenger_count").alias("passenger_count"),
        F.col("r.trip_distance").alias("trip_distance"),
        F.col("r.tip_amount").alias("tip_amount"),
        F.col("r.total_amount").alias("total_amount"),
    )


# --- topics -----------------------------------------------------------------------

@dataclass(frozen=True)
class Topic:
    """Where ride messages are read from.

    ``path`` (plus an optional file-name glob) names a folder of Parquet
    message files; ``kafka`` holds Kafka source options (bootstrap servers
    and ``subscribe``) instead.
    """

    path: str | None = None
    glob: str | None = None
    kafka: dict | None = None


def read_topic(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic's messages from its earliest offset."""
    if topic.kafka:
        raw = (spark.readStream.format("kafka").options(**topic.kafka)
               .option("startingOffsets", "earliest").load())
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
                          F.col("value").cast("string").alias("payload"))
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.path)


def read_partitioned_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder topic with several partitions from its earliest message; ``msg_offset`` counts over all of them."""
    reader = spark.readStream.schema(PARTITIONED_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).withColumnRenamed("message_id", "msg_offset")


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append ``(msg_offset, published_at, payload)`` messages to a topic (no keys)."""
    if topic.kafka:
        (messages.select(F.col("payload").alias("value")).write.format("kafka")
         .options(**{k: v for k, v in topic.kafka.items() if k != "subscribe"})
         .option("topic", topic.kafka.get("subscribe")).save())
        return
    messages.select("msg_offset", "published_at", "payload").write.mode("append").parquet(topic.path)


def publish_rides(trips: DataFrame, topic: Topic, pickup: str = "lpep_pickup_datetime",
                  dropoff: str = "lpep_dropoff_datetime") -> None:
    """Publish trips as ride messages, in pickup order so a 5 s watermark does not drop replayed history.

    Offsets increase with pickup time and go on after those already in a folder topic; they are unique but not
    contiguous.
    """
    last = None
    if topic.path and table_exists(trips.sparkSession, topic.path):
        last = trips.sparkSession.read.parquet(topic.path).agg(F.max("msg_offset")).collect()[0][0]
    ordered = trips.orderBy(F.col(pickup).asc_nulls_last())
    rides = coerce_rides(ordered, pickup, dropoff)
    msgs = encode_rides(rides).select(
        (F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).alias("msg_offset"),
        F.localtimestamp().alias("published_at"),
        F.col("value").alias("payload"))
    publish(msgs, topic)


# --- windows ----------------------------------------------------------------------

def with_event_time(rides: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Event time from the pickup with a watermark trailing it by ``delay``.

    A watermark needs a zoned timestamp, so the wall-clock pickup is read
    as UTC, whatever the session zone.  Rows are never dropped here.
    """
    return rides.withColumn("event_time", wall_clock_as_utc("pickup_time")).withWatermark("event_time", delay)


def _ntz(c: Column) -> Column:
    return utc_as_wall_clock(c)


def tumbling_trip_counts(rides: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Trips per pickup location per tumbling window (aligned to the epoch, so to the hour)."""
    agg = rides.groupBy(F.window("event_time", size).alias("w"), F.col("PULocationID")).count()
    return agg.select(_ntz(F.col("w.start")).alias("window_start"), F.col("PULocationID").alias("location_id"),
                      F.col("count").alias("num_trips"))


def tumbling_tip_totals(rides: DataFrame, size: str = "1 hour") -> DataFrame:
    """Sum of tips per tumbling window across all locations (NULL when all tips are NULL)."""
    agg = rides.groupBy(F.window("event_time", size).alias("w")).agg(F.sum("tip_amount").alias("tip_amount"))
    return agg.select(_ntz(F.col("w.start")).alias("window_start"), "tip_amount")


def zone_revenue(rides: DataFrame, zones: DataFrame, size: str = "1 hour") -> DataFrame:
    """Trips, revenue and tips of decoded rides per tumbling window and pickup zone name.

    Amounts are summed as decimals, so that the order of messages and batches does not matter.
    """
    names = bounded_broadcast(zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone")))
    timed = rides.withColumn("w", F.window(wall_clock_as_utc("pickup_time"), size)).join(names, "PULocationID", "left")
    return timed.groupBy(_ntz(F.col("w.start")).alias("window_start"),
                         F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum(F.col("total_amount").cast("decimal(28,6)")).alias("revenue"),
        F.sum(F.col("tip_amount").cast("decimal(28,6)")).alias("tip_amount"))


# --- sinks ------------------------------------------------------------------------

DAY = "window_date"
LOADS = 20  # a result table is compacted when more batches than this have added to it


def add_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with the sums of all other columns, which keep their types."""
    others = [f for f in parts.schema.fields if f.name not in keys]
    return parts.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in others])


def store_batches(path: str, summarize: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                  note: Callable[[], dict] = dict) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each micro-batch's sums per window to a table; readers add them up.

    The table's version names its last batch, so a replayed one is left out.  Batch 0 belongs to a fresh checkpoint,
    which reads the topic from its start, so it replaces the table.  Compaction keeps the number of files bounded.
    ``note`` may give more to store with the version.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = version(spark, path) if batch_id else None
        if known and known.info["batch"] >= batch_id:
            return
        rows = summarize(batch).withColumn(DAY, F.col("window_start").cast("date"))
        known = commit(path, rows, [DAY], known, (), {"batch": batch_id} | note(), one_file=True)
        if len(known.loads) > LOADS:
            compact_results(spark, path, keys)
    return write


def compact_results(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Leave one row per key and one file per day in a table that ``store_batches`` keeps."""
    compact(spark, path, lambda parts: add_up(parts, [DAY, *keys]))


@dataclass
class RunReport:
    batches: int
    rows_dropped_by_watermark: int


def supervise(start: Callable[[], StreamingQuery], restarts: int = 3) -> StreamingQuery:
    """Run a query until it ends, and start it again from its checkpoint when a batch fails.

    A query that fails more than ``restarts`` times in a row without finishing a batch raises its last error, so a
    malformed message still fails the job.
    """
    failures = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException:
            failures = 1 if any(p.numInputRows for p in query.recentProgress) else failures + 1
            if failures > restarts:
                raise


def run_until_caught_up(result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str, restarts: int = 0) -> RunReport:
    """Process everything available, then stop; errors are raised, if need be after some ``restarts``.

    The checkpoint keeps source offsets and window state, so running again
    with it resumes where the last run stopped without recounting.
    """
    q = supervise(lambda: (result.writeStream.outputMode(output_mode).foreachBatch(sink)
                           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()), restarts)
    dropped = 0
    for p in q.recentProgress:
        for op in p.get("stateOperators", []) or []:
            dropped += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return RunReport(len(q.recentProgress), dropped)


def start_continuous(result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                     output_mode: str, every: str = "10 seconds"):
    """Start a long-running windowed job that triggers every ``every``; returns the query.

    The checkpoint holds offsets and window state, so after a failure or a
    stop the job restarts from it without losing or recounting rides.
    ``supervise(lambda: start_continuous(...))`` does that restart.
    """
    return (result.writeStream.outputMode(output_mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


# --- the late-drop rule, in batch -------------------------------------------------

def watermark_dropped(decoded: DataFrame, delay_seconds: int = 5, size: str = "5 minutes",
                      rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Messages a per-message watermark would drop, read in offset order.

    For each message the watermark is the largest pickup among messages
    with a smaller offset, minus ``delay_seconds``; the message is dropped
    when its tumbling window ends at or before it.

    The running maximum is a distributed prefix scan: offsets are cut into
    contiguous buckets of about ``rows_per_bucket`` messages, each bucket's
    running maximum is a window over that bucket alone, and the maxima of
    all earlier buckets come from a table with one row per bucket (broadcast
    while the bucket count stays under the lookup bound).
    """
    stats = decoded.agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"),
                        F.count(F.lit(1)).alias("n")).collect()[0]
    if not stats["n"]:
        return decoded.select("msg_offset", F.col("pickup_time"), F.col("pickup_time").alias("window_start")).limit(0)
    buckets = max(1, -(-stats["n"] // rows_per_bucket))
    span = stats["hi"] - stats["lo"] + 1
    bucket = ((F.col("msg_offset") - F.lit(stats["lo"])) * F.lit(buckets) / F.lit(span)).cast("long")
    rows = decoded.select("msg_offset", "pickup_time").withColumn("_b", bucket)
    per_bucket = rows.groupBy("_b").agg(F.max("pickup_time").alias("_bmax"))
    earlier = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    within = F.max("pickup_time").over(
        Window.partitionBy("_b").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1))
    # ``earlier`` has exactly ``buckets`` rows, so its size is known without running it.
    small = F.broadcast(earlier) if buckets <= MAX_BROADCAST_ROWS else earlier
    scanned = rows.withColumn("_in", within).join(small, "_b")
    mark = F.greatest(F.col("_in"), F.col("_prev")) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    w = F.window(wall_clock_as_utc("pickup_time"), size)
    out = scanned.withColumn("_w", w).where(utc_as_wall_clock(F.col("_w.end")) <= mark)
    return out.select("msg_offset", "pickup_time", utc_as_wall_clock(F.col("_w.start")).alias("window_start"))
