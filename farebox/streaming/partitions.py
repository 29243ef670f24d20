"""Window counts over a topic with several partitions, of which the slowest decides when a window closes.

The watermark of a message trails the latest pickups that the partitions have delivered before it: the earliest of these
counts.  They are kept between micro-batches in the result table's version, so neither batch sizes nor restarts matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import utc_as_wall_clock, wall_clock_as_utc
from farebox.sinks.tables import table_exists
from farebox.sinks.versions import read_version, version
from farebox.streaming.rides import add_up, decode_rides, run_until_caught_up, store_batches

KEY = ["window_start", "location_id"]


def mark_late(rides: DataFrame, latest: dict[int, str | None], delay: str = "5 seconds", size: str = "5 minutes",
              rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Adds ``window_start`` and ``late``: whether a ride's window had closed when the ride arrived.

    ``rides`` has msg_offset, partition_id and pickup_time; ``latest`` maps every partition of the topic to its latest
    pickup before these rides, None if there is none.  While a partition has delivered nothing, no ride is late.

    Messages are cut into runs of consecutive offsets, about ``rows_per_bucket`` each.  Every run is scanned on its own
    and starts from the latest pickups of the runs before it, one row per run.
    """
    bounds = rides.agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    buckets = max(1, -(-bounds.n // rows_per_bucket))
    width = ((bounds.hi or 0) - (bounds.lo or 0)) // buckets + 1
    rows = rides.withColumn("_run", F.expr(f"(msg_offset - {bounds.lo or 0}) div {width}"))
    names = {p: f"_latest_{i}" for i, p in enumerate(latest)}
    pickups = {p: F.when(F.col("partition_id") == p, F.col("pickup_time")) for p in latest}
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_run").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_run").agg(*[F.max(pickups[p]).alias(n) for p, n in names.items()]).select(
        "_run", *[F.greatest(F.max(n).over(earlier), F.lit(latest[p]).cast("timestamp_ntz")).alias(n) for p, n in names.items()])
    marks = [F.greatest(F.max(pickups[p]).over(within), F.col(n)) for p, n in names.items()]
    scanned = rows.join(F.broadcast(starts), "_run")  # as many rows as there are runs
    for name, mark in zip(names.values(), marks):
        scanned = scanned.withColumn(f"{name}_now", mark)
    now = [F.col(f"{n}_now") for n in names.values()]
    complete = F.lit(True)
    for mark in now:
        complete = complete & mark.isNotNull()
    watermark = F.when(complete, F.least(*now) if len(now) > 1 else now[0]) - F.expr(f"INTERVAL {delay}")
    window = F.window(wall_clock_as_utc("pickup_time"), size)
    return scanned.withColumn("_w", window).select(
        *rides.columns, utc_as_wall_clock(F.col("_w.start")).alias("window_start"),
        F.coalesce(utc_as_wall_clock(F.col("_w.end")) <= watermark, F.lit(False)).alias("late"))


def run_window_counts(spark: SparkSession, messages: DataFrame, partitions: Sequence[int], result: str, late_rides: str,
                      checkpoint: str) -> None:
    """Count a topic's rides per window and pickup location; late ones go to a table of their own.

    Messages must arrive in the order of their offsets, as the files of a topic folder do.
    """
    latest: dict[int, str | None] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        known = version(spark, result) if batch_id else None
        if known and known.info["batch"] >= batch_id:
            return
        stored = known.info["latest"] if known else {}
        latest.clear()
        latest.update({p: stored.get(str(p)) for p in partitions})
        rides = mark_late(batch, latest).checkpoint(eager=True)
        (rides.where("late").drop("late").withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if known else "static").partitionBy("batch").parquet(late_rides))
        for r in batch.groupBy("partition_id").agg(F.max("pickup_time").alias("t")).collect():
            before = latest[r.partition_id]
            latest[r.partition_id] = str(max(r.t, dt.datetime.fromisoformat(before)) if before else r.t)
        store(rides.where("not late"), batch_id)

    store = store_batches(result, lambda rides: rides.groupBy("window_start", F.col("PULocationID").alias("location_id")).agg(
        F.count(F.lit(1)).alias("num_trips")), KEY, lambda: {"latest": dict(latest)})
    run_until_caught_up(decode_rides(messages, "partition_id"), write, checkpoint, "append")


def read_window_counts(spark: SparkSession, result: str, late_rides: str) -> DataFrame:
    """Counted and late trips per window and pickup location; a window may have late ones only."""
    found, zero = version(spark, result), F.lit(0).cast("long")
    if found is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, location_id int, num_trips bigint, late_trips bigint")
    counted = read_version(spark, result, found).select(*KEY, "num_trips", zero.alias("late_trips"))
    if table_exists(spark, late_rides):
        late = spark.read.parquet(late_rides).groupBy("window_start", F.col("PULocationID").alias("location_id")).agg(
            F.count(F.lit(1)).alias("late_trips"))
        counted = counted.unionByName(late.select(*KEY, zero.alias("num_trips"), "late_trips"))
    return add_up(counted, KEY)
