"""Sessions per pickup location that stay right while rides arrive late.

The session table itself is the state.  A micro-batch's rides become short sessions first; together with the stored
sessions near them they are joined anew, so a late ride extends a session or makes one of two.  What changed is noted
per delivery.  The table's version names the last batch and delivery in it, so a replayed batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import utc_as_wall_clock, wall_clock_as_utc
from farebox.sinks.tables import table_exists
from farebox.sinks.versions import commit, read_version, version

SESSION = ["location_id", "window_start", "window_end", "num_trips"]
SESSION_SCHEMA = "location_id int, window_start timestamp_ntz, window_end timestamp_ntz, num_trips bigint"
DAY = "window_date"


def short_sessions(rides: DataFrame, gap: str) -> DataFrame:
    """Sessions of the rides of each delivery on their own; a session ends ``gap`` after its last pickup."""
    window = F.session_window(wall_clock_as_utc("pickup_time"), gap)
    found = rides.groupBy("delivery", F.col("PULocationID").alias("location_id"), window.alias("w")).agg(F.count(F.lit(1)).alias("num_trips"))
    return found.select("delivery", "location_id", utc_as_wall_clock(F.col("w.start")).alias("window_start"),
                        utc_as_wall_clock(F.col("w.end")).alias("window_end"), "num_trips")


def join_sessions(sessions: DataFrame) -> DataFrame:
    """Make one session of those of a location that touch or overlap."""
    earlier = Window.partitionBy("location_id").orderBy("window_start", "window_end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("location_id").orderBy("window_start", "window_end").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("window_start") > F.max("window_end").over(earlier), F.lit(True))
    numbered = sessions.withColumn("_opens", opens.cast("int")).withColumn("_number", F.sum("_opens").over(so_far))
    return numbered.groupBy("location_id", "_number").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"), F.sum("num_trips").alias("num_trips")).select(*SESSION)


def _signed(sessions: DataFrame, sign: int) -> DataFrame:
    return sessions.select(*SESSION, F.lit(sign).alias("sign"))


def _net(changes: DataFrame, *keys: str) -> DataFrame:
    return changes.groupBy(*keys, *SESSION).agg(F.sum("sign").alias("sign")).where("sign <> 0")


def session_sink(spark: SparkSession, path: str, changes_path: str, gap: str = "5 minutes") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds rides (delivery, PULocationID, pickup_time) to the session table at ``path``.

    Deliveries take effect one after the other, in ascending order.  Batch 0 belongs to a fresh checkpoint, which reads
    the topic from its start, so it replaces both tables.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = short_sessions(batch, gap).checkpoint(eager=True)
        known = version(spark, path) if batch_id else None
        spans = new.groupBy("delivery").agg(F.min("window_start").alias("first"), F.max("window_end").alias("last")).orderBy("delivery").collect()
        for span in spans:
            step = [batch_id, str(span.delivery)]
            if known and known.info["step"] >= step:
                continue
            stored = read_version(spark, path, known) if known else spark.createDataFrame([], SESSION_SCHEMA).withColumn(DAY, F.lit(None).cast("date"))
            # A stored session that none of the new ones can reach comes out as it went in.
            near = stored.where((F.col("window_end") >= F.lit(span["first"])) & (F.col("window_start") <= F.lit(span["last"])))
            joined = join_sessions(near.select(*SESSION).unionByName(
                new.where(F.col("delivery").eqNullSafe(F.lit(span.delivery))).drop("delivery")))
            changes = _net(_signed(joined, 1).unionByName(_signed(near, -1))).withColumn(DAY, F.col("window_start").cast("date")).checkpoint(eager=True)
            (changes.select(F.lit(span.delivery).cast("timestamp_ntz").alias("delivery"), *SESSION, "sign",
                            F.lit(batch_id).alias("batch"), F.lit(str(span.delivery)).alias("part"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if known else "static")
             .partitionBy("batch", "part").parquet(changes_path))
            days = {str(r[0]) for r in changes.select(DAY).distinct().collect()}
            same = F.col("s.location_id").eqNullSafe(F.col("c.location_id")) & (F.col("s.window_start") == F.col("c.window_start"))
            kept = (read_version(spark, path, known, days).alias("s").join(changes.alias("c"), same, "left_anti") if known else stored)
            content = kept.unionByName(changes.where("sign > 0").drop("sign"))
            known = commit(path, content, [DAY], known, days, {"step": step}, one_file=True)

    return write


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All sessions of the rides so far; empty if no batch was ever written."""
    found = version(spark, path)
    return (read_version(spark, path, found) if found else spark.createDataFrame([], SESSION_SCHEMA)).select(*SESSION)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """One row for each session that a delivery ``added`` to or ``removed`` from the table, whatever its batches were."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], f"delivery timestamp_ntz, change string, {SESSION_SCHEMA}")
    changes = _net(spark.read.parquet(path), "delivery")
    return changes.select("delivery", F.when(F.col("sign") > 0, "added").otherwise("removed").alias("change"), *SESSION)
