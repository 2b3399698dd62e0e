"""Exposure counters that leave the live store when they expire and stay as history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.timefn import next_day_at
from driftline.operators import feeds
from driftline.sinks import tables as sinks
from driftline.streaming.runner import sub

PAIR = ["job_id", "resume_id", "day"]
EXPIRE_HOUR = 2


def partial_counters(exposures: DataFrame) -> DataFrame:
    """Counts per pair, day and time between two expiry hours; all events of one such time fall into one counter."""
    turn = F.floor((F.unix_seconds("arrival_ts") - EXPIRE_HOUR * 3600) / 86400)
    return exposures.groupBy(*PAIR, turn.alias("_turn")).agg(
        F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("exposures")).drop("_turn")


def join_counters(partial: DataFrame) -> DataFrame:
    """Whole counters from partial ones: one that begins before the counter before it expires belongs to that one.

    A pair has one partial counter per day at most, and one counter that is still open, so its list is short.
    """
    part = F.struct("first_seen", "last_seen", "exposures")

    def add(found, x):
        last = F.get(found, F.size(found) - 1)
        joined = F.struct(last["first_seen"].alias("first_seen"), F.greatest(last["last_seen"], x["last_seen"]).alias("last_seen"),
                          (last["exposures"] + x["exposures"]).alias("exposures"))
        belongs = F.coalesce(x["first_seen"] < next_day_at(last["first_seen"], EXPIRE_HOUR), F.lit(False))
        return F.when(belongs, F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(joined))).otherwise(
            F.concat(found, F.array(x)))

    none = F.array().cast("array<struct<first_seen:timestamp,last_seen:timestamp,exposures:bigint>>")
    lists = partial.groupBy(*PAIR).agg(F.sort_array(F.collect_list(part)).alias("_parts"))
    return (lists.select(*PAIR, F.explode(F.aggregate("_parts", none, add)).alias("_c")).select(*PAIR, "_c.*")
            .withColumn("expires_at", next_day_at(F.col("first_seen"), EXPIRE_HOUR)))


def _open(spark: SparkSession, work: str, through: int | None = None) -> DataFrame:
    """The live counters of the last clearing and all partial counters since, up to batch ``through``."""
    version = sinks.latest_version(spark, sub(work, "live"), through)
    recent = sinks.read_batches(spark, sub(work, "partial"))
    if through is not None:
        recent = recent.where(F.col("batch_id") <= through)
    if version is None:
        return recent.drop("batch_id")
    live = spark.read.parquet(sub(work, f"live/snapshot={version}")).drop("expires_at")
    return recent.where(F.col("batch_id") > version).drop("batch_id").unionByName(live)


def expiry_handler(work: str):
    """Counts exposures that come in order of arrival, and clears the live store when the clock passes an expiry.

    A batch only adds its own partial counters.  Once a counter has expired by the newest arrival, the live store is
    written anew without the expired counters, which go to the history.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sinks.write_batch(partial_counters(feeds.parse_exposures(batch)), sub(work, "partial"), batch_id)
        clock = batch.where(F.col("topic") == feeds.EXPOSURE_TOPIC).agg(F.max("arrival_ts")).first()[0]
        rows = _open(spark, work, batch_id)
        if rows.where(next_day_at(F.col("first_seen"), EXPIRE_HOUR) <= F.lit(clock)).isEmpty():
            return
        counters = join_counters(rows).persist()
        expired = F.col("expires_at") <= F.lit(clock)
        sinks.write_batch(counters.where(expired), sub(work, "history"), batch_id)
        counters.where(~expired).write.mode("overwrite").parquet(sub(work, f"live/snapshot={batch_id}"))
        counters.unpersist()

    return handle


def live_counters(spark: SparkSession, work: str) -> DataFrame:
    """The counters that have not expired."""
    return join_counters(_open(spark, work))


def counter_history(spark: SparkSession, work: str) -> DataFrame:
    """Every counter ever started, ``expired`` or still live."""
    columns = [*PAIR, "first_seen", "last_seen", "expires_at", "exposures"]
    live = live_counters(spark, work).select(*columns, F.lit(False).alias("expired"))
    if not sinks.has_batches(spark, sub(work, "history")):
        return live
    return sinks.read_batches(spark, sub(work, "history")).select(*columns, F.lit(True).alias("expired")).unionByName(live)
