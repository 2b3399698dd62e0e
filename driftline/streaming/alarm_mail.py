"""One mail per alarm window, with a count that late requests still raise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.grouping import join_null_safe
from driftline.functions.timefn import plus_seconds, utc_day, utc_text
from driftline.operators import alerts
from driftline.operators import requests as rq
from driftline.sinks import tables as sinks
from driftline.streaming.runner import sub

ALARM = ["kind", "service", "caller", "worker", "from_time"]
WINDOW = [*ALARM, "end_time", "threshold"]
MAIL_LABELS = ("service", "caller", "worker", "from_time", "end_time", "alarm_count")


def alarm_counts(requests: DataFrame) -> DataFrame:
    """Counts toward the slow, failed and slow-or-failed alarms, in one layout that adds up over batches."""
    none = F.lit(None).cast("string")
    parts = [
        alerts.slow_alarm_counts(requests).select(
            F.lit("slow").alias("kind"), "service", none.alias("caller"), F.col("alarm_key").alias("worker"), "from_time",
            "end_time", "threshold", F.col("slow_count").alias("alarm_count")),
        alerts.failed_alarm_counts(requests).select(
            F.lit("failed").alias("kind"), *WINDOW[1:], F.col("failed_count").alias("alarm_count")),
        alerts.bad_alarm_counts(requests).select(
            F.lit("slow_or_failed").alias("kind"), F.lit("crop_tag").alias("service"), *WINDOW[2:],
            F.col("bad_count").alias("alarm_count")),
    ]
    return reduce(DataFrame.unionByName, parts).where("alarm_count > 0")


def mails(alarms: DataFrame) -> DataFrame:
    """Each alarm with its message: an id that stays the same while the count grows, and an escaped HTML body."""
    key = sinks.counter_key([*ALARM[:-1], "_start"])
    return (alarms.withColumn("_start", utc_text(F.col("from_time")))
            .withColumn("message_id", sinks.message_id(F.lit("alarm_mail"), key))
            .withColumn("body", alerts.html_table(alarms, MAIL_LABELS, "Alarm"))
            .withColumn("day", utc_day(F.col("from_time"))).drop("_start", "threshold"))


def alarm_mail_handler(work: str, sender=None, settle_seconds: int = 600, compact_every: int = 100):
    """Adds each batch to the counts of its windows and revises the mails of those that reach their threshold.

    The outbox keeps one message per alarm.  ``sender`` is handed a mail once, ``settle_seconds`` after its window ended
    by the clock of the newest arrival; requests that come later still correct the message in the outbox.
    """
    counted, outbox = sub(work, "alarm_counts"), sub(work, "outbox")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        counts = alarm_counts(rq.requests(batch, dedupe=False)).persist()
        sinks.write_batch(counts, counted, batch_id)
        span = counts.agg(F.min("from_time").alias("low"), F.max("from_time").alias("high")).first()
        sums = sinks.read_merged(spark, counted, WINDOW, ["alarm_count"]).where(
            F.col("from_time").between(span["low"], span["high"]) & (F.col("alarm_count") >= F.col("threshold")))
        touched = join_null_safe(sums, counts.select(*ALARM), ALARM, "left_semi")
        sinks.write_revised(mails(touched), outbox, ["message_id"], "day", batch_id)
        if sender is not None:
            clock = batch.agg(F.max("arrival_ts")).first()[0]
            deliver_mails(spark, work, sender, plus_seconds(F.lit(clock), -settle_seconds))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            sinks.compact_deltas(spark, counted, WINDOW, ["alarm_count"], batch_id)
        counts.unpersist()
        batch.unpersist()

    return handle


def read_mails(spark: SparkSession, work: str) -> DataFrame | None:
    """The outbox: one row and message per alarm, or None before the first alarm."""
    return sinks.read_revised(spark, sub(work, "outbox"), "day")


def deliver_mails(spark: SparkSession, work: str, sender, ended_by=None) -> None:
    """Hand ``sender`` the mails it has not confirmed yet, of windows that ended by ``ended_by`` (all, if not given)."""
    due = read_mails(spark, work)
    if due is None:
        return
    delivered = sub(work, "delivered")
    done = spark.read.parquet(delivered) if sinks.has_batches(spark, delivered) else None
    due = due if ended_by is None else due.where(F.col("end_time") <= ended_by)
    sinks.append_rows(sinks.deliver(due.select("message_id", "body"), sender, done), delivered)
