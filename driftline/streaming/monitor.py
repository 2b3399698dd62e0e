"""The streaming monitor and the other always-on jobs.

Every job is a ``foreachBatch`` handler over deduplicated messages.  Each
handler writes only into ``batch_id=N`` folders with overwrite, so a batch
re-run after a failure replaces its earlier attempt; counters and window
statistics are stored as per-batch deltas and summed on read, which makes
the final tables independent of how the stream was split into batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import alerts, archive, daily, feeds, metrics
from driftline.operators import requests as rq
from driftline.functions.grouping import join_null_safe
from driftline.functions.timefn import plus_seconds, utc_text
from driftline.sinks import tables as sinks
from driftline.sources.tables import MESSAGE_KEY
from driftline.streaming.runner import run_batches, run_to_files, state_rows, sub

WINDOW_KEYS = ["service", "caller", "worker"]


@dataclass(frozen=True)
class MonitorTables:
    """Folder layout of the monitor's sink tables under one root."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return sub(self.root, name)


def _exists(spark: SparkSession, path: str) -> bool:
    return sinks.has_batches(spark, path)


DELTA_TABLES = {
    "window_sums": ([*WINDOW_KEYS, "from_time"], ["total_num", "total_use_time", "failed_num", "slow_num"]),
    "outcome_deltas": (["level", "service", "day", "worker", "controller", "method"], ["success_num", "fail_num"]),
    "band_deltas": (["service", "day", "worker", "controller", "method"], ["band_fast", "band_mid", "band_slow"]),
    "host_deltas": (["service", "day", "host"], ["requests"]),
    "slow_alarm_deltas": (["service", "alarm_key", "from_time", "end_time", "threshold"], ["slow_count"]),
    "failed_alarm_deltas": (["service", "caller", "worker", "from_time", "end_time", "threshold"], ["failed_count"]),
    "bad_alarm_deltas": (["caller", "worker", "from_time", "end_time", "threshold"], ["bad_count"]),
}


def compact_tables(spark: SparkSession, tables: "MonitorTables", through_batch: int) -> None:
    """Fold every delta table up to ``through_batch`` into its compacted form, so reads stay short."""
    for name, (keys, values) in DELTA_TABLES.items():
        sinks.compact_deltas(spark, getattr(tables, name), keys, values, through_batch)


def monitor_handler(tables: MonitorTables, fail_at_batch: int | None = None, compact_every: int = 100):
    """The stateless half of the monitor: every side output of one micro-batch.

    ``fail_at_batch`` raises after that batch's tables are written but before
    its outbox is, to exercise recovery from a batch interrupted while writing.
    """
    state = {"failed": False}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = rq.sorted_lines(batch).persist()
        lines.count()  # parsed by one job, before several read it at once
        req = rq.with_fields(lines.where("reject_reason IS NULL"))
        slow, failed = alerts.slow_alarm_counts(req).persist(), alerts.failed_alarm_counts(req).persist()
        bad = alerts.bad_alarm_counts(req).persist()
        inc = alerts.incidents(req)
        write_all([
            (metrics.window_sums(req, WINDOW_KEYS), tables.window_sums),
            (daily.daily_outcome_rollup(req), tables.outcome_deltas),
            (daily.daily_latency_bands(req), tables.band_deltas),
            (daily.daily_host_load(req), tables.host_deltas),
            (slow, tables.slow_alarm_deltas),
            (failed, tables.failed_alarm_deltas),
            (bad, tables.bad_alarm_deltas),
            (inc.select(*alerts.INCIDENT_COLUMNS), tables.incidents),
            (archive.incident_cells(inc), tables.cells),
            (lines.where("reject_reason IS NOT NULL").select("service", *MESSAGE_KEY, "value", "reject_reason"), tables.rejects),
        ], batch_id)
        if fail_at_batch is not None and batch_id == fail_at_batch and not state["failed"]:
            state["failed"] = True
            raise RuntimeError(f"injected failure while writing batch {batch_id}")
        mail = [alarm_messages(spark, "alarm", slow, tables.slow_alarm_deltas, ["service", "alarm_key"], "slow_count"),
                alarm_messages(spark, "failed_alarm", failed, tables.failed_alarm_deltas,
                               ["service", "caller", "worker"], "failed_count"),
                alarm_messages(spark, "slow_or_failed_alarm", bad, tables.bad_alarm_deltas, ["caller", "worker"],
                               "bad_count")]
        sinks.write_outbox(reduce(DataFrame.unionByName, mail), tables.outbox, batch_id)
        for cached in (slow, failed, bad, lines):
            cached.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_tables(spark, tables, batch_id)

    return handle


def write_all(outputs, batch_id: int, threads: int = 8) -> None:
    """Write independent side tables of one batch as concurrent Spark jobs sharing the cached input."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=threads) as pool:
        for f in [pool.submit(sinks.write_batch, df, path, batch_id) for df, path in outputs]:
            f.result()


def _merge(spark, path, keys, values):
    return sinks.read_merged(spark, path, keys, values)


def window_sums(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    return _merge(spark, tables.window_sums, [*WINDOW_KEYS, "from_time"],
                  ["total_num", "total_use_time", "failed_num", "slow_num"])


def interval_stats(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    return metrics.stats_from_sums(window_sums(spark, tables), WINDOW_KEYS)


def traffic(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    sums = window_sums(spark, tables).groupBy("service", "from_time").agg(
        F.sum("total_num").alias("total_num"), F.sum("total_use_time").alias("total_use_time"))
    return sums.select("service", "from_time", plus_seconds(F.col("from_time"), 300).alias("end_time"),
                       "total_num", "total_use_time")


def _alarms(spark, path, keys, count_col, lo=None, hi=None):
    merged = sinks.read_merged(spark, path, [*keys, "from_time", "end_time", "threshold"], [count_col])
    if lo is not None:
        merged = merged.where(F.col("from_time").between(lo, hi))
    return alerts.fire(merged, count_col)


def slow_alarms(spark, tables, lo=None, hi=None):
    """Slow-call alarms from the merged deltas; ``lo``/``hi`` restrict the windows read (pruned by file statistics)."""
    return _alarms(spark, tables.slow_alarm_deltas, ["service", "alarm_key"], "slow_count", lo, hi).select(
        "service", "alarm_key", "from_time", "end_time", "slow_count")


def alarm_messages(spark, kind: str, counts: DataFrame, deltas: str, keys: list[str], count_col: str) -> DataFrame:
    """Outbox messages of the alarms in windows that ``counts`` (one batch) adds to, with their counts over all batches.

    An alarm whose count grows in a later batch keeps its message id.
    """
    touched = counts.where(F.col(count_col) > 0).select(*keys, "from_time")
    span = touched.agg(F.min("from_time").alias("lo"), F.max("from_time").alias("hi")).first()
    fired = join_null_safe(_alarms(spark, deltas, keys, count_col, span["lo"], span["hi"]), touched,
                           [*keys, "from_time"], "left_semi")
    body = F.to_json(F.struct(*keys, "from_time", "end_time", count_col))
    source = sinks.alarm_key() if kind == "alarm" else sinks.counter_key([*keys, "_start"])
    return fired.withColumn("_start", utc_text(F.col("from_time"))).select(*sinks.outbox_rows(kind, source, body))


def failed_alarms(spark, tables):
    return _alarms(spark, tables.failed_alarm_deltas, ["service", "caller", "worker"], "failed_count").select(
        "service", "caller", "worker", "from_time", "end_time", "failed_count")


def bad_alarms(spark, tables):
    return _alarms(spark, tables.bad_alarm_deltas, ["caller", "worker"], "bad_count").select(
        "caller", "worker", "from_time", "end_time", "bad_count")


ROLLUP_KEYS = ["level", "service", "day", "worker", "controller", "method"]


def outcome_rollup(spark, tables):
    return _merge(spark, tables.outcome_deltas, ROLLUP_KEYS, ["success_num", "fail_num"])


def latency_bands(spark, tables):
    return _merge(spark, tables.band_deltas, ["service", "day", "worker", "controller", "method"],
                  ["band_fast", "band_mid", "band_slow"])


def host_load(spark, tables):
    return _merge(spark, tables.host_deltas, ["service", "day", "host"], ["requests"])


def incidents(spark, tables):
    return sinks.read_batches(spark, tables.incidents).select(*alerts.INCIDENT_COLUMNS)


def current_cells(spark, tables):
    return archive.current_cells(sinks.read_batches(spark, tables.cells).drop("batch_id"))


def rejects(spark, tables):
    return sinks.read_batches(spark, tables.rejects).drop("batch_id")


def counters(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    """Every non-zero daily counter with its absolute value, one row per counter."""
    rollup = outcome_rollup(spark, tables)
    bands = latency_bands(spark, tables).withColumn("level", F.lit("endpoint"))
    outcome = rollup.select(*ROLLUP_KEYS, F.expr("stack(2, 'success', success_num, 'fail', fail_num)")
                            .alias("counter", "value"))
    band = bands.select(*ROLLUP_KEYS, F.expr(
        "stack(3, 'band_fast', band_fast, 'band_mid', band_mid, 'band_slow', band_slow)").alias("counter", "value"))
    return outcome.unionByName(band).where(F.col("value") != 0)


def export_counters(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    """Counters as ``(key, value, expires_at)`` rows for a key-value store; a counter lives two days."""
    c = counters(spark, tables)
    return c.select(sinks.counter_key([*ROLLUP_KEYS, "counter"]).alias("key"), "value",
                    F.timestamp_seconds((F.unix_date("day") + 2) * 86400).alias("expires_at"))


def start_monitor(stream: DataFrame, tables: MonitorTables, checkpoint: str, trigger: dict | None = None,
                  fail_at_batch: int | None = None, compact_every: int = 100):
    """The stateless monitor query over a message stream; delta tables are compacted every ``compact_every`` batches."""
    return run_batches(stream, monitor_handler(tables, fail_at_batch, compact_every), checkpoint, trigger,
                       progress=tables.progress)


# -- the watermarked windowed query ------------------------------------------------------------------------

def windowed_stream(stream: DataFrame, watermark: str = "10 minutes", seconds: int = 300) -> DataFrame:
    """Event-time windowed sums per service, caller and worker with a watermark (append mode).

    One watermark on event time drives both the redelivery dedup (copies share
    their event time) and the windows, so state for closed windows is dropped.
    """
    req = rq.requests(stream, dedupe=False)
    evt = F.coalesce(F.col("event_ts"), F.col("arrival_ts"))
    timed = (req.withColumn("_evt", evt).withWatermark("_evt", watermark)
             .dropDuplicates(["topic", "partition", "offset", "_evt"]))
    agg = (timed.groupBy(F.window("_evt", f"{seconds} seconds").alias("window"), *WINDOW_KEYS)
           .agg(F.count(F.lit(1)).alias("total_num"), F.sum("latency_ms").alias("total_use_time"),
                F.count_if(F.col("failed")).alias("failed_num")))
    return agg.select(*WINDOW_KEYS, F.col("window.start").alias("from_time"), "total_num", "total_use_time",
                      "failed_num")


def run_windowed(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    return run_to_files(windowed_stream(stream), out, checkpoint, "append", trigger)


def windowed_result(spark: SparkSession, out: str, checkpoint: str, flush: bool = True) -> DataFrame:
    """Emitted windows plus, when ``flush``, the windows still open in the state store.

    The open windows are copied into a table beside the output, so the result
    is a plain scan of two parquet tables.
    """
    emitted = spark.read.parquet(out).select(*WINDOW_KEYS, "from_time", "total_num", "total_use_time", "failed_num")
    if flush:
        st = state_rows(spark, checkpoint)
        if st is not None:
            # State rows hold the grouping key and the aggregation buffer; both are read by position.
            key_t = "struct<window:struct<start:timestamp,end:timestamp>,service:string,caller:string,worker:string>"
            val_t = "struct<total_num:bigint,total_use_time:double,failed_num:bigint>"
            opened = st.select(F.col("key").cast(key_t).alias("k"), F.col("value").cast(val_t).alias("v")).select(
                *[F.col(f"k.{c}").alias(c) for c in WINDOW_KEYS], F.col("k.window.start").alias("from_time"),
                "v.total_num", "v.total_use_time", "v.failed_num")
            flushed = out.rstrip("/") + "_open"
            opened.write.mode("overwrite").parquet(flushed)
            emitted = emitted.unionByName(spark.read.parquet(flushed))
    return metrics.stats_from_sums(emitted, WINDOW_KEYS)


# -- the other always-on jobs -----------------------------------------------------------------------------

def failure_alert_handler(outbox: str, alerts_out: str):
    def handle(batch, batch_id):
        req = rq.requests(batch, dedupe=False)
        plain = alerts.alert_each_failure(req).select(
            "service", "topic", "partition", "offset", "event_ts", "caller", "worker", "controller", "method",
            "log_id", F.lit(None).cast("string").alias("detail"))
        detail = alerts.alert_failure_with_detail(req).withColumn("service", F.lit(alerts.DETAIL_ALERT_SERVICE))
        rows = plain.unionByName(detail).persist()
        sinks.write_batch(rows, alerts_out, batch_id)
        labels = ("service", "worker", "caller", "controller", "method", "log_id", "event_ts", "detail")
        body = alerts.html_table(rows, labels, "Failed request")
        msgs = rows.select(sinks.position_key().alias("_k"), body.alias("html"))
        sinks.write_outbox(msgs.select(*sinks.outbox_rows("failure_alert", F.col("_k"), F.col("html"))),
                           outbox, batch_id)
        rows.unpersist()

    return handle


def bi_handler(deltas: str):
    def handle(batch, batch_id):
        sinks.write_batch(feeds.daily_bi_summary(feeds.parse_bi_log(batch)), deltas, batch_id)

    return handle


def bi_summary(spark, deltas):
    return _merge(spark, deltas, ["level", "service", "day", "controller", "method"],
                  ["requests", "band_fast", "band_mid", "band_slow"])


def exposure_handler(deltas: str):
    def handle(batch, batch_id):
        sinks.write_batch(feeds.pair_exposure_deltas(feeds.parse_exposures(batch)), deltas, batch_id)

    return handle


def exposure_counters(spark, deltas):
    d = sinks.read_batches(spark, deltas)
    return d.groupBy("job_id", "resume_id", "day").agg(F.sum("exposures").alias("exposures"),
                                                       F.min("first_seen").alias("first_seen"))


def export_exposures(counters: DataFrame) -> DataFrame:
    """Live pair counters as ``(key, value, expires_at)`` rows for a key-value store."""
    return counters.select(sinks.counter_key(["job_id", "resume_id", "day"]).alias("key"),
                           F.col("exposures").alias("value"), "expires_at")


def replay_handler(outbox: str, rows_out: str, sender=None, delivered: str | None = None):
    def handle(batch, batch_id):
        sel = feeds.select_replay_requests(batch).withColumn(
            "message_id", sinks.message_id(F.lit("replay"), sinks.position_key()))
        sinks.write_batch(sel, rows_out, batch_id)
        box = sel.select(*sinks.outbox_rows("replay", sinks.position_key(), F.col("payload")))
        sinks.write_outbox(box, outbox, batch_id)
        if sender is not None and delivered is not None:
            spark = batch.sparkSession
            done = sinks.read_batches(spark, delivered) if _exists(spark, delivered) else None
            sinks.write_batch(sinks.deliver(box, sender, done), delivered, batch_id)

    return handle
