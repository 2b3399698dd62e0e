"""Incidents, window alarms, per-event alerts and their rendering.

An alarm fires in every window that reaches its threshold; there is no
suppression or recovery state.  Alarm counts are partial aggregates keyed by
service, key and window, so hot workers are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small, join_null_safe
from driftline.functions.textfn import braced_detail, html_escape
from driftline.functions.timefn import plus_seconds, utc_text, window_start
from driftline.operators.requests import event_time, field
from driftline.plans.profiles import (DETAIL_ALERT_EXCLUDED_CALLER, DETAIL_ALERT_SERVICE, FAILURE_ALERT_SERVICES,
                                      MINUTE_ALARM_COUNT, MINUTE_ALARM_LIMIT_MS, MINUTE_ALARM_SERVICES, PROFILES)
from driftline.sources.tables import MESSAGE_KEY

INCIDENT_COLUMNS = ["service", "topic", "partition", "offset", "event_ts", "function_mark", "status", "latency_ms",
                    "worker", "alarm_reason", "caller", "controller", "method"]


def function_mark(service: Column, log_id: Column) -> Column:
    """Archive key of an incident: service and log id, else service and message position."""
    pos = F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return F.concat(service, F.lit("_"), F.coalesce(log_id, pos))


def incidents(requests: DataFrame) -> DataFrame:
    """One row per slow or failed request, with a reason; slow wins when both hold."""
    svc = F.col("service")
    never = [p.name for p in PROFILES.values() if p.incidents != "slow_or_failed"]
    need_zero = [p.name for p in PROFILES.values() if p.incident_failure_needs_zero]
    failed = F.when(svc.isin(*need_zero), F.coalesce(F.col("status") == F.lit("0"), F.lit(False))) \
        .otherwise(F.col("failed")) if need_zero else F.col("failed")
    hit = requests.where(~svc.isin(*never) & (F.col("slow") | failed))
    reason = F.when(F.col("slow"), F.lit("slow")).otherwise(F.lit("failed"))
    return hit.select(*[c for c in INCIDENT_COLUMNS if c not in ("function_mark", "alarm_reason")],
                      function_mark(svc, F.col("log_id")).alias("function_mark"), reason.alias("alarm_reason"),
                      "fields", "arrival_ts").select(*INCIDENT_COLUMNS, "fields", "arrival_ts")


def incidents_by_product(requests: DataFrame, service: str = "relation") -> DataFrame:
    """Incidents of a service whose slow limit depends on the product named in the line."""
    p = PROFILES[service]
    product = F.col("product_name")
    limit = F.lit(float(p.product_default_ms))
    for name, ms in p.product_limits.items():
        limit = F.when(product == F.lit(name), F.lit(float(ms))).otherwise(limit)
    over = F.col("latency_ms") >= limit
    hit = requests.where((F.col("service") == F.lit(service)) & (F.col("failed") | over))
    return hit.select("topic", "partition", "offset", "event_ts",
                      function_mark(F.col("service"), F.col("log_id")).alias("function_mark"), "product_name",
                      "status", "latency_ms", "worker",
                      F.when(over, F.lit("slow")).otherwise(F.lit("failed")).alias("alarm_reason"), "caller")


def _windowed_counts(df: DataFrame, keys: list[str], hit: Column, seconds: int, count_name: str) -> DataFrame:
    agg = (df.withColumn("from_time", window_start(event_time(), seconds))
           .groupBy(*keys, "from_time").agg(F.count_if(hit).alias(count_name)))
    return agg.withColumn("end_time", plus_seconds(F.col("from_time"), seconds))


def slow_alarm_calls(requests: DataFrame) -> DataFrame:
    """Requests of the services with a slow alarm, with ``alarm_key``, ``threshold`` and whether they count (``_hit``)."""
    profiles = [p for p in PROFILES.values() if p.alarm and p.alarm.rule in ("slow", "slow_strict")]
    svc, lat = F.col("service"), F.col("latency_ms")
    hit, key, threshold = None, None, None
    for p in profiles:
        a = p.alarm
        if a.rule == "slow_strict":
            h = lat > F.lit(float(a.limit_ms))
        elif a.limit_ms is not None:
            h = lat >= F.lit(float(a.limit_ms))
        else:
            h = F.col("slow")
        if a.key == ("worker_name",):
            wn = F.col("worker_name")
            k = F.when(wn.isNull() | (wn == F.lit("null")), F.lit("worker_name")).otherwise(wn)
        else:
            k = F.col(a.key[0])
        cond = svc == F.lit(p.name)
        hit = F.when(cond, h) if hit is None else hit.when(cond, h)
        key = F.when(cond, k) if key is None else key.when(cond, k)
        threshold = F.when(cond, F.lit(a.threshold)) if threshold is None else threshold.when(cond, F.lit(a.threshold))
    return requests.where(svc.isin(*[p.name for p in profiles])).withColumns(
        {"alarm_key": key, "_hit": hit, "threshold": threshold})


def slow_alarm_counts(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Slow-call counts per service, alarm key and window, with each service's threshold (mergeable)."""
    counts = _windowed_counts(slow_alarm_calls(requests), ["service", "alarm_key", "threshold"], F.col("_hit"), seconds,
                              "slow_count")
    return counts.select("service", "alarm_key", "from_time", "slow_count", "end_time", "threshold")


def alarm_slow_requests(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Windows in which a service's alarm key made at least its threshold of slow calls."""
    return fire(slow_alarm_counts(requests, seconds), "slow_count").select(
        "service", "alarm_key", "from_time", "end_time", "slow_count")


def fire(counts: DataFrame, count_col: str) -> DataFrame:
    """Alarm rows: every window whose count reaches its threshold (no suppression)."""
    return counts.where(F.col(count_col) >= F.col("threshold"))


def failed_alarm_calls(requests: DataFrame) -> DataFrame:
    """Requests of the services with a failure alarm, with its ``threshold``; ``caller`` is null where the alarm has none."""
    profiles = [p for p in PROFILES.values() if p.alarm and p.alarm.rule == "failed"]
    svc = F.col("service")
    caller, threshold = None, None
    for p in profiles:
        cond = svc == F.lit(p.name)
        c = F.col("caller") if "caller" in p.alarm.key else F.lit(None).cast("string")
        caller = F.when(cond, c) if caller is None else caller.when(cond, c)
        t = F.lit(p.alarm.threshold)
        threshold = F.when(cond, t) if threshold is None else threshold.when(cond, t)
    return requests.where(svc.isin(*[p.name for p in profiles])).withColumns({"caller": caller, "threshold": threshold})


def failed_alarm_counts(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Failure counts per service, key and window, with each service's threshold (mergeable)."""
    counts = _windowed_counts(failed_alarm_calls(requests), ["service", "caller", "worker", "threshold"], F.col("failed"),
                              seconds, "failed_count")
    return counts.select("service", "caller", "worker", "from_time", "failed_count", "end_time", "threshold")


def alarm_calls(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """The calls behind every slow and failed alarm: the alarm's service, key, caller and window with the call's position."""
    window = window_start(event_time(), seconds)
    call = [*MESSAGE_KEY, function_mark(F.col("service"), F.col("log_id")).alias("function_mark")]
    slow = slow_alarm_calls(requests).where("_hit").select(
        "service", "alarm_key", F.lit(None).cast("string").alias("caller"), window.alias("from_time"), *call)
    failed = failed_alarm_calls(requests).where("failed").select(
        "service", F.col("worker").alias("alarm_key"), "caller", window.alias("from_time"), *call)
    fired = (alarm_slow_requests(requests, seconds).select("service", "alarm_key", F.lit(None).cast("string").alias("caller"), "from_time")
             .unionByName(alarm_failed_requests(requests, seconds).select("service", F.col("worker").alias("alarm_key"), "caller", "from_time")))
    return join_null_safe(slow.unionByName(failed), broadcast_if_small(fired), ["service", "alarm_key", "caller", "from_time"], "left_semi")


def alarm_failed_requests(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Windows in which failures per worker, or per caller and worker, reach the service threshold."""
    return fire(failed_alarm_counts(requests, seconds), "failed_count").select(
        "service", "caller", "worker", "from_time", "end_time", "failed_count")


def bad_alarm_counts(requests: DataFrame, service: str = "crop_tag", seconds: int = 300) -> DataFrame:
    """Counts of calls that are slow or failed (each once) per caller, worker and window (mergeable)."""
    p = PROFILES[service]
    scoped = requests.where(F.col("service") == F.lit(service))
    hit = (F.col("latency_ms") >= F.lit(float(p.slow_limit_ms))) | F.coalesce(
        F.col("status") == F.lit(p.failure_status), F.lit(False))
    counts = _windowed_counts(scoped, list(p.alarm.key), hit, seconds, "bad_count")
    return counts.withColumn("threshold", F.lit(p.alarm.threshold))


def alarm_slow_or_failed(requests: DataFrame, service: str = "crop_tag", seconds: int = 300) -> DataFrame:
    """Windows where calls that are slow or failed, each counted once, reach the threshold."""
    return fire(bad_alarm_counts(requests, service, seconds), "bad_count").select(
        "caller", "worker", "from_time", "end_time", "bad_count")


def alarm_slow_per_minute(requests: DataFrame) -> DataFrame:
    """The one-minute alarm: a worker with at least 3 calls of 5,000 ms or more in a minute."""
    scoped = requests.where(F.col("service").isin(*MINUTE_ALARM_SERVICES))
    counts = _windowed_counts(scoped, ["service", "worker"], F.col("latency_ms") >= F.lit(MINUTE_ALARM_LIMIT_MS),
                              60, "slow_count")
    return (counts.where(F.col("slow_count") >= MINUTE_ALARM_COUNT)
            .select("service", "worker", "from_time", "end_time", "slow_count"))


ALERT_COLUMNS = ["service", "topic", "partition", "offset", "event_ts", "caller", "worker", "controller", "method",
                 "log_id", "err_no", "err_msg"]


def alert_each_failure(requests: DataFrame, services=FAILURE_ALERT_SERVICES) -> DataFrame:
    """One alert per request whose status is exactly '0'; an absent status never alerts."""
    hit = requests.where(F.col("service").isin(*services) & (F.col("status") == F.lit("0")))
    return hit.select(*ALERT_COLUMNS)


def alert_failure_with_detail(requests: DataFrame, service: str = DETAIL_ALERT_SERVICE,
                              excluded_caller: str = DETAIL_ALERT_EXCLUDED_CALLER) -> DataFrame:
    """Per-failure alerts that skip one caller (exact match) and attach the braced detail of the line."""
    keep = ((F.col("service") == F.lit(service)) & (F.col("status") == F.lit("0"))
            & ~F.coalesce(F.col("raw_caller") == F.lit(excluded_caller), F.lit(False)))
    return requests.where(keep).select(
        "topic", "partition", "offset", "event_ts", "caller", "worker", "controller", "method", "log_id",
        braced_detail(F.col("value")).alias("detail"))



def html_table(rows: DataFrame, label_columns, title: str) -> Column:
    """An HTML label/value table over ``label_columns``; every value is HTML-escaped."""
    types = dict(rows.dtypes)

    def text(c):
        col = F.col(c)
        return utc_text(col) if types[c] == "timestamp" else col.cast("string")

    cells = [F.concat(F.lit(f"<tr><th>{c}</th><td>"), html_escape(F.coalesce(text(c), F.lit(""))),
                      F.lit("</td></tr>")) for c in label_columns]
    return F.concat(F.lit(f"<html><body><h3>{title}</h3><table>"), *cells, F.lit("</table></body></html>"))


def render_alerts(alarms: DataFrame, label_columns=("service", "alarm_key", "from_time", "end_time", "slow_count"),
                  title: str = "Alarm") -> DataFrame:
    """Mail-ready messages: a subject naming service and alarm key, and an escaped HTML table."""
    subject = F.concat(F.lit("["), html_escape(F.col("service")), F.lit("] alarm for "),
                       html_escape(F.coalesce(F.col("alarm_key"), F.lit(""))))
    return alarms.select("service", "alarm_key", "from_time", subject.alias("subject"),
                         html_table(alarms, label_columns, title).alias("html"))


def incident_episodes(incidents: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Incidents of each worker joined into episodes while each comes at most ``gap_seconds`` after the one before.

    Incidents in one time slot of that length always belong together, so gaps are looked for between slots: a busy
    worker brings one row per slot to the ordering, however many incidents it has.
    """
    keys = ["service", "worker"]
    rows = incidents.withColumn("_t", event_time()).withColumn("_slot", window_start(F.col("_t"), gap_seconds)) \
        .withColumn("_err", field(F.col("fields"), "err_no"))
    slots = rows.groupBy(*keys, "_slot").agg(F.min("_t").alias("_from"), F.max("_t").alias("_to"))
    order = Window.partitionBy(*keys).orderBy("_slot")
    before = F.lag("_to").over(order)
    opens = before.isNull() | (F.unix_micros("_from") - F.unix_micros(before) > gap_seconds * 1_000_000)
    slots = slots.withColumn("_new", F.when(opens, F.col("_from"))).select(
        *keys, "_slot", F.last("_new", ignorenulls=True).over(order).alias("start_time"))
    rows = join_null_safe(rows, slots, [*keys, "_slot"], "inner")
    errors = (rows.where(F.col("_err").isNotNull()).groupBy(*keys, "start_time", "_err")
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy(*keys, "start_time").agg(F.min(F.struct(-F.col("_n"), "_err"))["_err"].alias("top_err_no")))
    out = rows.groupBy(*keys, "start_time").agg(
        F.max("_t").alias("end_time"), F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("alarm_reason") == "slow").alias("slow_num"),
        F.count_if(F.col("alarm_reason") == "failed").alias("failed_num"),
        F.count_distinct("caller").alias("callers"), F.max("latency_ms").alias("max_latency_ms"))
    return join_null_safe(out, errors, [*keys, "start_time"]).select(
        *keys, "start_time", "end_time", "incidents", "slow_num", "failed_num", "callers", "max_latency_ms", "top_err_no")
