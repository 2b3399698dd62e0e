"""Raw log messages -> parsed fields -> typed request table.

The stages (guard, envelope, key-value parsing, typing, normalisation and
classification) are narrow column expressions compiled from the service
profiles, so a line is parsed once and the whole chain runs inside one
whole-stage-codegen span ahead of the only shuffle, the redelivery dedup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.textfn import field, is_plain_kv, kv_map, plain_field
from driftline.functions.timefn import parse_utc, utc_day
from driftline.plans.profiles import MONITORED, by_service
from driftline.sources.tables import MESSAGE_KEY

TYPED_COLUMNS = ["service", "topic", "partition", "offset", "arrival_ts", "event_ts", "day", "caller", "worker",
                 "controller", "method", "status", "failed", "latency_ms", "slow", "log_id", "host", "err_no",
                 "err_msg"]

TYPED_FIELDS = ("t", "f", "w", "c", "m", "s", "r", "logid", "hostname", "err_no", "err_msg", "product_name", "worker_name")


def guard(service: Column, value: Column) -> Column:
    """Whether a line passes its service's guard (null lines never pass a test)."""
    markers = value.contains("t=") & value.contains("&f=")
    non_blank = value.rlike(r"\S")

    def rule(p):
        return {"markers": markers, "non_blank": non_blank}.get(p.guard, True)

    return F.coalesce(by_service(service, rule, True), F.lit(False))


def payload(service: Column, value: Column) -> Column:
    """Strip the envelope: a tab field, the suffix from a marker, or the whole line."""

    def rule(p):
        kind = p.envelope[0]
        if kind == "tab":
            return F.get(F.split(value, "\t"), p.envelope[1])
        if kind == "from":
            pos = F.instr(value, p.envelope[1])
            return F.when(pos > 0, F.substring(value, pos, 1 << 30))
        return value

    return by_service(service, rule, value)


def parsed_lines(messages: DataFrame) -> DataFrame:
    """Every monitored line with its guard result and its ``payload`` and ``fields`` map (null when guarded out).

    Typing needs no map for plain lines, which nearly all are: their fields are cut from ``plain``, the payload after a
    ``&``.  The others have their map as ``odd_fields``.  What a job does not read is not computed.
    """
    svc, body = F.col("service"), F.col("payload")
    ok = guard(svc, F.col("value"))
    lines = (messages.where(svc.isin(*MONITORED))
             .select("service", "topic", "partition", "offset", "arrival_ts", "value",
                     ok.alias("guard_ok"), F.when(ok, payload(svc, F.col("value"))).alias("payload"))
             .withColumn("plain", F.when(is_plain_kv(body), F.concat(F.lit("&"), body))))
    return lines.withColumns({"odd_fields": F.when(F.col("plain").isNull(), kv_map(body)), "fields": kv_map(body)})


def line_field(key: str) -> Column:
    """A field of a parsed line, null when absent."""
    return F.coalesce(plain_field(F.col("plain"), key), field(F.col("odd_fields"), key))


def line_has_fields() -> Column:
    return F.col("plain").isNotNull() | has_fields(F.col("odd_fields"))


def has_fields(fields: Column) -> Column:
    return F.coalesce(F.size(fields), F.lit(0)) > 0


def reject_reason() -> Column:
    """Why a parsed line is no request; null for requests."""
    return F.when(~line_has_fields(), F.when(F.col("guard_ok"), F.lit("no_fields")).otherwise(F.lit("guard")))


def parse_request_fields(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per monitored message whose guard and parse yield a non-empty field map."""
    lines = parsed_lines(messages).select("service", "topic", "partition", "offset", "fields")
    if dedupe:
        lines = lines.dropDuplicates(MESSAGE_KEY)
    return lines.where(has_fields(F.col("fields")))


def reject_split(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Monitored messages that cannot become requests, with ``guard`` or ``no_fields`` as reason.

    Together with :func:`parse_request_fields` it partitions the distinct
    monitored messages: every message is in exactly one of the two.
    """
    rejected = parsed_lines(messages).select("service", "topic", "partition", "offset", "value",
                                             reject_reason().alias("reject_reason"))
    if dedupe:
        rejected = rejected.dropDuplicates(MESSAGE_KEY)
    return rejected.where(F.col("reject_reason").isNotNull())


def type_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Apply defaults, aliases and the per-service failure and slow rules; the columns ``keep`` stay as they are."""
    svc = F.col("service")
    lines = lines.withColumns({f"_{key}": line_field(key) for key in TYPED_FIELDS})  # each cut out once, however often it is read
    f_raw = F.col("_f")
    w_raw = F.col("_w")
    status = F.col("_s")
    r = F.col("_r").try_cast("double")
    latency = F.when(r.isNull() | F.isnan(r), F.lit(0.0)).otherwise(r)
    latency = latency * by_service(svc, lambda p: p.latency_scale, 1.0)
    caller = by_service(svc, lambda p: F.substring_index(f_raw, "_", 1) if p.cut_caller else f_raw, f_raw)
    worker = F.when(w_raw.isNull() | (w_raw == F.lit("null")), F.lit("w")).otherwise(w_raw)
    failed_code = by_service(svc, lambda p: p.failure_status, "0")
    failed_absent = by_service(svc, lambda p: p.failure_when_absent, True)
    failed = F.when(status.isNull(), failed_absent).otherwise(status == failed_code)
    product = F.col("_product_name")

    def limit(p):
        if p.product_limits:
            expr = None
            for name, ms in p.product_limits.items():
                cond = product == F.lit(name)
                expr = F.when(cond, F.lit(float(ms))) if expr is None else expr.when(cond, F.lit(float(ms)))
            return expr.otherwise(F.lit(float(p.product_default_ms)))
        return None if p.slow_limit_ms is None else float(p.slow_limit_ms)

    lim = by_service(svc, limit, None)
    slow = F.coalesce(latency >= lim, F.lit(False))
    logid = F.col("_logid")
    log_id = by_service(svc, lambda p: F.coalesce(logid, F.get(F.split(f_raw, "_"), 1))
                        if p.log_id_from_caller else logid, logid)
    event_ts = parse_utc(F.col("_t"))
    return lines.select(
        "service", "topic", "partition", "offset", "arrival_ts",
        event_ts.alias("event_ts"), utc_day(event_ts).alias("day"),
        F.coalesce(caller, F.lit("f")).alias("caller"), worker.alias("worker"),
        F.col("_c").alias("controller"), F.col("_m").alias("method"),
        status.alias("status"), failed.alias("failed"), latency.alias("latency_ms"), slow.alias("slow"),
        log_id.alias("log_id"), F.col("_hostname").alias("host"),
        F.col("_err_no").alias("err_no"), F.col("_err_msg").alias("err_msg"),
        f_raw.alias("raw_caller"), product.alias("product_name"), F.col("_worker_name").alias("worker_name"),
        "value", *keep)


def requests(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed requests plus the parsed map, raw line and per-service extras.

    The map is computed once per line; typing happens before the redelivery
    dedup so the shuffle carries only the typed columns the consuming query
    reads (the optimizer prunes the rest).  The non-empty-map test runs after
    the dedup, where it cannot be pushed down and re-evaluate the parse.
    """
    typed = type_fields(parsed_lines(messages).withColumn("parsed", line_has_fields()), "fields", "parsed")
    if dedupe:
        # Copies share their service; naming it lets a filter on services pass the dedup and reach the scan.
        typed = typed.dropDuplicates([*MESSAGE_KEY, "service"])
    return typed.where("parsed").drop("parsed")


def sorted_lines(messages: DataFrame) -> DataFrame:
    """Requests and rejects of distinct messages in one narrow table, for jobs that keep it and read it several times.

    Rejects have a ``reject_reason`` and their line as ``value``.  ``payload``, for :func:`with_fields`, stands only with
    requests that may be incidents.  Filters belong after the table is kept: one that reaches the parser parses every line again.
    """
    typed = type_fields(parsed_lines(messages).withColumn("reject_reason", reject_reason()), "reject_reason", "payload")
    trouble = F.col("slow") | F.col("failed") | F.coalesce(F.col("status") == F.lit("0"), F.lit(False))
    return typed.select(
        *[c for c in TYPED_COLUMNS if c not in ("err_no", "err_msg")], "worker_name", "reject_reason",
        F.when(trouble, F.col("payload")).alias("payload"),
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Kept lines with the ``fields`` map of their ``payload``, parsed only where a job reads it."""
    return lines.withColumn("fields", kv_map(F.col("payload"))).drop("payload")


def typed_requests(messages: DataFrame) -> DataFrame:
    """The typed request table: one row per parsed monitored message."""
    return requests(messages).select(*TYPED_COLUMNS)


def event_time() -> Column:
    """Event time of a request: its logged time, else its arrival time."""
    return F.coalesce(F.col("event_ts"), F.col("arrival_ts"))
