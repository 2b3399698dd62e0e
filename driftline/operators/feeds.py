"""BI latency logs, API replay selection, exposure events and position change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.textfn import field, is_blank, kv_map
from driftline.functions.timefn import next_day_at, parse_utc, utc_day
from driftline.operators.daily import band_counts
from driftline.sources.tables import MESSAGE_KEY

BI_SERVICES = ("bi", "bi_v2")
REPLAY_SERVICE = "icdc_api"
EXPOSURE_TOPIC = "jc_exposure"
CHANGE_TOPIC = "position_change"


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def parse_bi_log(messages: DataFrame) -> DataFrame:
    """Both BI formats as requests with controller, method and latency in ms; unreadable rows skipped.

    ``bi``: tab fields; time in field 0, seconds with a one-character unit
    before the first ``|`` of field 2, JSON ``c`` and ``m`` in field 3.
    ``bi_v2``: key-value line with ``t``, ``c``, ``m`` and ``r`` in ms (``ms`` suffix removed).
    """
    svc, val = F.col("service"), F.col("value")
    tabs = F.split(val, "\t")
    secs_text = F.substring_index(F.get(tabs, 2), "|", 1)
    secs = _finite(F.expr("substring(_s, 1, length(_s) - 1)").try_cast("double"))
    fields = kv_map(val)
    v2_ms = _finite(F.regexp_replace(field(F.col("_f"), "r"), "ms$", "").try_cast("double"))
    rows = (messages.where(svc.isin(*BI_SERVICES))
            .select("service", "topic", "partition", "offset", "value", tabs.alias("_tabs"),
                    secs_text.alias("_s"), F.when(svc == F.lit("bi_v2"), fields).alias("_f")))
    is_bi = F.col("service") == F.lit("bi")
    event_ts = F.when(is_bi, parse_utc(F.get(F.col("_tabs"), 0))).otherwise(parse_utc(field(F.col("_f"), "t")))
    latency = F.when(is_bi, F.when(F.size("_tabs") >= 4, secs * 1000.0)).otherwise(v2_ms)
    controller = F.when(is_bi, F.get_json_object(F.get(F.col("_tabs"), 3), "$.c")).otherwise(field(F.col("_f"), "c"))
    method = F.when(is_bi, F.get_json_object(F.get(F.col("_tabs"), 3), "$.m")).otherwise(field(F.col("_f"), "m"))
    typed = rows.select("service", "topic", "partition", "offset", event_ts.alias("event_ts"),
                        controller.alias("controller"), method.alias("method"), latency.alias("latency_ms"))
    return (typed.dropDuplicates(MESSAGE_KEY)
            .where(F.col("event_ts").isNotNull() & F.col("latency_ms").isNotNull())
            .select("service", "topic", "partition", "offset", "event_ts", utc_day(F.col("event_ts")).alias("day"),
                    "controller", "method", "latency_ms"))


def daily_bi_summary(bi: DataFrame) -> DataFrame:
    """Day totals and per-endpoint bands from one grouping-sets aggregate."""
    sets = [[F.col("service"), F.col("day")],
            [F.col("service"), F.col("day"), F.col("controller"), F.col("method")]]
    agg = bi.groupingSets(sets, "service", "day", "controller", "method").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("requests"),
        *band_counts(F.col("latency_ms")))
    level = F.when(F.col("_gid") == 3, F.lit("day")).otherwise(F.lit("endpoint"))
    return agg.select(level.alias("level"), "service", "day", "controller", "method", "requests",
                      "band_fast", "band_mid", "band_slow")


def select_replay_requests(messages: DataFrame, kind: str = "API", needle: str = "resumes",
                           service: str = REPLAY_SERVICE) -> DataFrame:
    """Logged API calls on resumes: exactly 6 tab fields, field 3 ``kind``, JSON ``request.c`` a string
    containing ``needle``; the payload is field 5 byte for byte."""
    tabs = F.split(F.col("value"), "\t", -1)
    body = F.get(tabs, 5)
    c = F.try_variant_get(F.try_parse_json(body), "$.request.c", "variant")
    is_text = F.coalesce(F.schema_of_variant(c) == F.lit("STRING"), F.lit(False))
    c_text = F.try_variant_get(c, "$", "string")
    keep = ((F.col("service") == F.lit(service)) & (F.size(tabs) == 6) & (F.get(tabs, 3) == F.lit(kind))
            & is_text & F.coalesce(c_text.contains(needle), F.lit(False)))
    return (messages.where(keep).select("topic", "partition", "offset", "arrival_ts", body.alias("payload"))
            .dropDuplicates(MESSAGE_KEY))


def parse_exposures(messages: DataFrame, topic: str = EXPOSURE_TOPIC) -> DataFrame:
    """Job-resume exposure events with both ids and a readable time; ids kept as exact text."""
    val = F.col("value")
    ts_text = F.get_json_object(val, "$.ts")
    jid = F.get_json_object(val, "$.data.jid")
    cvid = F.get_json_object(val, "$.data.cvid")
    event_ts = parse_utc(ts_text)
    rows = messages.where(F.col("topic") == F.lit(topic)).select(
        "topic", "partition", "offset", "arrival_ts", event_ts.alias("event_ts"),
        jid.alias("job_id"), cvid.alias("resume_id"))
    keep = F.col("event_ts").isNotNull() & ~is_blank(F.col("job_id")) & ~is_blank(F.col("resume_id"))
    return (rows.where(keep).dropDuplicates(MESSAGE_KEY)
            .select("topic", "partition", "offset", "arrival_ts", "event_ts",
                    utc_day(F.col("event_ts")).alias("day"), "job_id", "resume_id"))


def pair_exposure_deltas(exposures: DataFrame) -> DataFrame:
    """Mergeable counter state per job, resume and day: count and first processing time."""
    return exposures.groupBy("job_id", "resume_id", "day").agg(
        F.count(F.lit(1)).alias("exposures"), F.min("arrival_ts").alias("first_seen"))


def live_pair_counters(state: DataFrame, as_of: Column, expire_hour: int = 2) -> DataFrame:
    """Counters still alive at ``as_of``: each expires at ``expire_hour`` UTC on the day after first_seen."""
    return (state.withColumn("expires_at", next_day_at(F.col("first_seen"), expire_hour))
            .where(F.col("expires_at") > as_of)
            .select("job_id", "resume_id", "day", "exposures", "first_seen", "expires_at"))


def daily_pair_exposures(exposures: DataFrame, as_of: Column, expire_hour: int = 2) -> DataFrame:
    seen = exposures.where(F.col("arrival_ts") <= as_of)
    return live_pair_counters(pair_exposure_deltas(seen), as_of, expire_hour)


def parse_change_events(messages: DataFrame, topic: str = CHANGE_TOPIC) -> DataFrame:
    """Shard number (after the last ``_`` of ``database``) and position id of each change event.

    ``type`` and ``table`` are ignored, so deletes and inserts count too.
    """
    val = F.col("value")
    db = F.get_json_object(val, "$.database")
    shard_text = F.when(F.instr(db, "_") > 0, F.substring_index(db, "_", -1))
    shard = F.when(shard_text.rlike(r"^-?[0-9]+$"), shard_text.try_cast("int"))
    id_text = F.get_json_object(val, "$.data.id")
    pid = F.when(id_text.rlike(r"^-?[0-9]+$"), id_text.try_cast("bigint"))
    rows = messages.where(F.col("topic") == F.lit(topic)).select(
        "topic", "partition", "offset", "arrival_ts", parse_utc(F.get_json_object(val, "$.ts")).alias("event_ts"),
        shard.alias("shard"), pid.alias("position_id"))
    return rows.where(F.col("shard").isNotNull() & F.col("position_id").isNotNull()).dropDuplicates(MESSAGE_KEY)
