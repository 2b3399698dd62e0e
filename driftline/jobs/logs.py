"""Service-log jobs over the ``log_messages`` table."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import alerts, archive, daily, feeds, metrics
from driftline.operators import requests as rq
from driftline.session import new_work_dir
from driftline.sinks import cell_store
from driftline.sinks import tables as sinks
from driftline.sources import offsets
from driftline.sources.tables import MESSAGE_KEY, read_log_topic, read_messages, read_table, table_path


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, table_path(root, "log_messages"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.requests(_messages(spark, root))


def _stored_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests written once, for jobs that read them several times; ``fields`` stands only with possible incidents."""
    lines = rq.sorted_lines(_messages(spark, root)).dropDuplicates([*MESSAGE_KEY, "service"])
    kept = lines.where("reject_reason IS NULL").drop("reject_reason", "value")
    return rq.with_fields(sinks.append_rows(kept, new_work_dir(spark, "requests")))


def source_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ``cv_title_log`` topic from its earliest message, each message once, unparsed."""
    return read_log_topic(spark, table_path(root, "log_messages"), "cv_title_log", "earliest")


def parse_request_fields(spark: SparkSession, root: str) -> DataFrame:
    return rq.parse_request_fields(_messages(spark, root))


def reject_split(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Monitored lines that cannot become requests, appended to a reject table (by default a new one)."""
    rejects = rq.reject_split(_messages(spark, root))
    return sinks.append_rows(rejects, table or new_work_dir(spark, "rejects")).dropDuplicates(MESSAGE_KEY)


def typed_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.typed_requests(_messages(spark, root))


def window_traffic(spark: SparkSession, root: str) -> DataFrame:
    return metrics.window_traffic(_requests(spark, root))


def window_caller_worker_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.window_caller_worker_stats(_requests(spark, root))


def window_worker_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.window_worker_stats(_requests(spark, root))


def window_caller_latency(spark: SparkSession, root: str) -> DataFrame:
    return metrics.window_caller_latency(_requests(spark, root))


def join_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.join_window_metrics(_requests(spark, root))


def stream_arrival_time_windows(spark: SparkSession, root: str) -> DataFrame:
    return metrics.arrival_time_windows(_requests(spark, root))


def daily_service_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_service_outcomes(_requests(spark, root))


def daily_worker_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_worker_outcomes(_requests(spark, root))


def daily_endpoint_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_endpoint_outcomes(_requests(spark, root))


def daily_outcome_rollup(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_outcome_rollup(_requests(spark, root))


def daily_latency_bands(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_latency_bands(_requests(spark, root))


def daily_host_load(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_host_load(_requests(spark, root))


def daily_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail latency per worker and day."""
    return daily.daily_latency_percentiles(_requests(spark, root))


def hourly_worker_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Each worker's hours against its own past week, which shows trouble that fixed alarm limits miss."""
    return daily.hourly_worker_baselines(_requests(spark, root))


def incident_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each worker's trouble began and ended, how many calls it hit, and its commonest error."""
    return alerts.incident_episodes(alerts.incidents(_requests(spark, root)))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer group is behind in every partition of the topics it follows."""
    messages = read_messages(spark, table_path(root, "log_messages")).unionByName(
        read_messages(spark, table_path(root, "feed_messages")))
    return offsets.consumer_lag(messages, read_table(spark, root, "topic_offsets"))


def call_timing_stats(spark: SparkSession, root: str) -> DataFrame:
    return daily.call_timing_stats(_requests(spark, root))


def incident_log(spark: SparkSession, root: str) -> DataFrame:
    return alerts.incidents(_requests(spark, root)).select(*alerts.INCIDENT_COLUMNS)


def incident_log_by_product(spark: SparkSession, root: str) -> DataFrame:
    return alerts.incidents_by_product(_requests(spark, root))


def alarm_slow_requests(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alarm_slow_requests(_requests(spark, root))


def alarm_failed_requests(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alarm_failed_requests(_requests(spark, root))


def alarm_slow_or_failed(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alarm_slow_or_failed(_requests(spark, root))


def alarm_slow_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alarm_slow_per_minute(_requests(spark, root))


def alert_each_failure(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_each_failure(_requests(spark, root))


def alert_failure_with_detail(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_failure_with_detail(_requests(spark, root))


def render_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.render_alerts(alerts.alarm_slow_requests(_requests(spark, root)))


def daily_service_health(spark: SparkSession, root: str) -> DataFrame:
    req = _stored_requests(spark, root)
    alarm_days = (alerts.alarm_slow_requests(req).select("service", "from_time")
                  .unionByName(alerts.alarm_failed_requests(req).select("service", "from_time")))
    return daily.daily_service_health(req, alerts.incidents(req), alarm_days)


def incident_archive_cells(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The current cells of an incident archive, after all cell versions of these messages are appended to it."""
    cells = archive.incident_cells(alerts.incidents(_requests(spark, root)))
    return archive.current_cells(sinks.append_rows(cells, table or new_work_dir(spark, "incident_cells")))


def stored_archive(spark: SparkSession, root: str, incidents: DataFrame | None = None) -> str:
    """A new stored archive of all incidents; returns its folder."""
    store = new_work_dir(spark, "incident_archive")
    incidents = alerts.incidents(_requests(spark, root)) if incidents is None else incidents
    cell_store.add_cells(archive.incident_cells(incidents), store, 0)
    return store


def archive_query(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The first page of rows in a key range of the stored archive ``store``, by default a new one of these messages."""
    cells = cell_store.read_range(spark, store or stored_archive(spark, root), "icdc_0", "icdc_8")
    return archive.archive_query(cells, family="info", qualifiers=["w", "r"], versions=10, page_size=10)


def alarm_evidence(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The calls behind every slow and failed alarm, each with its archived record.

    Records are read by key from the stored archive ``store``, by default a new one of these messages.
    """
    req = _stored_requests(spark, root)
    store = store or stored_archive(spark, root, alerts.incidents(req))
    calls = sinks.append_rows(alerts.alarm_calls(req), new_work_dir(spark, "alarm_calls"))
    cells = archive.current_cells(cell_store.read_keys(spark, store, calls.select(F.col("function_mark").alias("row_key"))))
    records = cells.groupBy(F.col("row_key").alias("function_mark")).agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("record"))
    return calls.join(records, "function_mark", "left").select(
        "service", "alarm_key", "caller", "from_time", *MESSAGE_KEY, "function_mark", "record")


def archive_purge(spark: SparkSession, root: str) -> DataFrame:
    current = archive.current_cells(archive.incident_cells(alerts.incidents(_requests(spark, root))))
    deletions = [archive.Deletion(row_prefix="edps_"), archive.Deletion(family="info", qualifier="err_msg")]
    return archive.purge(current, deletions)


def offset_audit(spark: SparkSession, root: str) -> DataFrame:
    return offsets.offset_ranges(_messages(spark, root))


def replay_from_offsets(spark: SparkSession, root: str, group_id: str = "monitor_replay") -> DataFrame:
    saved = spark.read.parquet(table_path(root, "topic_offsets"))
    return offsets.replay_from_offsets(_messages(spark, root), saved, group_id)


def alert_outbox(spark: SparkSession, root: str, sender=None, work: str | None = None) -> DataFrame:
    """Alarms, per-failure alerts and replay payloads written to an outbox with stable message ids.

    ``sender(batch)`` sends a pandas DataFrame of messages on the executors and returns the ids it sent.  The ids are
    kept in ``work``, so a later run with the same folder sends only what is still open.
    """
    work = work or new_work_dir(spark, "alert_outbox")
    box = sinks.append_rows(_outbox_messages(spark, root), f"{work}/outbox").dropDuplicates(["message_id"])
    if sender is not None:
        sent = f"{work}/delivered"
        done = spark.read.parquet(sent) if sinks.has_batches(spark, sent) else None
        sinks.append_rows(sinks.deliver(box, sender, done), sent)
    return box


def _outbox_messages(spark: SparkSession, root: str) -> DataFrame:
    req = _requests(spark, root)
    slow = F.concat(F.col("slow_count").cast("string"), F.lit(" slow calls: "), sinks.alarm_key())
    alarm = alerts.alarm_slow_requests(req).select(*sinks.outbox_rows("alarm", sinks.alarm_key(), slow))
    fail = alerts.alert_each_failure(req).select("topic", "partition", "offset").unionByName(
        alerts.alert_failure_with_detail(req).select("topic", "partition", "offset"))
    fail = fail.select(*sinks.outbox_rows(
        "failure_alert", sinks.position_key(), F.concat(F.lit("Failed call: "), sinks.position_key())))
    replay = feeds.select_replay_requests(_messages(spark, root)).select(*sinks.outbox_rows(
        "replay", sinks.position_key(), F.col("payload")))
    return alarm.unionByName(fail).unionByName(replay)


# SQL statements (DuckDB dialect) of what some of these jobs return, written apart from the Spark code and
# used to cross-check it.  Those over the typed request table read it as the CTE ``tr``.

def _sql_file(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


REQUEST_PAIRS_SQL = _sql_file("request_pairs.sql")
REQUEST_FIELDS_SQL = f"WITH pairs AS (\n{REQUEST_PAIRS_SQL}\n),\n{_sql_file('request_fields.sql')}"

TYPED_REQUESTS_SQL = f"""
SELECT service, topic, "partition", "offset", arrival_ts, event_ts, day, caller, worker, controller, method, status,
    failed, latency_ms, slow, log_id, host, err_no, err_msg
FROM ({REQUEST_FIELDS_SQL})
"""


def over_requests(select: str) -> str:
    return f"WITH tr AS (\n{REQUEST_FIELDS_SQL}\n)\n{select}"


_WINDOW = "to_timestamp(floor(epoch(coalesce(event_ts, arrival_ts)) / 300) * 300)"
_WINDOW_END = "to_timestamp(floor(epoch(coalesce(event_ts, arrival_ts)) / 300) * 300 + 300)"

WINDOW_CALLER_WORKER_STATS_SQL = over_requests(f"""
SELECT service, caller, worker, {_WINDOW} AS from_time, {_WINDOW_END} AS end_time,
    count(*) AS total_num, sum(latency_ms) / count(*) AS avg_response_time,
    count(*) FILTER (WHERE failed) / count(*) AS fail_rate
FROM tr GROUP BY ALL
""")

WINDOW_WORKER_STATS_SQL = over_requests(f"""
SELECT service, worker, {_WINDOW} AS from_time, {_WINDOW_END} AS end_time,
    count(*) AS total_num, sum(latency_ms) / count(*) AS avg_response_time,
    count(*) FILTER (WHERE failed) / count(*) AS fail_rate
FROM tr GROUP BY ALL
""")

WINDOW_CALLER_LATENCY_SQL = over_requests(f"""
SELECT caller, worker, {_WINDOW} AS from_time, {_WINDOW_END} AS end_time,
    count(*) AS total_num, sum(latency_ms) / count(*) AS avg_response_time
FROM tr WHERE service = 'tob' GROUP BY ALL
""")

WINDOW_TRAFFIC_SQL = over_requests(f"""
SELECT service, {_WINDOW} AS from_time, {_WINDOW_END} AS end_time, count(*) AS total_num,
    sum(latency_ms) AS total_use_time
FROM tr GROUP BY ALL
""")

JOIN_WINDOW_METRICS_SQL = over_requests(f"""
SELECT service, {_WINDOW} AS from_time, {_WINDOW_END} AS end_time, count(*) AS total_num,
    sum(latency_ms) AS total_use_time, count(*) FILTER (WHERE failed) AS failed_num,
    count(*) FILTER (WHERE slow) AS slow_num
FROM tr GROUP BY ALL
""")

STREAM_ARRIVAL_TIME_WINDOWS_SQL = over_requests("""
SELECT service, to_timestamp(floor(epoch(arrival_ts) / 300) * 300) AS from_time,
    to_timestamp(floor(epoch(arrival_ts) / 300) * 300 + 300) AS end_time, count(*) AS total_num,
    sum(latency_ms) AS total_use_time
FROM tr GROUP BY ALL
""")

_FAILED = """CASE WHEN service = 'gsystem' THEN coalesce(status = '0', false)
        WHEN service IN ('icdc', 'relation') THEN status IS NULL OR status = '0'
        ELSE status IS NULL OR status <> '1' END"""

DAILY_SERVICE_OUTCOMES_SQL = over_requests(f"""
SELECT service, day, count(*) FILTER (WHERE status = '1') AS success_num,
    count(*) FILTER (WHERE {_FAILED}) AS fail_num
FROM tr WHERE event_ts IS NOT NULL GROUP BY ALL
""")

_GROUP = "CASE WHEN service IN ('tag_predict', 'tag_predict_for_edps') THEN caller ELSE worker END"

DAILY_WORKER_OUTCOMES_SQL = over_requests(f"""
SELECT service, day, {_GROUP} AS group_name, count(*) FILTER (WHERE status = '1') AS success_num,
    count(*) FILTER (WHERE {_FAILED}) AS fail_num
FROM tr WHERE event_ts IS NOT NULL GROUP BY ALL
""")

DAILY_ENDPOINT_OUTCOMES_SQL = over_requests(f"""
SELECT service, day, worker, controller, method, count(*) FILTER (WHERE status = '1') AS success_num,
    count(*) FILTER (WHERE {_FAILED}) AS fail_num
FROM tr WHERE event_ts IS NOT NULL GROUP BY ALL
""")

DAILY_OUTCOME_ROLLUP_SQL = over_requests(f"""
SELECT 'service' AS level, service, day, NULL AS worker, NULL AS controller, NULL AS method,
    count(*) FILTER (WHERE status = '1') AS success_num, count(*) FILTER (WHERE {_FAILED}) AS fail_num
FROM tr WHERE event_ts IS NOT NULL GROUP BY service, day
UNION ALL
SELECT 'worker', service, day, {_GROUP}, NULL, NULL,
    count(*) FILTER (WHERE status = '1'), count(*) FILTER (WHERE {_FAILED})
FROM tr WHERE event_ts IS NOT NULL GROUP BY service, day, {_GROUP}
UNION ALL
SELECT 'endpoint', service, day, worker, controller, method,
    count(*) FILTER (WHERE status = '1'), count(*) FILTER (WHERE {_FAILED})
FROM tr WHERE event_ts IS NOT NULL GROUP BY service, day, worker, controller, method
""")

DAILY_LATENCY_BANDS_SQL = over_requests("""
SELECT service, day, worker, controller, method,
    count(*) FILTER (WHERE latency_ms >= 0 AND latency_ms < 1000) AS band_fast,
    count(*) FILTER (WHERE latency_ms >= 1000 AND latency_ms < 5000) AS band_mid,
    count(*) FILTER (WHERE NOT (latency_ms >= 0 AND latency_ms < 5000)) AS band_slow
FROM tr WHERE event_ts IS NOT NULL GROUP BY ALL
""")

DAILY_HOST_LOAD_SQL = over_requests("""
SELECT service, day, host, count(*) AS requests
FROM tr
WHERE event_ts IS NOT NULL AND ends_with(host, '.node.example.internal')
  AND service IN ('gsystem', 'icdc', 'position', 'tag_predict', 'tag_predict_for_edps')
GROUP BY ALL
""")

HOURLY_WORKER_BASELINES_SQL = over_requests("""
, h AS (
    SELECT service, worker, CAST(floor(epoch(event_ts) / 3600) AS BIGINT) AS hour, count(*) AS requests,
        avg(latency_ms) AS mean_ms, avg(CASE WHEN failed THEN 1.0 ELSE 0.0 END) AS fail_rate
    FROM tr WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT a.service, a.worker, to_timestamp(a.hour * 3600) AS hour, a.requests, a.mean_ms, a.fail_rate,
    count(b.hour) AS baseline_hours, median(b.mean_ms) AS baseline_ms, median(b.fail_rate) AS baseline_fail_rate
FROM h a LEFT JOIN h b ON b.service = a.service AND b.worker IS NOT DISTINCT FROM a.worker
    AND b.hour BETWEEN a.hour - 168 AND a.hour - 1
GROUP BY ALL
""")

INCIDENT_LOG_SQL = over_requests("""
SELECT service, topic, "partition", "offset", event_ts,
    service || '_' || coalesce(log_id, topic || '-' || "partition" || '-' || "offset") AS function_mark,
    status, latency_ms, worker, CASE WHEN slow THEN 'slow' ELSE 'failed' END AS alarm_reason, caller,
    controller, method
FROM tr
WHERE service NOT IN ('crop_tag', 'tob')
  AND (slow OR CASE WHEN service = 'gsystem' THEN coalesce(status = '0', false) ELSE failed END)
""")

INCIDENT_LOG_BY_PRODUCT_SQL = over_requests("""
SELECT topic, "partition", "offset", event_ts,
    service || '_' || coalesce(log_id, topic || '-' || "partition" || '-' || "offset") AS function_mark,
    product_name, status, latency_ms, worker,
    CASE WHEN latency_ms >= CASE WHEN product_name = 'recommend' THEN 2000 ELSE 500 END THEN 'slow'
         ELSE 'failed' END AS alarm_reason, caller
FROM tr
WHERE service = 'relation'
  AND (failed OR latency_ms >= CASE WHEN product_name = 'recommend' THEN 2000 ELSE 500 END)
""")

ALARM_SLOW_REQUESTS_SQL = over_requests(f"""
SELECT service,
    CASE WHEN service = 'relation'
         THEN CASE WHEN worker_name IS NULL OR worker_name = 'null' THEN 'worker_name' ELSE worker_name END
         ELSE worker END AS alarm_key,
    {_WINDOW} AS from_time, {_WINDOW_END} AS end_time,
    count(*) FILTER (WHERE CASE WHEN service IN ('gsystem', 'icdc') THEN latency_ms > 5000
                                WHEN service = 'relation' THEN latency_ms >= 5000 ELSE slow END) AS slow_count
FROM tr
WHERE service IN ('cv_title', 'cv_education', 'cv_entity', 'cv_workyear', 'edps', 'es_servers', 'uniq_server',
                  'mainpage_recommendation', 'search_digest', 'user_act', 'jd_feature', 'gsystem', 'icdc',
                  'relation')
GROUP BY ALL
HAVING count(*) FILTER (WHERE CASE WHEN service IN ('gsystem', 'icdc') THEN latency_ms > 5000
                                   WHEN service = 'relation' THEN latency_ms >= 5000 ELSE slow END)
       >= CASE WHEN service IN ('cv_entity', 'mainpage_recommendation', 'search_digest', 'user_act')
               THEN 100 ELSE 50 END
""")

ALARM_FAILED_REQUESTS_SQL = over_requests(f"""
SELECT service, CASE WHEN service = 'position' THEN caller END AS caller, worker,
    {_WINDOW} AS from_time, {_WINDOW_END} AS end_time, count(*) FILTER (WHERE failed) AS failed_count
FROM tr WHERE service IN ('jd_bi', 'position', 'tag_predict', 'tag_predict_for_edps')
GROUP BY ALL
HAVING count(*) FILTER (WHERE failed) >= CASE WHEN service = 'jd_bi' THEN 100 ELSE 50 END
""")

ALARM_SLOW_OR_FAILED_SQL = over_requests(f"""
SELECT caller, worker, {_WINDOW} AS from_time, {_WINDOW_END} AS end_time,
    count(*) FILTER (WHERE latency_ms >= 1000 OR coalesce(status = '1', false)) AS bad_count
FROM tr WHERE service = 'crop_tag'
GROUP BY ALL
HAVING count(*) FILTER (WHERE latency_ms >= 1000 OR coalesce(status = '1', false)) >= 500
""")

ALARM_SLOW_PER_MINUTE_SQL = over_requests("""
SELECT service, worker, to_timestamp(floor(epoch(coalesce(event_ts, arrival_ts)) / 60) * 60) AS from_time,
    to_timestamp(floor(epoch(coalesce(event_ts, arrival_ts)) / 60) * 60 + 60) AS end_time,
    count(*) FILTER (WHERE latency_ms >= 5000) AS slow_count
FROM tr WHERE service IN ('gsystem', 'icdc')
GROUP BY ALL HAVING count(*) FILTER (WHERE latency_ms >= 5000) >= 3
""")

ALERT_EACH_FAILURE_SQL = over_requests("""
SELECT service, topic, "partition", "offset", event_ts, caller, worker, controller, method, log_id, err_no, err_msg
FROM tr WHERE service IN ('tob', 'gsystem') AND status = '0'
""")

ALERT_FAILURE_WITH_DETAIL_SQL = over_requests("""
SELECT topic, "partition", "offset", event_ts, caller, worker, controller, method, log_id,
    CASE WHEN regexp_matches(value, '(?s)\\{.*\\}') THEN regexp_extract(value, '(?s)\\{.*\\}') END AS detail
FROM tr WHERE service = 'resume_parse' AND status = '0' AND raw_caller IS DISTINCT FROM 'spider'
""")

OFFSET_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
    count(DISTINCT "offset") AS messages
FROM log_messages GROUP BY ALL
"""

REPLAY_FROM_OFFSETS_SQL = """
WITH e AS (SELECT topic, "partition", min("offset") AS earliest FROM log_messages GROUP BY ALL),
s AS (SELECT topic, "partition", max("offset") AS saved FROM topic_offsets WHERE group_id = 'monitor_replay' GROUP BY ALL),
st AS (
    SELECT e.topic, e."partition", CASE WHEN s.saved IS NOT NULL AND s.saved >= e.earliest THEN s.saved
                                        ELSE e.earliest END AS start
    FROM e LEFT JOIN s ON s.topic = e.topic AND s."partition" = e."partition"
)
SELECT DISTINCT m.topic, m."partition", m."offset", m.service, m.value, m.arrival_ts
FROM log_messages m JOIN st ON st.topic = m.topic AND st."partition" = m."partition"
WHERE m."offset" >= st.start
"""

SOURCE_LOG_STREAM_SQL = """
SELECT DISTINCT service, key, value, topic, "partition", "offset", arrival_ts FROM log_messages
WHERE topic = 'cv_title_log'
"""

REJECT_SPLIT_SQL = over_requests("""
SELECT m.service, m.topic, m."partition", m."offset", m.value,
    CASE WHEN CASE
            WHEN m.service IN ('cv_title', 'cv_education', 'cv_entity', 'cv_workyear', 'edps', 'es_servers',
                               'uniq_server', 'mainpage_recommendation', 'search_digest', 'user_act', 'jd_feature',
                               'crop_tag', 'resume_parse')
                THEN coalesce(contains(m.value, 't=') AND contains(m.value, '&f='), false)
            WHEN m.service = 'icdc' THEN coalesce(regexp_matches(m.value, '\\S'), false)
            ELSE true END
         THEN 'no_fields' ELSE 'guard' END AS reject_reason
FROM (SELECT DISTINCT service, value, topic, "partition", "offset" FROM log_messages) m
WHERE m.service IN ('cv_title', 'cv_education', 'cv_entity', 'cv_workyear', 'edps', 'es_servers', 'uniq_server',
                    'mainpage_recommendation', 'search_digest', 'user_act', 'jd_feature', 'crop_tag', 'jd_bi',
                    'position', 'gsystem', 'icdc', 'relation', 'tag_predict', 'tag_predict_for_edps',
                    'resume_parse', 'tob')
  AND NOT EXISTS (SELECT 1 FROM tr WHERE tr.topic = m.topic AND tr."partition" = m."partition"
                                       AND tr."offset" = m."offset")
""")

CALL_TIMING_STATS_SQL = over_requests("""
, n AS (
    SELECT service, worker, latency_ms, coalesce(event_ts, arrival_ts) AS t,
        (row_number() OVER (PARTITION BY service, worker
                            ORDER BY coalesce(event_ts, arrival_ts), topic, "partition", "offset") - 1) // 10000
            AS block_no
    FROM tr
)
SELECT service, worker, CAST(block_no AS BIGINT) AS block_no, count(*) AS calls, min(latency_ms) AS min_ms,
    max(latency_ms) AS max_ms, avg(latency_ms) AS mean_ms, min(t) AS first_ts, max(t) AS last_ts,
    CASE WHEN epoch(max(t)) > epoch(min(t)) THEN count(*) / (epoch(max(t)) - epoch(min(t))) END AS calls_per_second
FROM n GROUP BY ALL
""")

DAILY_SERVICE_HEALTH_SQL = over_requests(f"""
, base AS (
    SELECT service, day, count(*) AS requests, count(*) FILTER (WHERE {_FAILED}) AS fail_num,
        count(*) FILTER (WHERE slow) AS slow_num
    FROM tr WHERE event_ts IS NOT NULL GROUP BY ALL
), inc AS (
    SELECT service, CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS incidents
    FROM ({INCIDENT_LOG_SQL}) WHERE event_ts IS NOT NULL GROUP BY ALL
), alm AS (
    SELECT service, CAST(timezone('UTC', from_time) AS DATE) AS day, count(*) AS alarm_windows
    FROM (SELECT service, from_time FROM ({ALARM_SLOW_REQUESTS_SQL})
          UNION ALL SELECT service, from_time FROM ({ALARM_FAILED_REQUESTS_SQL})) GROUP BY ALL
)
SELECT b.service, b.day, b.requests, b.fail_num, b.fail_num / b.requests AS fail_rate, b.slow_num,
    coalesce(i.incidents, 0) AS incidents, coalesce(a.alarm_windows, 0) AS alarm_windows
FROM base b LEFT JOIN inc i USING (service, day) LEFT JOIN alm a USING (service, day)
""").replace("\\n)\\n,", "\\n),", 1)


def _replay_sql() -> str:
    from driftline.jobs.feeds import SELECT_REPLAY_REQUESTS_SQL
    return SELECT_REPLAY_REQUESTS_SQL


ALERT_OUTBOX_SQL = f"""
SELECT 'alarm' AS kind, k AS source_key, sha256('alarm' || chr(1) || k) AS message_id,
    slow_count || ' slow calls: ' || k AS body
FROM (SELECT slow_count, service || '|' || alarm_key || '|' || strftime(timezone('UTC', from_time), '%Y-%m-%d %H:%M:%S') AS k
      FROM ({ALARM_SLOW_REQUESTS_SQL}))
UNION ALL
SELECT 'failure_alert', k, sha256('failure_alert' || chr(1) || k), 'Failed call: ' || k
FROM (SELECT topic || ':' || "partition" || ':' || "offset" AS k FROM ({ALERT_EACH_FAILURE_SQL})
      UNION ALL SELECT topic || ':' || "partition" || ':' || "offset" FROM ({ALERT_FAILURE_WITH_DETAIL_SQL}))
UNION ALL
SELECT 'replay', topic || ':' || "partition" || ':' || "offset",
    sha256('replay' || chr(1) || topic || ':' || "partition" || ':' || "offset"), payload
FROM ({_replay_sql()})
"""

PARSE_REQUEST_FIELDS_SQL = f"""
SELECT service, topic, "partition", "offset", map_from_entries(list({{'key': k, 'value': v}})) AS fields
FROM ({REQUEST_PAIRS_SQL}) GROUP BY ALL
"""

_CELL_VERSIONS = f"""
    SELECT i.function_mark AS row_key, 'info' AS family, p.k AS qualifier, p.v AS value, p.arrival_ts AS version,
        p."partition", p."offset"
    FROM ({INCIDENT_LOG_SQL}) i
    JOIN ({REQUEST_PAIRS_SQL}) p ON p.topic = i.topic AND p."partition" = i."partition" AND p."offset" = i."offset"
"""

INCIDENT_ARCHIVE_CELLS_SQL = f"""
SELECT row_key, family, qualifier, arg_max(value, (version, "partition", "offset")) AS value, max(version) AS version
FROM ({_CELL_VERSIONS}) GROUP BY ALL
"""

ARCHIVE_PURGE_SQL = f"""
SELECT * FROM ({INCIDENT_ARCHIVE_CELLS_SQL})
WHERE NOT starts_with(row_key, 'edps_') AND NOT (family = 'info' AND qualifier = 'err_msg')
"""

ARCHIVE_QUERY_SQL = f"""
WITH c AS (
    SELECT * FROM ({_CELL_VERSIONS})
    WHERE row_key >= 'icdc_0' AND row_key < 'icdc_8' AND family = 'info' AND qualifier IN ('w', 'r')
), page AS (SELECT DISTINCT row_key FROM c ORDER BY row_key LIMIT 10), ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.row_key, c.qualifier
                                   ORDER BY version DESC, "partition" DESC, "offset" DESC) AS n
    FROM c JOIN page USING (row_key)
)
SELECT row_key, qualifier, version, value FROM ranked WHERE n <= 10
"""
