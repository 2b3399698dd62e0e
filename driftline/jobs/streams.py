"""Always-on jobs run as Structured Streaming queries over an archived topic.

Each function starts the job on the archive (``availableNow``: drain what is
there, then stop) in a fresh folder under the shared work root, and returns
its final table.  The same handlers run unchanged on a Kafka stream with a
processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.timefn import utc_literal
from driftline.jobs import feeds as feed_jobs
from driftline.jobs import logs as logs_jobs
from driftline.operators import feeds, geo
from driftline.operators.resumes import RESUME_TOPIC, tagger_results
from driftline.session import new_work_dir
from driftline.sinks import tables as sinks
from driftline.sources import offsets
from driftline.sources.tables import MESSAGE_KEY, read_table, stream_messages, table_path
from driftline.streaming import alarm_mail, expiring, tagging
from driftline.streaming import monitor as mon
from driftline.streaming.progress import consumed_ranges
from driftline.streaming.runner import read_progress, run_batches, sub
from driftline.streaming.station_store import stored_nearby

FAILURE_ALERTS = ("tob", "gsystem", "resume_parse")
EXPOSURE_AS_OF = "2025-03-10 12:00:00"
BATCH_BYTES = 512 << 20  # of message files that the monitor takes into one batch, the most that a restart repeats


def _log_stream(spark, root, source=None, max_files=None, services=None):
    stream = stream_messages(spark, source or table_path(root, "log_messages"), max_files)
    return stream if services is None else stream.where(F.col("service").isin(*services))


def _feed_stream(spark, root, source=None, max_files=None):
    return stream_messages(spark, source or table_path(root, "feed_messages"), max_files)


def run_service_monitor(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                        fail_at_batch: int | None = None, compact_every: int = 100,
                        max_bytes: int = BATCH_BYTES) -> mon.MonitorTables:
    """Start (or resume) the stateless monitor query on ``source`` with its state in ``work``."""
    tables = mon.MonitorTables(sub(work, "tables"))
    stream = stream_messages(spark, source, max_files, max_bytes)
    mon.start_monitor(stream, tables, sub(work, "checkpoint"), fail_at_batch=fail_at_batch,
                      compact_every=compact_every)
    return tables


def service_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Interval statistics of the whole monitor job; every side table is written alongside."""
    work = new_work_dir(spark, "service_monitor")
    tables = run_service_monitor(spark, table_path(root, "log_messages"), work)
    return mon.interval_stats(spark, tables)


def sink_result_tables(spark: SparkSession, root: str) -> DataFrame:
    """Final traffic table of the monitor's idempotent batch sinks."""
    work = new_work_dir(spark, "sink_result_tables")
    return mon.traffic(spark, run_service_monitor(spark, table_path(root, "log_messages"), work))


def stream_daily_counters(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream_daily_counters")
    return mon.outcome_rollup(spark, run_service_monitor(spark, table_path(root, "log_messages"), work))


def running_counters(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "running_counters")
    return mon.counters(spark, run_service_monitor(spark, table_path(root, "log_messages"), work))


def stream_restart(spark: SparkSession, root: str) -> DataFrame:
    """The incident table after a run that fails inside a batch and is restarted from its checkpoint."""
    work = new_work_dir(spark, "stream_restart")
    source = table_path(root, "log_messages")
    try:
        run_service_monitor(spark, source, work, fail_at_batch=0)
    except Exception as exc:
        if "injected failure" not in str(exc):
            raise
    tables = run_service_monitor(spark, source, work)
    run_service_monitor(spark, source, work)
    return mon.incidents(spark, tables)


def stream_tumbling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Event-time windows with a 10-minute watermark; at the end, open windows are flushed from state."""
    work = new_work_dir(spark, "stream_tumbling_metrics")
    out, ck = sub(work, "windows"), sub(work, "checkpoint")
    mon.run_windowed(_log_stream(spark, root), out, ck)
    return mon.windowed_result(spark, out, ck, flush=True)


def failure_alert_monitor(spark: SparkSession, root: str, source: str | None = None,
                          max_files: int | None = None, work: str | None = None) -> DataFrame:
    """One alert per explicit failure of tob, gsystem and resume_parse; each becomes one outbox message.

    Passing the ``work`` folder of an earlier run resumes it from its checkpoint.
    """
    work = work or new_work_dir(spark, "failure_alert_monitor")
    rows, box = sub(work, "alerts"), sub(work, "outbox")
    run_batches(_log_stream(spark, root, source, max_files, FAILURE_ALERTS), mon.failure_alert_handler(box, rows),
                sub(work, "checkpoint"), progress=sub(work, "progress"))
    return sinks.read_batches(spark, rows).drop("batch_id")


def bi_latency_monitor(spark: SparkSession, root: str, source: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Daily BI totals and endpoint bands kept as per-batch deltas, summed on read."""
    work = new_work_dir(spark, "bi_latency_monitor")
    deltas = sub(work, "bi_deltas")
    run_batches(_log_stream(spark, root, source, max_files, ("bi", "bi_v2")), mon.bi_handler(deltas),
                sub(work, "checkpoint"), progress=sub(work, "progress"))
    return mon.bi_summary(spark, deltas)


def exposure_pair_counter(spark: SparkSession, root: str, as_of: str = EXPOSURE_AS_OF, source: str | None = None,
                          max_files: int | None = None, export: str | None = None) -> DataFrame:
    """Live pair counters at ``as_of`` from the exposure stream (arrivals up to ``as_of``).

    They are also written as key, value and expiry to the new folder ``export``.
    """
    work = new_work_dir(spark, "exposure_pair_counter")
    deltas = sub(work, "pair_deltas")
    cutoff = utc_literal(as_of)
    stream = _feed_stream(spark, root, source, max_files).where(F.col("arrival_ts") <= cutoff)
    run_batches(stream, mon.exposure_handler(deltas), sub(work, "checkpoint"), progress=sub(work, "progress"))
    live = feeds.live_pair_counters(mon.exposure_counters(spark, deltas), cutoff)
    mon.export_exposures(live).write.parquet(export or sub(work, "export"))
    return live


def api_traffic_replay(spark: SparkSession, root: str, sender=None, source: str | None = None,
                       max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Replay payloads with stable message ids; ``sender`` (optional) posts them from the executors.

    Passing the ``work`` folder of an earlier run resumes it from its checkpoint.
    """
    work = work or new_work_dir(spark, "api_traffic_replay")
    rows, box, sent = sub(work, "replays"), sub(work, "outbox"), sub(work, "delivered")
    run_batches(_log_stream(spark, root, source, max_files, ("icdc_api",)), mon.replay_handler(box, rows, sender, sent),
                sub(work, "checkpoint"), progress=sub(work, "progress"))
    return sinks.read_batches(spark, rows).drop("batch_id").select(
        "topic", "partition", "offset", "payload", "message_id")


def offset_replay_audit(spark: SparkSession, root: str, group_id: str = "monitor_replay") -> DataFrame:
    """Replay from the stored offsets and report the range read per partition; saves next offsets per batch."""
    work = new_work_dir(spark, "offset_replay_audit")
    saved_in = read_table(spark, root, "topic_offsets")
    consumed, saved = sub(work, "consumed"), sub(work, "saved_offsets")

    def handle(batch, batch_id):
        rows = offsets.replay_from_offsets(batch, saved_in, group_id).persist()
        sinks.write_batch(rows.select("topic", "partition", "offset"), consumed, batch_id)
        sinks.write_batch(offsets.next_offsets(rows, group_id), saved, batch_id)
        rows.unpersist()

    run_batches(_log_stream(spark, root), handle, sub(work, "checkpoint"))
    return offsets.offset_ranges(sinks.read_batches(spark, consumed))


def position_address_enrichment(spark: SparkSession, root: str, source: str | None = None,
                                max_files: int | None = None, work: str | None = None, merge_every: int = 100) -> DataFrame:
    """Change events to transit documents; updates the position-address table and grows the dictionary.

    Each batch reads the dimension tables afresh and writes only what it adds: new dictionary addresses, changed
    positions, lines for review, rejects and document messages.  The position-address table is merged every
    ``merge_every`` batches.  The result is the latest document per position over all batches.
    """
    work = work or new_work_dir(spark, "position_address_enrichment")
    docs, box, review, bad = sub(work, "documents"), sub(work, "outbox"), sub(work, "line_review"), sub(work, "rejects")
    pa_root, dict_root = sub(work, "position_address"), sub(work, "address_dictionary")
    positions = read_table(spark, root, "position_rows")

    def handle(batch, batch_id):
        s = batch.sparkSession
        book = read_table(s, root, "address_book").select("id", "name", "region_id")
        if sinks.has_batches(s, dict_root):
            book = book.unionByName(sinks.read_batches(s, dict_root).where(F.col("batch_id") < batch_id).drop("batch_id"))
        areas = read_table(s, root, "areas")
        stations, aliases = read_table(s, root, "stations"), read_table(s, root, "line_aliases")
        changes = feeds.parse_change_events(batch).persist()
        sinks.write_batch(geo.blank_address_rejects(changes, positions), bad, batch_id)
        changed = geo.changed_positions(changes, positions).persist()
        # New addresses join the dictionary first, so that their positions are linked in the same batch.
        gaz = read_table(s, root, "gazetteer").join(changed.select("address").distinct(), "address", "left_semi").persist()
        regions = geo.match_region(gaz, areas)
        unknown = geo.match_addresses(changed, book, areas).where("NOT known")
        grown = geo.extend_dictionary(book, geo.geocode(unknown, gaz), regions).where("is_new").drop("is_new")
        sinks.write_batch(grown, dict_root, batch_id)
        book = book.unionByName(s.read.parquet(sub(dict_root, f"batch_id={batch_id}")))
        matched = geo.match_addresses(changed, book, areas)
        lines = geo.resolve_lines(stations, aliases)
        sinks.write_batch(geo.unmatched_lines(lines), review, batch_id)
        points = geo.gazetteer_points(gaz).where("NOT (lng = 0 AND lat = 0)")
        near = stored_nearby(points, stations, sub(work, "station_store"), batch_id)
        doc = geo.transit_documents(changed, matched, gaz, regions, near, lines)
        latest = changed.groupBy("position_id").agg(F.max(F.struct("arrival_ts", "partition", "offset")).alias("_o"))
        doc = doc.join(latest, "position_id")
        sinks.write_batch(doc, docs, batch_id)
        sinks.write_outbox(doc.select(*sinks.outbox_rows("document", F.to_json(F.struct("position_id", "_o")),
                                                         F.to_json(F.struct(*[c for c in doc.columns if c != "_o"])))),
                           box, batch_id)
        sinks.write_batch(geo.position_address_updates(changed, matched, keep_order=True), pa_root, batch_id)
        if batch_id and batch_id % merge_every == 0:
            sinks.merge_latest(s, pa_root, ["position_id"], ["_order"], batch_id)
        gaz.unpersist()
        changed.unpersist()
        changes.unpersist()

    run_batches(_feed_stream(spark, root, source, max_files), handle, sub(work, "checkpoint"))
    all_docs = sinks.read_batches(spark, docs)
    best = all_docs.groupBy("position_id").agg(F.max(F.struct("_o", "batch_id")).alias("_b"))
    final = all_docs.join(best.select("position_id", F.col("_b.batch_id").alias("batch_id")),
                          ["position_id", "batch_id"])
    return final.select("position_id", "corporation_id", "address", "region_id", "address_lng", "address_lat",
                        "traffic_convenient", "traffic")


def address_station_store(spark: SparkSession, root: str, source: str | None = None, max_files: int | None = None,
                          work: str | None = None) -> DataFrame:
    """The metro stations near the address of each changed position; every address is searched once and then kept.

    An address that the dictionary lacks gets an id made from its text, the same whichever batch brings it.
    Passing the ``work`` folder of an earlier run goes on with its store.
    """
    work = work or new_work_dir(spark, "address_station_store")
    store, ids = sub(work, "station_store"), sub(work, "addresses")
    positions, stations = read_table(spark, root, "position_rows"), read_table(spark, root, "stations")

    def handle(batch, batch_id):
        s = batch.sparkSession
        changed = geo.changed_positions(feeds.parse_change_events(batch), positions).select("address").distinct()
        if sinks.has_batches(s, ids):
            changed = changed.join(sinks.read_batches(s, ids).where(F.col("batch_id") < batch_id), "address", "left_anti")
        made = F.shiftrightunsigned(F.xxhash64("address"), 1)
        matched = geo.match_addresses(changed, read_table(s, root, "address_book"), read_table(s, root, "areas"))
        located = geo.gazetteer_points(read_table(s, root, "gazetteer")).select("address", "lng", "lat")
        sinks.write_batch(matched.select("address", F.coalesce("address_id", made).alias("address_id"))
                          .join(located, "address"), ids, batch_id)
        points = s.read.parquet(sub(ids, f"batch_id={batch_id}")).where("NOT (lng = 0 AND lat = 0)")
        stored_nearby(points, stations, store, batch_id)

    run_batches(_feed_stream(spark, root, source, max_files), handle, sub(work, "checkpoint"), progress=sub(work, "progress"))
    found = sinks.read_batches(spark, sub(store, "stations")).drop("batch_id")
    return (found.join(sinks.read_batches(spark, ids).select("address", "address_id"), "address")
            .join(stations.select("station_id", "lines"), "station_id")
            .select("address", "address_id", F.col("lng").alias("c_lng"), F.col("lat").alias("c_lat"), "station_id",
                    "station_name", "s_lng", "s_lat", "lines", "distance", "rank"))


def window_alarm_monitor(spark: SparkSession, root: str, source: str | None = None, max_files: int | None = None,
                         work: str | None = None, sender=None) -> DataFrame:
    """One row and one mail per slow, failed and slow-or-failed alarm window, with its final count.

    ``sender`` (optional) delivers the mails from the executors, each once.  Passing the ``work`` folder of an earlier run
    resumes it from its checkpoint.
    """
    work = work or new_work_dir(spark, "window_alarm_monitor")
    run_batches(_log_stream(spark, root, source, max_files), alarm_mail.alarm_mail_handler(work, sender),
                sub(work, "checkpoint"), progress=sub(work, "progress"))
    if sender is not None:
        alarm_mail.deliver_mails(spark, work, sender)
    sent = alarm_mail.read_mails(spark, work)
    columns = "kind string, service string, caller string, worker string, from_time timestamp, end_time timestamp, " \
              "alarm_count bigint, message_id string"
    return spark.createDataFrame([], columns) if sent is None else sent.select(
        *alarm_mail.ALARM, "end_time", "alarm_count", "message_id")


def exposure_counter_history(spark: SparkSession, root: str, source: str | None = None, max_files: int | None = None,
                             work: str | None = None) -> DataFrame:
    """Every exposure counter ever started; expired ones have left the live store for the history table."""
    work = work or new_work_dir(spark, "exposure_counter_history")
    stream = _feed_stream(spark, root, source, max_files).where(F.col("topic") == feeds.EXPOSURE_TOPIC)
    run_batches(stream, expiring.expiry_handler(work), sub(work, "checkpoint"), progress=sub(work, "progress"))
    return expiring.counter_history(spark, work)


def consumed_offset_ranges(spark: SparkSession, root: str, sources: list[str] | None = None, max_files: int | None = None,
                           work: str | None = None) -> DataFrame:
    """The runs of offsets read from each topic partition, with redelivered rows and the offsets missing before each run."""
    work = work or new_work_dir(spark, "consumed_offset_ranges")
    paths = sources or [table_path(root, "log_messages"), table_path(root, "feed_messages")]
    stream = reduce(DataFrame.unionByName, [stream_messages(spark, path, max_files) for path in paths])
    run_batches(stream, lambda batch, batch_id: None, sub(work, "checkpoint"), progress=sub(work, "progress"))
    return consumed_ranges(read_progress(spark, sub(work, "progress")))


def incremental_resume_tagging(spark: SparkSession, root: str, source: str | None = None, max_files: int | None = None,
                               work: str | None = None, ask=None) -> DataFrame:
    """Every tagger's answer for each incoming resume, and whether it had to be asked.

    ``ask`` is the service (see :mod:`driftline.streaming.tagging`); by default stored replies answer.
    """
    work = work or new_work_dir(spark, "incremental_resume_tagging")
    ask = ask or tagging.stored_answers(tagger_results(read_table(spark, root, "tagger_replies")))
    handler = tagging.tagging_handler(work, ask, read_table(spark, root, "resume_activity"), read_table(spark, root, "resume_store"))
    stream = _feed_stream(spark, root, source, max_files).where(F.col("topic") == RESUME_TOPIC)
    run_batches(stream, handler, sub(work, "checkpoint"), progress=sub(work, "progress"))
    return sinks.read_batches(spark, sub(work, "tagged")).select(*MESSAGE_KEY, "resume_id", "tagger", "sent", "results_json")


def counter_export(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's daily counters exported as ``(key, value, expires_at)`` rows for a key-value store."""
    work = new_work_dir(spark, "counter_export")
    return mon.export_counters(spark, run_service_monitor(spark, table_path(root, "log_messages"), work))


# SQL statements (DuckDB dialect) of the final tables of these jobs: a finished stream equals the batch job.

SERVICE_MONITOR_SQL = logs_jobs.WINDOW_CALLER_WORKER_STATS_SQL
STREAM_TUMBLING_METRICS_SQL = logs_jobs.WINDOW_CALLER_WORKER_STATS_SQL
SINK_RESULT_TABLES_SQL = logs_jobs.WINDOW_TRAFFIC_SQL
STREAM_DAILY_COUNTERS_SQL = logs_jobs.DAILY_OUTCOME_ROLLUP_SQL
STREAM_RESTART_SQL = logs_jobs.INCIDENT_LOG_SQL
BI_LATENCY_MONITOR_SQL = feed_jobs.DAILY_BI_SUMMARY_SQL
EXPOSURE_PAIR_COUNTER_SQL = feed_jobs.DAILY_PAIR_EXPOSURES_SQL
FAILURE_ALERT_MONITOR_SQL = logs_jobs.over_requests("""
SELECT service, topic, "partition", "offset", event_ts, caller, worker, controller, method, log_id,
    NULL AS detail
FROM tr WHERE service IN ('tob', 'gsystem') AND status = '0'
UNION ALL
SELECT service, topic, "partition", "offset", event_ts, caller, worker, controller, method, log_id,
    CASE WHEN regexp_matches(value, '(?s)\\{.*\\}') THEN regexp_extract(value, '(?s)\\{.*\\}') END
FROM tr WHERE service = 'resume_parse' AND status = '0' AND raw_caller IS DISTINCT FROM 'spider'
""")
OFFSET_REPLAY_AUDIT_SQL = f"""
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
    count(DISTINCT "offset") AS messages
FROM ({logs_jobs.REPLAY_FROM_OFFSETS_SQL}) GROUP BY ALL
"""

RUNNING_COUNTERS_SQL = f"""
WITH r AS ({logs_jobs.DAILY_OUTCOME_ROLLUP_SQL}), b AS ({logs_jobs.DAILY_LATENCY_BANDS_SQL}), c AS (
    SELECT level, service, day, worker, controller, method, 'success' AS counter, success_num AS value FROM r
    UNION ALL SELECT level, service, day, worker, controller, method, 'fail', fail_num FROM r
    UNION ALL SELECT 'endpoint', service, day, worker, controller, method, 'band_fast', band_fast FROM b
    UNION ALL SELECT 'endpoint', service, day, worker, controller, method, 'band_mid', band_mid FROM b
    UNION ALL SELECT 'endpoint', service, day, worker, controller, method, 'band_slow', band_slow FROM b
)
SELECT * FROM c WHERE value <> 0
"""

API_TRAFFIC_REPLAY_SQL = f"""
SELECT topic, "partition", "offset", payload,
    sha256('replay' || chr(1) || topic || ':' || "partition" || ':' || "offset") AS message_id
FROM ({feed_jobs.SELECT_REPLAY_REQUESTS_SQL})
"""

CONSUMED_OFFSET_RANGES_SQL = """
WITH m AS (SELECT topic, "partition", "offset", count(*) AS n
        FROM (SELECT topic, "partition", "offset" FROM log_messages
              UNION ALL SELECT topic, "partition", "offset" FROM feed_messages) GROUP BY ALL),
    r AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM m),
    g AS (SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
            CAST(sum(n) - count(*) AS BIGINT) AS redelivered FROM r GROUP BY topic, "partition", run)
SELECT *, from_offset - lag(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY from_offset) AS missing_before
FROM g
"""

WINDOW_ALARM_MONITOR_SQL = f"""
WITH a AS (
    SELECT 'slow' AS kind, service, NULL AS caller, alarm_key AS worker, from_time, end_time, slow_count AS alarm_count
    FROM ({logs_jobs.ALARM_SLOW_REQUESTS_SQL})
    UNION ALL SELECT 'failed', service, caller, worker, from_time, end_time, failed_count
    FROM ({logs_jobs.ALARM_FAILED_REQUESTS_SQL})
    UNION ALL SELECT 'slow_or_failed', 'crop_tag', caller, worker, from_time, end_time, bad_count
    FROM ({logs_jobs.ALARM_SLOW_OR_FAILED_SQL})
), k AS (SELECT *, [coalesce(replace(replace(x, chr(92), chr(92) || chr(92)), '|', chr(92) || '|'), chr(92) || 'N')
        FOR x IN [kind, service, caller, worker, strftime(from_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')]] AS parts FROM a)
SELECT kind, service, caller, worker, from_time, end_time, alarm_count,
    sha256('alarm_mail' || chr(1) || array_to_string(parts, '|')) AS message_id
FROM k
"""
