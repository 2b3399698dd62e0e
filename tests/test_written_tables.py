"""Jobs write the tables they are meant to leave behind."""

import datetime as dt
import json
import os
import zlib

from driftline.jobs import logs, resumes, streams
from driftline.sinks import tables as sinks
from driftline.streaming import monitor as mon
from tests.helpers import as_set


def test_counter_keys_differ_for_different_counters(spark):
    rows = [("a|b", "c"), ("a", "b|c"), ("a\\", "c"), ("a\\|c", ""), (None, "c"), ("", "c"), ("\\N", "c")]
    keys = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(sinks.counter_key(["x", "y"])).collect()]
    assert len(set(keys)) == len(rows)
    assert keys[0] == "a\\|b|c" and keys[4] == "\\N|c"


def test_rejects_appended_twice_count_once(spark, sf001, scratch):
    table = os.path.join(scratch, "rejects")
    first = as_set(logs.reject_split(spark, sf001, table))
    assert first and as_set(logs.reject_split(spark, sf001, table)) == first
    assert spark.read.parquet(table).count() == 2 * len(first)


def test_outbox_sends_each_message_once(spark, sf001, scratch):
    work = os.path.join(scratch, "box")
    box = logs.alert_outbox(spark, sf001, lambda batch: batch["message_id"], work)
    logs.alert_outbox(spark, sf001, lambda batch: batch["message_id"], work)
    sent = [r[0] for r in spark.read.parquet(f"{work}/delivered").collect()]
    assert sorted(sent) == sorted(r[0] for r in box.select("message_id").collect())
    assert box.where("body IS NULL").isEmpty()


def test_archive_keeps_every_cell_version(spark, sf001, scratch):
    table = os.path.join(scratch, "cells")
    current = as_set(logs.incident_archive_cells(spark, sf001, table))
    versions = spark.read.parquet(table).count()
    assert versions >= len(current) > 0
    assert as_set(logs.incident_archive_cells(spark, sf001, table)) == current


def test_undecodable_resumes_go_to_rejects(spark, scratch):
    # Made-up blobs: one sound document, one that is no zlib stream, one missing.
    rows = [(1, bytearray(zlib.compress(b"{}"))), (2, bytearray(b"no archive")), (3, None)]
    spark.createDataFrame(rows, "id long, compress binary").write.parquet(f"{scratch}/resume_store.parquet")
    decoded = resumes.decode_resume_archive(spark, scratch, f"{scratch}/bad")
    assert as_set(decoded) == {(1, "{}", "raw"), (2, None, "failed"), (3, "", "null")}
    assert as_set(spark.read.parquet(f"{scratch}/bad")) == {(2, "undecodable_document")}


def test_exposure_counters_are_exported(spark, sf001, scratch):
    export = os.path.join(scratch, "export")
    live = streams.exposure_pair_counter(spark, sf001, export=export)
    assert as_set(spark.read.parquet(export)) == {
        (f"{r.job_id}|{r.resume_id}|{r.day}", r.exposures, r.expires_at) for r in live.collect()}


def test_alarms_that_fire_over_two_batches_are_mailed(spark, scratch):
    start = dt.datetime(2025, 3, 5, 10)
    end = start + dt.timedelta(minutes=5)
    schema = "caller string, worker string, from_time timestamp, end_time timestamp, threshold int, bad_count long"
    batches = [[(None, "w", start, end, 5, 3), ("c", "w", start, end, 5, 9)], [(None, "w", start, end, 5, 4)]]
    mailed = []
    for n, rows in enumerate(batches):
        counts = spark.createDataFrame(rows, schema)
        sinks.write_batch(counts, f"{scratch}/deltas", n)
        out = mon.alarm_messages(spark, "slow_or_failed_alarm", counts, f"{scratch}/deltas", ["caller", "worker"],
                                 "bad_count").collect()
        mailed.append([(r.source_key, json.loads(r.body)["bad_count"]) for r in out])
    assert mailed == [[("c|w|2025-03-05 10:00:00", 9)], [("\\N|w|2025-03-05 10:00:00", 7)]]


def test_monitor_mails_its_alarms(spark, sf001, scratch):
    tables = streams.run_service_monitor(spark, os.path.join(sf001, "log_messages.parquet"), scratch)
    alarms = [mon.slow_alarms(spark, tables), mon.failed_alarms(spark, tables), mon.bad_alarms(spark, tables)]
    assert sinks.read_outbox(spark, tables.outbox).count() == sum(a.count() for a in alarms) > 0


def test_stored_requests_leave_out_lines_and_fields_that_no_report_reads(spark, sf001):
    stored = logs._stored_requests(spark, sf001)
    assert "value" not in stored.columns and stored.count() == logs.typed_requests(spark, sf001).count()
    assert stored.where("fields IS NOT NULL AND NOT slow AND NOT failed AND status <> '0'").isEmpty()
