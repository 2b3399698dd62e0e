"""Streams equal batch results whatever the micro-batch split, across failures and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from driftline.jobs import logs, streams
from driftline.streaming import monitor as mon
from tests.helpers import as_set


def _split_by_arrival(src, folder, parts):
    """Write the table as ``parts`` files in arrival order, so each file is one micro-batch."""
    table = pq.read_table(src).sort_by("arrival_ts")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_monitor_equals_batch_across_restart(spark, sf001, scratch):
    src = _split_by_arrival(os.path.join(sf001, "log_messages.parquet"), os.path.join(scratch, "in"), 4)
    work = os.path.join(scratch, "work")
    try:
        streams.run_service_monitor(spark, src, work, max_files=1, fail_at_batch=2)
    except Exception as exc:
        assert "injected failure" in str(exc)
    tables = streams.run_service_monitor(spark, src, work, max_files=1, compact_every=2)
    streams.run_service_monitor(spark, src, work, max_files=1, compact_every=2)
    assert as_set(mon.interval_stats(spark, tables)) == as_set(logs.window_caller_worker_stats(spark, sf001))
    assert as_set(mon.traffic(spark, tables)) == as_set(logs.window_traffic(spark, sf001))
    assert as_set(mon.incidents(spark, tables)) == as_set(logs.incident_log(spark, sf001))
    assert as_set(mon.outcome_rollup(spark, tables)) == as_set(logs.daily_outcome_rollup(spark, sf001))
    assert as_set(mon.slow_alarms(spark, tables)) == as_set(logs.alarm_slow_requests(spark, sf001))
    assert as_set(mon.current_cells(spark, tables)) == as_set(logs.incident_archive_cells(spark, sf001))
    assert as_set(mon.rejects(spark, tables)) == as_set(logs.reject_split(spark, sf001))


def test_windowed_stream_flushes_open_windows(spark, sf001, scratch):
    """Windows whose rows all arrived on time equal the batch result; only windows with late rows may differ."""
    import datetime as dt

    from driftline.operators import requests as rq
    from driftline.sources.tables import read_messages

    src = _split_by_arrival(os.path.join(sf001, "log_messages.parquet"), os.path.join(scratch, "in"), 3)
    out, ck = os.path.join(scratch, "win"), os.path.join(scratch, "ck")
    mon.run_windowed(streams.stream_messages(spark, src, 1), out, ck)
    got = {(r.service, r.caller, r.worker, r.from_time): r for r in mon.windowed_result(spark, out, ck).collect()}
    batch = {(r.service, r.caller, r.worker, r.from_time): r
             for r in logs.window_caller_worker_stats(spark, sf001).collect()}
    late_windows, wm = set(), None
    for f in sorted(os.listdir(src)):
        req = rq.requests(read_messages(spark, os.path.join(src, f))).selectExpr(
            "service", "caller", "worker", "coalesce(event_ts, arrival_ts) AS t").collect()
        for r in req:
            if wm is not None and r.t <= wm + dt.timedelta(seconds=1):
                start = r.t.timestamp() // 300 * 300
                late_windows.add((r.service, r.caller, r.worker,
                                  dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None)))
        newest = max(r.t for r in req)
        wm = newest - dt.timedelta(minutes=10) if wm is None else max(wm, newest - dt.timedelta(minutes=10))
    on_time = [k for k in batch if (k[0], k[1], k[2], k[3].replace(tzinfo=None)) not in late_windows]
    assert len(on_time) > 0.9 * len(batch)
    for k in on_time:
        assert k in got and got[k].total_num == batch[k].total_num
        assert abs(got[k].avg_response_time - batch[k].avg_response_time) < 1e-9


def test_a_restart_repeats_only_the_batch_that_failed(spark, sf001, scratch):
    src, work = _split_by_arrival(os.path.join(sf001, "log_messages.parquet"), os.path.join(scratch, "in"), 3), os.path.join(scratch, "work")
    with pytest.raises(Exception, match="injected failure"):
        streams.run_service_monitor(spark, src, work, fail_at_batch=0, max_bytes=1)
    tables = streams.run_service_monitor(spark, src, work, max_bytes=1)
    assert {r.batch_id for r in spark.read.parquet(tables.window_sums).select("batch_id").distinct().collect()} == {0, 1, 2}
    assert as_set(mon.traffic(spark, tables)) == as_set(logs.window_traffic(spark, sf001))
