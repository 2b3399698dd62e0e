"""Jobs without reference SQL, checked against plain-Python versions of their rules on the sf0.01 tables."""

import datetime as dt
import os

import pandas as pd

from driftline.jobs import logs
from driftline.operators import daily


def test_call_timing_brute_force(spark, sf001):
    req = logs.typed_requests(spark, sf001).toPandas()
    req["t"] = req.event_ts.fillna(req.arrival_ts)
    req = req.sort_values(["service", "worker", "t", "topic", "partition", "offset"])
    req["block_no"] = req.groupby(["service", "worker"]).cumcount() // 10000
    exp = {}
    for (s, w, b), g in req.groupby(["service", "worker", "block_no"]):
        exp[(s, w, b)] = (len(g), g.latency_ms.min(), g.latency_ms.max(), round(float(g.latency_ms.mean()), 3))
    got = {(r.service, r.worker, r.block_no): (r.calls, r.min_ms, r.max_ms, round(r.mean_ms, 3))
           for r in logs.call_timing_stats(spark, sf001).collect()}
    assert got == exp


def test_small_blocks_follow_the_total_order(spark, sf001):
    from driftline.operators import requests as rq
    from driftline.sources.tables import read_messages, table_path
    req = rq.requests(read_messages(spark, table_path(sf001, "log_messages")))
    got = daily.call_timing_stats(req, block=7).collect()
    pdf = req.select("service", "worker", "event_ts", "arrival_ts", "topic", "partition", "offset").toPandas()
    pdf["t"] = pdf.event_ts.fillna(pdf.arrival_ts)
    sizes = pdf.groupby(["service", "worker"]).size()
    for r in got:
        n = sizes[(r.service, r.worker)]
        assert r.calls == min(7, n - 7 * r.block_no)
    assert sum(r.calls for r in got) == len(pdf)


def test_rollup_levels_equal_the_level_queries(spark, sf001):
    rollup = logs.daily_outcome_rollup(spark, sf001)
    svc = {tuple(r) for r in logs.daily_service_outcomes(spark, sf001).collect()}
    wrk = {tuple(r) for r in logs.daily_worker_outcomes(spark, sf001).collect()}
    ept = {tuple(r) for r in logs.daily_endpoint_outcomes(spark, sf001).collect()}
    rows = rollup.collect()
    assert {(r.service, r.day, r.success_num, r.fail_num) for r in rows if r.level == "service"} == svc
    assert {(r.service, r.day, r.worker, r.success_num, r.fail_num) for r in rows if r.level == "worker"} == wrk
    assert {(r.service, r.day, r.worker, r.controller, r.method, r.success_num, r.fail_num)
            for r in rows if r.level == "endpoint"} == ept
