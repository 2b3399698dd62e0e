"""Edge cases of single operators, with expected values worked out by hand."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from driftline.functions.textfn import decode_escapes
from driftline.jobs import logs, resumes
from driftline.operators import alerts, geo, providers, text
from driftline.sources.offsets import consumer_lag

from tests.helpers import BASE


def test_region_with_null_names(spark):
    areas = spark.createDataFrame([(1000001, 0, "浙江省", 1), (1000002, 1000001, "杭州市", 2)],
                                  "id int, parent_id int, name string, level int")
    places = spark.createDataFrame([("浙江省", "杭州市", None), ("浙江省", None, None), (None, None, None)],
                                   "province string, city string, district string")
    got = {(r.province, r.city): r.region_id for r in geo.match_region(places, areas).collect()}
    assert got == {("浙江省", "杭州市"): 1000002, ("浙江省", None): 1000001, (None, None): 0}


def test_edit_similarity_at_the_threshold(spark):
    a, b = (spark.createDataFrame([(x,)], f"{c} string") for x, c in (("abcdefghij", "l"), ("abcdefgh", "r")))
    assert [r.similarity for r in text.edit_join(a, "l", b, "r").collect()] == [0.8]


def test_station_at_the_rounded_radius(spark):
    lat = 1000.4 / 6371000 * 180 / math.pi
    points = spark.createDataFrame([("p", 100.0, y * 0.001) for y in range(20)], "address string, lng double, lat double")
    stations = points.select(F.monotonically_increasing_id().alias("station_id"),
                             F.lit("s").alias("name"), "lng", (F.col("lat") + lat).alias("lat"))
    near = geo.nearby(points, stations).where("abs(s_lat - lat - %r) < 1e-9" % lat)
    assert near.count() == 20


def test_half_a_surrogate_pair_stays_text(spark):
    rows = spark.createDataFrame([(r"a\ud83d b",), (r"😀",), (r"中\udc00",)], "t string")
    assert [r[0] for r in rows.select(decode_escapes(F.col("t"))).collect()] == [r"a\ud83d b", "😀", r"中\udc00"]


def test_provider_keeps_columns_and_limits_time(spark):
    def make():
        import time
        return lambda v: time.sleep(5) if v == "slow" else v.upper()

    rows = spark.createDataFrame([(9007199254740993, "a"), (None, "slow")], "n long, v string")
    got = {r.v: (r.n, r.result, r.error, r.attempts)
           for r in providers.apply_provider(rows, make, "v", attempts=2, time_limit=0.2).collect()}
    assert got == {"a": (9007199254740993, "A", None, 1), "slow": (None, None, "TimeoutError: no reply within 0.2 s", 2)}


def test_tagger_requests_once_per_resume(spark, sf001):
    rows = resumes.tagger_requests(spark, sf001)
    assert rows.count() == rows.select("topic", "partition", "offset", "tagger").distinct().count()


def test_service_filter_reaches_the_scan(spark, sf001):
    for job in (logs.window_caller_latency, logs.alarm_slow_or_failed, logs.alert_each_failure):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "service" in plan.split("Relation")[0].rsplit("Filter", 1)[1], job.__name__


def test_consumer_lag(spark):
    held = [("a", 0, n) for n in (5, 6, 9, 9)] + [("a", 1, 3), ("b", 0, 1)]
    saved = [("g", "a", 0, 6), ("h", "a", 0, 2), ("h", "a", 1, 9), ("k", "c", 0, 1)]
    got = consumer_lag(spark.createDataFrame(held, "topic string, partition int, offset long"),
                       spark.createDataFrame(saved, "group_id string, topic string, partition int, offset long"))
    assert {tuple(r) for r in got.collect()} == {
        ("g", "a", 0, 6, 5, 10, "current", 2), ("g", "a", 1, None, 3, 4, "unsaved", 1),
        ("h", "a", 0, 2, 5, 10, "expired", 3), ("h", "a", 1, 9, 3, 4, "ahead", 0)}


def test_incident_episodes(spark):
    at = lambda s: BASE + dt.timedelta(seconds=s)
    rows = [(at(0), "failed", "x", 1.0, "7"), (at(300), "slow", "y", 9.0, "3"), (at(601), "slow", "x", 2.0, None)]
    table = spark.createDataFrame(
        [("s", None, t, t, reason, caller, ms, {"err_no": e} if e else {}) for t, reason, caller, ms, e in rows],
        "service string, worker string, event_ts timestamp, arrival_ts timestamp, alarm_reason string, caller string, "
        "latency_ms double, fields map<string,string>")
    got = sorted((r.start_time, r.incidents, r.slow_num, r.failed_num, r.callers, r.max_latency_ms, r.top_err_no,
                  (r.end_time - r.start_time).seconds) for r in alerts.incident_episodes(table).collect())
    assert [g[1:] for g in got] == [(2, 1, 1, 2, 9.0, "3", 300), (1, 1, 0, 1, 2.0, None, 0)]


def test_latency_percentiles(spark, sf001):
    groups = defaultdict(list)
    for r in logs.typed_requests(spark, sf001).where("event_ts IS NOT NULL").collect():
        groups[r.service, r.day, r.worker].append(r.latency_ms)
    got = logs.daily_latency_percentiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        own = sorted(groups[r.service, r.day, r.worker])
        assert (r.requests, r.p50_ms, r.p95_ms, r.p99_ms) == (len(own), *[own[-(-p * len(own) // 100) - 1] for p in (50, 95, 99)])
