from pyspark.sql import functions as F

from driftline.functions.textfn import kv_map
from driftline.operators import alerts, daily, metrics
from driftline.operators import requests as rq
from driftline.sources.tables import distinct_messages, read_messages
from tests.helpers import as_set, messages


def test_key_value_rules(spark):
    cases = {
        "a=1&b=2": {"a": "1", "b": "2"},
        "a=1&a=2": {"a": "2"},
        "a=1&&b=2": {"a": "1", "b": "2"},
        "a=x=y": {},
        "a=1&a=x=y": {"a": "1"},
        "a=x==": {"a": "x"},
        "a=%20": {"a": "%20"},
        "a": {},
        "a=": {},
        "a=1&a=": {},
        "t=2024-01-01 00:00:05&f=app.py&[line:9]&&f=app&w=rank": {"t": "2024-01-01 00:00:05", "f": "app",
                                                                       "w": "rank"},
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: dict(r["m"]) for r in df.select("p", kv_map(F.col("p")).alias("m")).collect()}
    assert got == cases


def _window_case(spark):
    env = "a\tb\tc\td\t"
    rows = [
        ("es_servers", env + "t=2025-03-05 10:00:01&f=web&w=x&c=q&m=r&s=1&r=999"),
        ("es_servers", env + "t=2025-03-05 10:00:02&f=web&w=x&c=q&m=r&s=1&r=1000"),
        ("es_servers", env + "t=2025-03-05 10:00:03&f=web&w=x&c=q&m=r&s=0&r=2"),
        ("es_servers", env + "t=2025-03-05 10:00:04&f=web&w=x&c=q&m=r&s=0&r=5000"),
        ("es_servers", env + "t=2025-03-05 10:00:05&f=web&w=x&c=q&m=r"),
        ("es_servers", env + "t=2025-03-05 10:00:06&f=web&w=x&c=q&m=r&s=2&r=-1"),
    ]
    return rq.requests(messages(spark, rows))


def test_one_monitor_window(spark):
    req = _window_case(spark)
    stats = metrics.window_caller_worker_stats(req).collect()
    assert len(stats) == 1
    s = stats[0]
    assert s["total_num"] == 6
    assert abs(s["avg_response_time"] - 7000 / 6) < 1e-9
    assert s["fail_rate"] == 0.5
    traffic = metrics.window_traffic(req).collect()[0]
    assert traffic["total_use_time"] == 7000.0
    out = daily.daily_service_outcomes(req).collect()[0]
    assert (out["success_num"], out["fail_num"]) == (2, 4)
    bands = daily.daily_latency_bands(req).collect()[0]
    assert (bands["band_fast"], bands["band_mid"], bands["band_slow"]) == (3, 1, 2)
    inc = alerts.incidents(req).select("offset", "alarm_reason").collect()
    assert sorted((r["offset"], r["alarm_reason"]) for r in inc) == [
        (1001, "slow"), (1002, "failed"), (1003, "slow"), (1004, "failed")]
    assert req.where("slow").count() == 2


def test_guard_and_rejects_partition_the_messages(spark):
    rows = [
        ("cv_title", "a\tb\tc\td\tt=2025-03-05 10:00:01&f=web&w=x&s=1&r=3"),
        ("cv_title", "junk line without markers"),
        ("cv_title", "t=1&f=2 only three\tfields"),
        ("icdc", "   "),
        ("icdc", "t=2025-03-05 10:00:01&f=a&w=b&s=1&r=9"),
        ("gsystem", "&&&"),
        ("bi", "not monitored"),
    ]
    base = messages(spark, rows)
    msgs = base.unionByName(base.where("offset IN (1000, 1001)"))
    parsed = {r["offset"] for r in rq.parse_request_fields(msgs).collect()}
    rejected = {(r["offset"], r["reject_reason"]) for r in rq.reject_split(msgs).collect()}
    assert parsed == {1000, 1004}
    assert rejected == {(1001, "guard"), (1002, "no_fields"), (1003, "guard"), (1005, "no_fields")}


def test_typed_defaults_and_profiles(spark):
    rows = [
        ("tob", "t=2025-03-05 10:00:01&f=ats_api_46115_126&s=1&r=5"),
        ("gsystem", "t=2025-03-05 10:00:01&f=hub_web_1_2&w=null&s=1&r=abc"),
        ("jd_feature", "INFO x t=2025-03-05 10:00:01&f=a&w=b&s=1&r=1.5"),
        ("crop_tag", "INFO t=2025-03-05 10:00:01&f=a&w=b&s=1&r=12"),
        ("crop_tag", "INFO t=2025-03-05 10:00:01&f=a&w=b&r=12"),
        ("relation", "t=bad time&f=a&w=b&s=1&r=1999&product_name=recommend"),
        ("relation", "t=2025-03-05 10:00:01&f=a&w=b&s=1&r=1999&product_name=search"),
        ("icdc", "t=2025-03-05 10:00:01&w=b&s=1&r=NaN"),
    ]
    got = {r["offset"]: r for r in rq.typed_requests(messages(spark, rows)).collect()}
    assert got[1000]["caller"] == "ats" and got[1000]["log_id"] == "api"
    assert got[1001]["caller"] == "hub" and got[1001]["worker"] == "w" and got[1001]["latency_ms"] == 0.0
    assert got[1002]["latency_ms"] == 1500.0 and got[1002]["slow"]
    assert got[1003]["failed"] and not got[1004]["failed"]
    assert got[1005]["event_ts"] is None and not got[1005]["slow"]
    assert got[1006]["slow"]
    assert got[1007]["caller"] == "f" and got[1007]["latency_ms"] == 0.0


def test_per_event_alerts_and_detail(spark):
    rows = [
        ("tob", "t=2025-03-05 10:00:01&f=a_1_2&w=b&s=0&r=5"),
        ("tob", "t=2025-03-05 10:00:01&f=a_1_2&w=b&r=5"),
        ("gsystem", "t=2025-03-05 10:00:01&f=a&w=b&s=2&r=5"),
        ("resume_parse", 't=2025-03-05 10:00:01&f=spider&w=b&s=0&msg={"why":"x"}'),
        ("resume_parse", 't=2025-03-05 10:00:01&f=spider2&w=b&s=0&msg={"why":"x"}&z={"k":1}'),
        ("resume_parse", "t=2025-03-05 10:00:01&f=&w=b&s=0&msg=none"),
    ]
    req = rq.requests(messages(spark, rows))
    assert [r["offset"] for r in alerts.alert_each_failure(req).collect()] == [1000]
    detail = {r["offset"]: r["detail"] for r in alerts.alert_failure_with_detail(req).collect()}
    assert detail == {1004: '{"why":"x"}&z={"k":1}', 1005: None}


def test_sorted_lines_are_the_requests_and_the_rejects(spark, sf001):
    once = distinct_messages(read_messages(spark, f"{sf001}/log_messages.parquet"))
    lines = rq.sorted_lines(once)
    columns = [c for c in rq.TYPED_COLUMNS if c in lines.columns]
    assert as_set(lines.where("reject_reason IS NULL").select(*columns)) == as_set(rq.typed_requests(once).select(*columns))
    rejected = lines.where("reject_reason IS NOT NULL")
    rejects = rq.reject_split(once)
    assert as_set(rejected.select(*rejects.columns)) == as_set(rejects)


def test_plain_lines_are_typed_without_their_map(spark):
    bodies = ["t=2025-03-05 10:00:01&f=a&w=b&s=0&r=5", "f=a&f=b&r=5&", "f=a&f=", "f=a&f=b=c", "f=a==", "f=a&&w=b", "ff=a&w=f", "f", "&",
              "w=b&f=x\n", "f=汉&logid=7", "f=a&f"]
    lines = rq.parsed_lines(messages(spark, [("tob", b) for b in bodies]))
    got = {r["value"]: r for r in lines.select("value", "fields", "odd_fields", rq.line_has_fields().alias("any"), *[
        rq.line_field(k).alias(f"_{k}") for k in rq.TYPED_FIELDS]).collect()}
    assert {b for b in bodies if got[b]["odd_fields"] is None} == {
        "t=2025-03-05 10:00:01&f=a&w=b&s=0&r=5", "f=a&f=b&r=5&", "ff=a&w=f", "w=b&f=x\n", "f=汉&logid=7"}
    for r in got.values():
        assert {k: r[f"_{k}"] for k in rq.TYPED_FIELDS} == {k: r["fields"].get(k) for k in rq.TYPED_FIELDS}
        assert r["any"] == bool(r["fields"])
