from driftline.operators import alerts
from driftline.operators import requests as rq
from tests.helpers import messages


def _lines(service, n, latency, env="a\tb\tc\td\t", extra=""):
    return [(service, f"{env}t=2025-03-05 10:00:{i % 60:02d}&f=web&w=wk&s=1&r={latency}{extra}") for i in range(n)]


def test_slow_alarm_fires_at_threshold(spark):
    req = rq.requests(messages(spark, _lines("cv_title", 49, 100)))
    assert alerts.alarm_slow_requests(req).count() == 0
    req = rq.requests(messages(spark, _lines("cv_title", 50, 100)))
    row = alerts.alarm_slow_requests(req).collect()
    assert len(row) == 1 and row[0]["slow_count"] == 50 and row[0]["alarm_key"] == "wk"


def test_strict_limit_counts_only_above(spark):
    lines = _lines("gsystem", 60, 5000, env="") + _lines("gsystem", 10, 5001, env="")
    req = rq.requests(messages(spark, lines))
    assert alerts.alarm_slow_requests(req).count() == 0
    assert alerts.incidents(req).count() == 70


def test_product_dependent_limit(spark):
    rows = [("relation", "t=2025-03-05 10:00:01&f=a&w=b&s=1&r=1999&product_name=recommend"),
            ("relation", "t=2025-03-05 10:00:01&f=a&w=b&s=1&r=1999&product_name=search"),
            ("relation", "t=2025-03-05 10:00:01&f=a&w=b&s=1&r=501")]
    got = alerts.incidents_by_product(rq.requests(messages(spark, rows))).collect()
    assert sorted(r["offset"] for r in got) == [1001, 1002]


def test_render_escapes_values(spark):
    df = spark.createDataFrame([("svc", "<w'\"&>", None, None, 5)],
                               "service string, alarm_key string, from_time timestamp, end_time timestamp, "
                               "slow_count bigint")
    html = alerts.render_alerts(df).collect()[0]["html"]
    value = html.split("<th>alarm_key</th><td>")[1].split("</td>")[0]
    assert value == "&lt;w&#39;&quot;&amp;&gt;"
