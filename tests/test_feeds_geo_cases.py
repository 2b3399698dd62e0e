import json

from pyspark.sql import functions as F

from driftline.operators import feeds, geo
from tests.helpers import messages


def test_bi_formats(spark):
    rows = [
        ("bi", '2025-03-05 10:00:01\th\t1.25s|3MB\t{"c":"report","m":"list"}'),
        ("bi", "2025-03-05 10:00:02\th\t0.5s|3MB\tnot json"),
        ("bi", "2025-03-05 10:00:03\th\tabc|3MB\t{}"),
        ("bi", "2025-03-05 10:00:04\th"),
        ("bi_v2", "t=2025-03-05 10:00:05&c=report&m=list&r=1250ms"),
        ("bi_v2", "t=2025-03-05 10:00:06&c=report&r=300"),
        ("bi_v2", "t=bad&c=report&r=300"),
    ]
    got = {r["offset"]: (r["controller"], r["method"], r["latency_ms"]) for r in
           feeds.parse_bi_log(messages(spark, rows)).collect()}
    assert got == {1000: ("report", "list", 1250.0), 1001: (None, None, 500.0),
                   1004: ("report", "list", 1250.0), 1005: ("report", None, 300.0)}
    summary = feeds.daily_bi_summary(feeds.parse_bi_log(messages(spark, rows))).collect()
    day = {r["service"]: r for r in summary if r["level"] == "day"}
    assert day["bi"]["requests"] == 2 and day["bi_v2"]["band_mid"] == 1


def test_replay_selection(spark):
    ok = '{"request":{"c":"resumes/get"}}'
    rows = [
        ("icdc_api", f"a\tb\tc\tAPI\te\t{ok}"),
        ("icdc_api", f"a\tb\tc\tSQL\te\t{ok}"),
        ("icdc_api", f"a\tb\tc\tAPI\te\t{ok}\textra"),
        ("icdc_api", 'a\tb\tc\tAPI\te\t{"request":{"c":{"x":"resumes"}}}'),
        ("icdc_api", 'a\tb\tc\tAPI\t\t{"request":{"c":"Resumes"}}'),
        ("icdc_api", 'a\t\tc\tAPI\te\t{"request":{"c":"my resumes"}}'),
    ]
    got = {r["offset"]: r["payload"] for r in feeds.select_replay_requests(messages(spark, rows)).collect()}
    assert got == {1000: ok, 1005: '{"request":{"c":"my resumes"}}'}


def test_exposure_counters_expire(spark):
    def ev(jid, cvid, ts):
        return json.dumps({"ts": ts, "data": {"jid": jid, "cvid": cvid}})
    rows = [("jc_count", ev("7", "8", "2025-03-09 10:00:00"), 0),
            ("jc_count", ev("7", "8", "2025-03-09 11:00:00"), 60),
            ("jc_count", ev(" ", "8", "2025-03-09 11:00:00"), 61),
            ("jc_count", ev("7", "9", "2025-03-08 11:00:00"), 62),
            ("jc_count", '{"ts": "2025-03-09 11:00:00", "data": {"jid": "1"', 63)]
    msgs = messages(spark, rows).withColumn("topic", F.lit("jc_exposure"))
    exp = feeds.parse_exposures(msgs)
    assert exp.count() == 3
    import datetime as dt
    base = dt.datetime(2025, 3, 5, 10, 0, 0, tzinfo=dt.timezone.utc)
    live = feeds.daily_pair_exposures(exp, F.lit(base + dt.timedelta(hours=14)).cast("timestamp")).collect()
    assert {(r["job_id"], r["resume_id"], str(r["day"]), r["exposures"]) for r in live} == {
        ("7", "8", "2025-03-09", 2), ("7", "9", "2025-03-08", 1)}
    gone = feeds.daily_pair_exposures(exp, F.lit(base + dt.timedelta(hours=16, minutes=1)).cast("timestamp"))
    assert gone.count() == 0


def test_dictionary_growth_is_stable_and_idempotent(spark):
    book = spark.createDataFrame([(5, "甲路1号", 1), (9, "乙路2号", None)], "id bigint, name string, region_id int")
    geocoded = spark.createDataFrame(
        [("丙路3号", 1.0, 2.0, "省", "市", "区", True), ("丁路4号", 0.0, 0.0, None, None, None, False),
         ("戊路5号", 1.0, 2.0, "x", "y", "z", True)],
        "address string, lng double, lat double, province string, city string, district string, found boolean")
    regions = spark.createDataFrame([("省", "市", "区", 77, 3)], "province string, city string, district string, "
                                                                "region_id int, matched_level int")
    grown = geo.extend_dictionary(book, geocoded, regions)
    rows = {r["name"]: (r["id"], r["region_id"], r["is_new"]) for r in grown.collect()}
    assert rows["丙路3号"] == (10, 77, True) and rows["戊路5号"] == (11, 0, True) and "丁路4号" not in rows
    again = geo.extend_dictionary(grown.drop("is_new"), geocoded, regions)
    assert again.where("is_new").count() == 0 and again.count() == 4


def test_upsert_latest_event_wins_and_is_idempotent(spark):
    cur = spark.createDataFrame([(1, 10, 0, (1, 0, 1))],
                                "position_id bigint, address_id bigint, corporation_id bigint, "
                                "_order struct<a:int,p:int,o:int>")
    upd = spark.createDataFrame([(1, 11, 5, (2, 0, 1)), (2, 20, 0, (1, 0, 2))],
                                "position_id bigint, address_id bigint, corporation_id bigint, "
                                "_order struct<a:int,p:int,o:int>")
    once = geo.upsert(cur, upd, ["position_id"], ["_order"])
    twice = geo.upsert(once, upd, ["position_id"], ["_order"])
    a = {tuple(r) for r in once.drop("_order").collect()}
    assert a == {(1, 11, 5), (2, 20, 0)} == {tuple(r) for r in twice.drop("_order").collect()}


def test_cosine_alphabet_restriction(spark):
    from driftline.operators import text
    left = spark.createDataFrame([("中中文",)], "a string")
    right = spark.createDataFrame([("中文",)], "b string")
    alpha = spark.createDataFrame([("中",)], "ch string")
    got = text.cosine_join(left, "a", right, "b", 0.0, alphabet=alpha).collect()
    assert len(got) == 1 and abs(got[0]["cosine"] - 1.0) < 1e-12


def test_geocode_provider_fills_misses(spark):
    book = spark.createDataFrame([("甲",), ("乙",), ("丙",)], "address string")
    gaz = spark.createDataFrame([("甲", 1.0, 2.0, "p", "c", "d")],
                                "address string, lng double, lat double, province string, city string, district string")

    def make():
        def call(address):
            if address == "乙":
                return (3.0, 4.0, "p2", "c2", "d2")
            raise LookupError("unknown address")
        return call

    got = {r.address: (r.lng, r.found) for r in geo.geocode_with_provider(book, gaz, make).collect()}
    assert got == {"甲": (1.0, True), "乙": (3.0, True), "丙": (0.0, False)}


def test_per_shard_tables_union(spark, scratch):
    import os
    paths = {}
    for n in (0, 1):
        p = os.path.join(scratch, f"shard{n}")
        spark.createDataFrame([(n * 10 + 1, f"addr{n}")], "id bigint, address string").write.parquet(p)
        paths[n] = p
    got = {(r.id, r.shard) for r in geo.read_shard_tables(spark, paths).collect()}
    assert got == {(1, 0), (11, 1)}
