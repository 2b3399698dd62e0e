"""Streams that keep offset ranges, alarm counts, exposure counters and stations between batches, in any split."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from driftline.jobs import streams
from driftline.operators import feeds
from driftline.operators import requests as rq
from driftline.sinks import tables as sinks
from driftline.sources.tables import MESSAGE_SCHEMA, read_messages
from driftline.streaming import alarm_mail, progress
from tests.helpers import BASE, as_set
from tests.test_streaming import _split_by_arrival


def offset_files(spark, folder, batches):
    """One file per batch of (topic, partition, offset) rows."""
    for batch in batches:
        spark.createDataFrame([("s", None, "x", t, p, o, BASE) for t, p, o in batch], MESSAGE_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_consumed_ranges_do_not_depend_on_order_or_split(spark, scratch, monkeypatch, order):
    monkeypatch.setattr(progress, "SLICE", 4)
    parts = [[("a", 0, 5), ("a", 0, 7), ("b", 1, 3)], [("a", 0, 6), ("a", 0, 6)], [("a", 0, 10), ("a", 1, 6), ("b", 1, 3)]]
    source = offset_files(spark, f"{scratch}/in", [parts[i] for i in order])
    for _ in range(2):  # the second run finds nothing new
        got = as_set(streams.consumed_offset_ranges(spark, "", [source], 1, work=f"{scratch}/work"))
        assert got == {("a", 0, 5, 8, 1, None), ("a", 0, 10, 11, 0, 2), ("a", 1, 6, 7, 0, None), ("b", 1, 3, 4, 1, None)}
    read = sinks.read_batches(spark, f"{scratch}/work/progress/read")
    assert read.agg(F.sum("messages")).first()[0] == 8 and read.select("batch_id").distinct().count() == 3


def test_progress_of_a_long_run_is_one_range(spark):
    rows = spark.range(1_000, 700_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    assert as_set(progress.message_ranges(rows)) == {("t", 0, 1_000, 700_000, 699_000)}
    seen = progress.message_ranges(rows.where("offset NOT IN (5000, 650000)"))
    assert seen.count() == 3
    more = rows.unionByName(rows.limit(1).withColumn("offset", F.lit(700_000).cast("long")))
    assert {r.offset for r in progress.unseen(more, seen).collect()} == {5_000, 650_000, 700_000}


@pytest.mark.parametrize("parts,newest_first", [(1, False), (3, True)])
def test_one_mail_per_alarm_with_its_final_count(spark, sf001, scratch, monkeypatch, parts, newest_first):
    """With a threshold of 2, so that many windows fire; a failing batch is run again."""
    counts = alarm_mail.alarm_counts
    low = lambda requests: counts(requests).withColumn("threshold", F.lit(2))
    want = low(rq.requests(read_messages(spark, f"{sf001}/log_messages.parquet"))).where("alarm_count >= 2")
    source = _split_by_arrival(f"{sf001}/log_messages.parquet", f"{scratch}/in", parts)
    if newest_first:
        for i, name in enumerate(sorted(os.listdir(source), reverse=True)):
            os.utime(f"{source}/{name}", (1_700_000_000 + i * 10,) * 2)
    failures = iter([False, True] + [False] * 20)

    def counted(requests):
        if next(failures):
            raise RuntimeError("injected failure")
        return low(requests)

    monkeypatch.setattr(alarm_mail, "alarm_counts", counted)

    def sender(batch):
        return list(batch["message_id"])

    run = lambda: streams.window_alarm_monitor(spark, sf001, source, 1, f"{scratch}/work", sender)
    try:
        run()
    except Exception as exc:
        assert "injected failure" in str(exc)
    got = run()
    columns = [*alarm_mail.ALARM, "end_time", "alarm_count"]
    assert as_set(got.select(*columns)) == as_set(want.select(*columns))
    mails = alarm_mail.read_mails(spark, f"{scratch}/work").collect()
    assert len(mails) == len({m.message_id for m in mails}) == want.count() > 40
    assert all(f"<td>{m.alarm_count}</td>" in m.body and m.service in m.body for m in mails)
    sent = [r.message_id for r in spark.read.parquet(f"{scratch}/work/delivered").collect()]
    assert sorted(sent) == sorted(m.message_id for m in mails)


@pytest.mark.parametrize("parts", [1, 5])
def test_exposure_counters_expire_into_history(spark, sf001, scratch, parts):
    source = _split_by_arrival(f"{sf001}/feed_messages.parquet", f"{scratch}/in", parts)
    got = streams.exposure_counter_history(spark, sf001, source, 1, f"{scratch}/work")
    messages = read_messages(spark, f"{sf001}/feed_messages.parquet")
    end = messages.where(F.col("topic") == "jc_exposure").agg(F.max("arrival_ts")).first()[0]
    counters = {}
    for r in sorted(feeds.parse_exposures(messages).collect(), key=lambda r: r.arrival_ts):
        found = counters.setdefault((r.job_id, r.resume_id, r.day), [])
        if not found or r.arrival_ts >= found[-1][2]:
            expires = dt.datetime.combine(r.arrival_ts.date() + dt.timedelta(days=1), dt.time(2))
            found.append([r.arrival_ts, r.arrival_ts, expires, 0])
        found[-1][1] = r.arrival_ts
        found[-1][3] += 1
    want = {(*k, *c, c[2] <= end) for k, cs in counters.items() for c in cs}
    columns = ["job_id", "resume_id", "day", "first_seen", "last_seen", "expires_at", "exposures", "expired"]
    assert as_set(got.select(*columns)) == want and {w[-1] for w in want} == {True, False}
    if parts > 1:  # the live store on disk has none of the expired ones
        live = spark.read.parquet(f"{scratch}/work/live/snapshot={sinks.latest_version(spark, f'{scratch}/work/live')}")
        assert live.where(F.col("expires_at") <= F.lit(end)).count() == 0


def test_counter_that_begins_after_midnight_lives_until_the_next_day(spark, scratch):
    value = '{"ts": "2025-03-05 22:00:00", "data": {"jid": "1", "cvid": "2"}}'
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    times = [at(5, 23), at(6, 1), at(6, 3), at(8, 1), at(8, 2), at(8, 23), at(9, 1), at(9, 2)]
    for i, t in enumerate(times):
        spark.createDataFrame([("jc_count", None, value, "jc_exposure", 0, i, t)], MESSAGE_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/in")
    for split in (1, 100):
        got = streams.exposure_counter_history(spark, "", f"{scratch}/in", split, f"{scratch}/work{split}").collect()
        assert sorted((r.first_seen.day, r.first_seen.hour, r.exposures, r.expired) for r in got) == [
            (5, 23, 2, True), (6, 3, 1, True), (8, 1, 4, True), (9, 2, 1, False)]
