"""Streams count every message once, in whatever order the archive is read."""

from driftline.jobs import logs, streams
from driftline.sinks import tables as sinks
from driftline.sources.tables import read_messages


def split_archive(spark, root, target):
    """The log archive as four files by topic partition, the latest arrivals first, with a redelivery at the end."""
    messages = read_messages(spark, f"{root}/log_messages.parquet").cache()
    parts = [messages.where(f"partition % 3 = {i}") for i in (2, 0, 1)]
    for i, part in enumerate([*parts, parts[0].limit(50)]):
        part.coalesce(1).write.mode("append").parquet(f"{target}/log")
    return f"{target}/log"


def test_daily_counters_equal_the_batch_job(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    source = split_archive(spark, root, scratch)
    tables = streams.run_service_monitor(spark, source, f"{scratch}/work", max_files=1)
    from driftline.streaming import monitor
    got = {tuple(r) for r in monitor.outcome_rollup(spark, tables).collect()}
    want = logs.daily_outcome_rollup(spark, root)
    assert got == {tuple(r) for r in want.select(*monitor.outcome_rollup(spark, tables).columns).collect()}


def test_address_events_can_be_read_twice(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    events = read_messages(spark, f"{root}/feed_messages.parquet").where("service = 'position_address'").coalesce(1)
    for _ in range(2):
        events.write.mode("append").parquet(f"{scratch}/feed")
    once = streams.position_address_enrichment(spark, root).collect()
    twice = streams.position_address_enrichment(spark, root, source=f"{scratch}/feed", max_files=1).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice)) and once


def test_latest_snapshot_skips_gaps(spark, scratch):
    assert sinks.latest_snapshot(spark, f"{scratch}/none", 3) is None
    for version in (0, 2, 10):
        sinks.write_snapshot(spark.range(version + 1), f"{scratch}/t", version)
    assert [sinks.latest_snapshot(spark, f"{scratch}/t", n).count() for n in (1, 2, 5, 11)] == [1, 1, 3, 11]
