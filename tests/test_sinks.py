"""Idempotent sinks: a re-run batch replaces its earlier attempt, the outbox keeps one row per message id."""

import os

from pyspark.sql import functions as F

from driftline.sinks import tables as sinks


def test_rewriting_a_batch_changes_nothing(spark, scratch):
    target = os.path.join(scratch, "t")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    sinks.write_batch(df, target, 0)
    sinks.write_batch(df, target, 1)
    sinks.write_batch(df, target, 1)
    back = sinks.read_batches(spark, target)
    assert back.count() == 10
    merged = sinks.merge_counters(back.withColumnRenamed("v", "value"), ["id"])
    assert {r.id: r.value for r in merged.collect()} == {i: 4 * i for i in range(5)}


def test_outbox_ids_are_stable_and_deduplicated(spark, scratch):
    box = os.path.join(scratch, "box")
    rows = spark.createDataFrame([("t", 0, 1), ("t", 0, 2)], "topic string, partition int, offset long")
    msgs = rows.select(*sinks.outbox_rows("alarm", sinks.position_key(), F.lit("body")))
    sinks.write_outbox(msgs, box, 0)
    sinks.write_outbox(msgs, box, 1)
    out = sinks.read_outbox(spark, box).collect()
    assert len(out) == 2
    again = rows.select(*sinks.outbox_rows("alarm", sinks.position_key(), F.lit("other"))).collect()
    assert {r.message_id for r in out} == {r.message_id for r in again}


def test_snapshot_never_overwrites(spark, scratch):
    root = os.path.join(scratch, "snap")
    path = sinks.write_snapshot(spark.range(3), root, 1)
    try:
        sinks.write_snapshot(spark.range(4), root, 1)
        raised = False
    except Exception:
        raised = True
    assert raised and spark.read.parquet(path).count() == 3


def test_compaction_keeps_merged_values(spark, scratch):
    target = os.path.join(scratch, "deltas")
    for b in range(5):
        sinks.write_batch(spark.createDataFrame([("k", b), ("j", 1)], "key string, value long"), target, b)
    before = {r.key: r.value for r in sinks.read_merged(spark, target, ["key"], ["value"]).collect()}
    sinks.compact_deltas(spark, target, ["key"], ["value"], 2)
    mid = {r.key: r.value for r in sinks.read_merged(spark, target, ["key"], ["value"]).collect()}
    sinks.write_batch(spark.createDataFrame([("k", 10)], "key string, value long"), target, 5)
    sinks.compact_deltas(spark, target, ["key"], ["value"], 4)
    after = {r.key: r.value for r in sinks.read_merged(spark, target, ["key"], ["value"]).collect()}
    assert before == mid == {"k": 10, "j": 5} and after == {"k": 20, "j": 5}
