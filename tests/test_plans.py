"""Physical-plan checks: pushed-down scans, one parse and no Python or Cartesian steps where none belong."""

from driftline.jobs import logs, text
from driftline.operators import daily, requests
from driftline.sources.tables import read_messages, table_path
from driftline.streaming import progress


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_with_pruned_scan(spark, sf001):
    plan = _plan(logs.window_caller_worker_stats(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [In(service" in plan
    assert "key:" not in plan.split("ReadSchema: ")[1].split("\n")[0]
    assert plan.count("map_from_entries") == 1


def test_request_typing_is_small_enough_to_be_compiled(spark, sf001):
    # The JVM interprets methods of more than 8,000 bytes for ever.
    lines = requests.parsed_lines(read_messages(spark, table_path(sf001, "log_messages"))).localCheckpoint()
    spans = requests.type_fields(lines)._jdf.queryExecution().debug().codegenToSeq()
    assert spans.size() and all(spans.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(spans.size()))


def test_daily_levels_repeat_the_counts_and_not_the_requests(spark, sf001):
    lines = requests.sorted_lines(read_messages(spark, table_path(sf001, "log_messages"))).localCheckpoint()
    below = _plan(daily.daily_outcome_rollup(lines)).split("Expand", 1)[1]
    assert "HashAggregate" in below


def test_offset_ranges_move_the_messages_once(spark, sf001):
    # The other exchange moves the few runs that were found.
    ranges = progress.message_ranges(read_messages(spark, table_path(sf001, "log_messages")))
    assert _plan(ranges).count("Exchange hashpartitioning") == 2


def test_write_shards_partitions_by_shard(spark, scratch):
    from driftline.operators.geo import shard_assignment
    from driftline.sinks.tables import write_shards

    ids = spark.range(0, 200).selectExpr("id * 400000 AS id")
    write_shards(shard_assignment(ids), scratch + "/shards", "range_shard")
    back = spark.read.parquet(scratch + "/shards")
    assert back.count() == 200 and back.select("range_shard").distinct().count() == 16
