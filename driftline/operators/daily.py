"""Daily counters per service, group, endpoint and host, and block timing statistics.

Days are log days (UTC date of the logged time); a request without a readable
time stays out.  All levels come from one grouping-sets aggregate, so the
three outcome levels cost one shuffle of partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.plans.profiles import by_service, services_where
from driftline.functions.grouping import positions_in_groups
from driftline.operators.requests import event_time

BAND_EDGES = (1000.0, 5000.0)
DEFAULT_HOST_SUFFIX = ".node.example.internal"


def success(status: Column) -> Column:
    return F.coalesce(status == F.lit("1"), F.lit(False))


def failure(service: Column, status: Column) -> Column:
    """Daily failure: any non-success by default; only 0 or absent, or only 0, where the profile says so."""
    def rule(p):
        if p.daily_failures == "zero":
            return F.coalesce(status == F.lit("0"), F.lit(False))
        if p.daily_failures == "zero_or_null":
            return status.isNull() | F.coalesce(status == F.lit("0"), F.lit(False))
        return status.isNull() | F.coalesce(status != F.lit("1"), F.lit(False))

    return by_service(service, rule, None)


def dated(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("event_ts").isNotNull())


def _outcome_aggs():
    return [F.count_if(success(F.col("status"))).alias("success_num"),
            F.count_if(failure(F.col("service"), F.col("status"))).alias("fail_num")]


def group_name() -> Column:
    """The daily group level: the worker, or the caller where the profile groups by caller."""
    return by_service(F.col("service"), lambda p: F.col("caller") if p.daily_group == "caller" else F.col("worker"),
                      F.col("worker"))


def daily_service_outcomes(requests: DataFrame) -> DataFrame:
    return dated(requests).groupBy("service", "day").agg(*_outcome_aggs())


def daily_worker_outcomes(requests: DataFrame) -> DataFrame:
    return (dated(requests).withColumn("group_name", group_name())
            .groupBy("service", "day", "group_name").agg(*_outcome_aggs()))


def daily_endpoint_outcomes(requests: DataFrame) -> DataFrame:
    return dated(requests).groupBy("service", "day", "worker", "controller", "method").agg(*_outcome_aggs())


def daily_outcome_rollup(requests: DataFrame) -> DataFrame:
    """Service, group and endpoint levels in one grouping-sets pass over the counts of each endpoint.

    The requests are counted once, so that the three levels repeat only those few counts.  ``grouping_id`` tells a roll-up null from a real null controller or method.
    """
    base = dated(requests).select(
        "service", "day", group_name().alias("group_name"), "worker", "controller", "method", "status").groupBy(
        "service", "day", "group_name", "worker", "controller", "method").agg(*_outcome_aggs())
    sets = [[F.col("service"), F.col("day")],
            [F.col("service"), F.col("day"), F.col("group_name")],
            [F.col("service"), F.col("day"), F.col("worker"), F.col("controller"), F.col("method")]]
    agg = (base.groupingSets(sets, "service", "day", "group_name", "worker", "controller", "method")
           .agg(F.grouping_id().alias("_gid"),
                F.sum("success_num").alias("success_num"), F.sum("fail_num").alias("fail_num")))
    level = (F.when(F.col("_gid") == 15, F.lit("service"))
             .when(F.col("_gid") == 7, F.lit("worker")).otherwise(F.lit("endpoint")))
    worker = F.when(F.col("_gid") == 7, F.col("group_name")).otherwise(F.col("worker"))
    return agg.select(level.alias("level"), "service", "day", worker.alias("worker"), "controller", "method",
                      "success_num", "fail_num")


def band_counts(latency: Column, edges=BAND_EDGES) -> list[Column]:
    """Counts in ``[0, e1)``, ``[e1, e2)`` and everything else, negatives included."""
    lo, hi = edges
    fast = (latency >= 0) & (latency < lo)
    mid = (latency >= lo) & (latency < hi)
    return [F.count_if(fast).alias("band_fast"), F.count_if(mid).alias("band_mid"),
            F.count_if(~fast & ~mid).alias("band_slow")]


def daily_latency_bands(requests: DataFrame, edges=BAND_EDGES) -> DataFrame:
    return (dated(requests).groupBy("service", "day", "worker", "controller", "method")
            .agg(*band_counts(F.col("latency_ms"), edges)))


def daily_latency_percentiles(requests: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact latency percentiles per service, day and worker: the value at position ceil(p * requests).

    Requests are first counted per distinct latency, so a busy worker is reduced before its values are put in order.
    """
    keys = ["service", "day", "worker"]
    counts = dated(requests).groupBy(*keys, "latency_ms").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counts.withColumn("_upto", F.sum("_n").over(group.orderBy("latency_ms"))).withColumn(
        "_all", F.sum("_n").over(group))
    return placed.groupBy(*keys).agg(F.max("_all").alias("requests"), *[
        F.min(F.when(100 * F.col("_upto") >= p * F.col("_all"), F.col("latency_ms"))).alias(f"p{p}_ms") for p in percents])


def daily_host_load(requests: DataFrame, host_suffix: str = DEFAULT_HOST_SUFFIX) -> DataFrame:
    """Requests per known host for the services that count hosts; unknown hosts are not counted."""
    services = services_where(lambda p: p.counts_hosts)
    known = F.col("host").endswith(host_suffix)
    return (dated(requests).where(F.col("service").isin(*services) & known)
            .groupBy("service", "day", "host").agg(F.count(F.lit(1)).alias("requests")))


def daily_service_health(requests: DataFrame, incidents: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per service and day: requests, failures, slow calls, incidents and alarm windows.

    The three inputs are aggregated to (service, day) before they meet, so the
    joins are between small, equally keyed tables.
    """
    from driftline.functions.timefn import utc_day
    base = dated(requests).groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(failure(F.col("service"), F.col("status"))).alias("fail_num"),
        F.count_if(F.col("slow")).alias("slow_num"))
    inc = (incidents.where(F.col("event_ts").isNotNull()).groupBy("service", utc_day(F.col("event_ts")).alias("day"))
           .agg(F.count(F.lit(1)).alias("incidents")))
    alm = (alarms.groupBy("service", utc_day(F.col("from_time")).alias("day"))
           .agg(F.count(F.lit(1)).alias("alarm_windows")))
    out = base.join(inc, ["service", "day"], "left").join(alm, ["service", "day"], "left")
    return out.select("service", "day", "requests", "fail_num",
                      (F.col("fail_num") / F.col("requests")).alias("fail_rate"), "slow_num",
                      F.coalesce("incidents", F.lit(0)).alias("incidents"),
                      F.coalesce("alarm_windows", F.lit(0)).alias("alarm_windows"))


def hourly_worker_baselines(requests: DataFrame, past_hours: int = 168) -> DataFrame:
    """Each worker's hourly latency and failure rate beside the medians of its hours in the ``past_hours`` before.

    Hours without requests do not count.  The window reads hourly rows, not requests, so a busy worker costs no more.
    """
    hour = F.floor(F.unix_seconds("event_ts") / 3600)
    hours = (requests.where(F.col("event_ts").isNotNull()).groupBy("service", "worker", hour.alias("_hour"))
             .agg(F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("mean_ms"),
                  (F.count_if("failed") / F.count(F.lit(1))).alias("fail_rate")))
    past = Window.partitionBy("service", "worker").orderBy("_hour").rangeBetween(-past_hours, -1)
    return hours.select(
        "service", "worker", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"), "requests", "mean_ms", "fail_rate",
        F.count(F.lit(1)).over(past).alias("baseline_hours"), F.percentile("mean_ms", 0.5).over(past).alias("baseline_ms"),
        F.percentile("fail_rate", 0.5).over(past).alias("baseline_fail_rate"))


def call_timing_stats(requests: DataFrame, block: int = 10_000) -> DataFrame:
    """Latency statistics and call rate per service, worker and block of ``block`` consecutive calls.

    Positions inside a (service, worker) group need a total order, and one
    worker may carry a large share of all calls.  So the calls are globally
    numbered without sending a whole group to one task (see
    :func:`positions_in_groups`), and blocks are then ordinary partial
    aggregates.
    """
    calls = requests.select("service", "worker", "topic", "partition", "offset", "latency_ms",
                            event_time().alias("_t"))
    pos = positions_in_groups(calls, ["service", "worker"], ["_t", "topic", "partition", "offset"])
    blocks = pos.withColumn("block_no", F.floor(F.col("_pos") / block).cast("bigint"))
    agg = blocks.groupBy("service", "worker", "block_no").agg(
        F.count(F.lit(1)).alias("calls"), F.min("latency_ms").alias("min_ms"), F.max("latency_ms").alias("max_ms"),
        F.avg("latency_ms").alias("mean_ms"), F.min("_t").alias("first_ts"), F.max("_t").alias("last_ts"))
    span = F.unix_micros(F.col("last_ts")) - F.unix_micros(F.col("first_ts"))
    rate = F.when(span > 0, F.col("calls") / (span / F.lit(1_000_000.0)))
    return agg.select("service", "worker", "block_no", "calls", "min_ms", "max_ms", "mean_ms", "first_ts",
                      "last_ts", rate.alias("calls_per_second"))
