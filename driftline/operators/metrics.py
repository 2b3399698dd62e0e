"""Windowed traffic, latency and failure statistics.

Every series is one hash aggregation with partial (map-side) and final phases
keyed by service, window and the series' key columns; the partial phase makes
hot callers or workers harmless.  Windows are epoch-aligned tumbling windows
placed by event time (the logged time, else the arrival time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.timefn import plus_seconds, window_start
from driftline.operators.requests import event_time

WINDOW_SECONDS = 300


def with_window(requests: DataFrame, seconds: int = WINDOW_SECONDS, time_col=None) -> DataFrame:
    ts = event_time() if time_col is None else F.col(time_col)
    return requests.withColumn("from_time", window_start(ts, seconds))


def _close(df: DataFrame, seconds: int) -> DataFrame:
    return df.withColumn("end_time", plus_seconds(F.col("from_time"), seconds))


def window_sums(requests: DataFrame, by: list[str], seconds: int = WINDOW_SECONDS, time_col=None) -> DataFrame:
    """Count, latency sum and failure / slow counts per ``by`` and window: the mergeable form."""
    return (with_window(requests, seconds, time_col)
            .groupBy(*by, "from_time")
            .agg(F.count(F.lit(1)).alias("total_num"),
                 F.sum("latency_ms").alias("total_use_time"),
                 F.count_if(F.col("failed")).alias("failed_num"),
                 F.count_if(F.col("slow")).alias("slow_num")))


def window_traffic(requests: DataFrame, seconds: int = WINDOW_SECONDS, time_col=None) -> DataFrame:
    """Requests and total latency per service and window."""
    agg = (with_window(requests, seconds, time_col).groupBy("service", "from_time")
           .agg(F.count(F.lit(1)).alias("total_num"), F.sum("latency_ms").alias("total_use_time")))
    return _close(agg, seconds).select("service", "from_time", "end_time", "total_num", "total_use_time")


def stats_from_sums(sums: DataFrame, by: list[str], seconds: int = WINDOW_SECONDS,
                    with_fail_rate: bool = True) -> DataFrame:
    """Mean latency and failure rate from (total_num, total_use_time, failed_num) sums."""
    cols = [*by, "from_time", "end_time", "total_num",
            (F.col("total_use_time") / F.col("total_num")).alias("avg_response_time")]
    if with_fail_rate:
        cols.append((F.col("failed_num") / F.col("total_num")).alias("fail_rate"))
    return _close(sums, seconds).select(*cols)


def interval_stats(requests: DataFrame, by: list[str], seconds: int = WINDOW_SECONDS,
                   with_fail_rate: bool = True) -> DataFrame:
    """Per ``by`` and window: ``total_num``, ``avg_response_time`` and ``fail_rate``."""
    agg = (with_window(requests, seconds).groupBy(*by, "from_time")
           .agg(F.count(F.lit(1)).alias("total_num"), F.sum("latency_ms").alias("total_use_time"),
                F.count_if(F.col("failed")).alias("failed_num")))
    return stats_from_sums(agg, by, seconds, with_fail_rate)


def window_caller_worker_stats(requests: DataFrame) -> DataFrame:
    return interval_stats(requests, ["service", "caller", "worker"])


def window_worker_stats(requests: DataFrame) -> DataFrame:
    return interval_stats(requests, ["service", "worker"])


def window_caller_latency(requests: DataFrame, service: str = "tob") -> DataFrame:
    """Mean latency per (already collapsed) caller and worker, without failure rate."""
    one = requests.where(F.col("service") == F.lit(service))
    return interval_stats(one, ["caller", "worker"], with_fail_rate=False)


def join_window_metrics(requests: DataFrame) -> DataFrame:
    """Traffic, failure and slow-call series computed apart, then equi-joined on service and window.

    The three aggregates read the same scan; each is keyed by (service,
    from_time), so the inner joins are sort-merge joins on co-partitioned
    inputs and add no shuffle beyond the aggregates' own.
    """
    win = with_window(requests)
    traffic = win.groupBy("service", "from_time").agg(
        F.count(F.lit(1)).alias("total_num"), F.sum("latency_ms").alias("total_use_time"))
    failures = win.groupBy("service", "from_time").agg(F.count_if(F.col("failed")).alias("failed_num"))
    slow = win.groupBy("service", "from_time").agg(F.count_if(F.col("slow")).alias("slow_num"))
    joined = traffic.join(failures, ["service", "from_time"], "inner").join(slow, ["service", "from_time"], "inner")
    return _close(joined, WINDOW_SECONDS).select(
        "service", "from_time", "end_time", "total_num", "total_use_time", "failed_num", "slow_num")


def arrival_time_windows(requests: DataFrame) -> DataFrame:
    """Traffic per service in windows of arrival time rather than logged time."""
    return window_traffic(requests, WINDOW_SECONDS, time_col="arrival_ts")
