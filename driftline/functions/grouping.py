"""Skew-safe grouping helpers: latest row per key, top-k per group, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest estimated size of a join side that is broadcast; larger sides are joined by shuffle
# (and adaptive execution may still broadcast them once their real size is known).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one partial-aggregating max.

    A hot key is reduced map-side, so no task ever holds a whole group.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order], F.struct(*payload).alias("_row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best._row.*")


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    salt_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows per group by ``order``, with ranks 1..k.

    Each group is first cut into ``salt_buckets`` hash slices, each slice keeps
    its own first ``k``, and the final ranking sees at most ``salt_buckets * k``
    rows per group.  The result is exact; a hot group is spread over many tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pre = (df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1))
           .where(F.col("_r") <= k).drop("_r", "_salt"))
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is at most ``max_bytes``.

    Otherwise the join stays a shuffle join, which adaptive execution can
    still turn into a broadcast join once the real size of the side is known.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on equal ``keys`` where nulls equal each other; the result keeps the left side's keys."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def positions_in_groups(df: DataFrame, keys: list[str], order: list[str], pos_col: str = "_pos") -> DataFrame:
    """0-based position of each row inside its ``keys`` group under the total order ``order``.

    Rows are range-sorted globally, so a hot group spans many tasks; each task
    numbers its rows, and a small (task, group) count table turned into
    running sums gives every task its starting position.  The sorted table is
    checkpointed first so that both uses see one numbering.
    """
    from driftline.session import work_root

    work_root(df.sparkSession)
    numbered = (df.orderBy(*keys, *order)
                .withColumn("_task", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint())
    per_task = numbered.groupBy(*keys, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_task") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    out = numbered.join(broadcast_if_small(starts), [*keys, "_task"])
    return (out.withColumn(pos_col, F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_task", "_row", "_first", "_before"))
