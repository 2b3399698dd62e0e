"""Which offsets of each topic partition a stream has read, kept as ranges.

Offsets are read in runs, so the ranges grow with the gaps between messages and not with the messages.  They tell
redeliveries from new messages in whatever order a topic is read, and show which messages never came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.sources.tables import MESSAGE_KEY

PARTITION = ["topic", "partition"]
SLICE = 100_000  # offsets whose order one task looks at


def message_ranges(messages: DataFrame) -> DataFrame:
    """(topic, partition, from_offset, until_offset, messages): the runs of consecutive offsets, with their row counts.

    Runs are found inside slices of offsets first, so a busy partition is spread over many tasks.  Copies share their rank,
    so the messages are moved and put in order only once.
    """
    rows = messages.select(*MESSAGE_KEY, F.floor(F.col("offset") / SLICE).alias("_slice"))
    nth = F.dense_rank().over(Window.partitionBy(*PARTITION, "_slice").orderBy("offset"))
    runs = rows.withColumn("_run", F.col("offset") - nth).groupBy(*PARTITION, "_slice", "_run").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("messages"))
    return merge_ranges(runs)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets as ranges that neither touch nor overlap, with the row counts of each summed."""
    order = Window.partitionBy(*PARTITION).orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("from_offset") <= reached, 0).otherwise(1)
    return (ranges.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order))
            .groupBy(*PARTITION, "_run").agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
                                             F.sum("messages").alias("messages")).drop("_run"))


def unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``messages`` whose offsets lie in none of the ``ranges``.

    Only ranges that reach into slices of offsets that the messages have are looked at, and each message meets those of
    its own slice.
    """
    sliced = messages.withColumn("_slice", F.floor(F.col("offset") / SLICE))
    near = (sliced.select(*PARTITION, "_slice").distinct().join(broadcast_if_small(ranges), PARTITION)
            .where((F.col("from_offset") < (F.col("_slice") + 1) * SLICE) & (F.col("until_offset") > F.col("_slice") * SLICE))
            .select(*[F.col(c).alias(f"_{c}") for c in PARTITION], F.col("_slice").alias("_at"), "from_offset", "until_offset"))
    same = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (F.col("_slice") == F.col("_at"))
            & (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
    return sliced.join(near, same, "left_anti").drop("_slice")


def consumed_ranges(ranges: DataFrame) -> DataFrame:
    """Each range read, with its redelivered rows and the number of offsets missing before it."""
    before = F.lag("until_offset").over(Window.partitionBy(*PARTITION).orderBy("from_offset"))
    return ranges.select(*PARTITION, "from_offset", "until_offset",
                         (F.col("messages") - (F.col("until_offset") - F.col("from_offset"))).alias("redelivered"),
                         (F.col("from_offset") - before).alias("missing_before"))
