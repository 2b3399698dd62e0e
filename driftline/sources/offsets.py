"""Consumer offsets: replay from saved positions and per-partition offset audits."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.sources.tables import MESSAGE_KEY


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """How many retained messages each group has yet to read, per partition of the topics it follows.

    A saved offset below the earliest retained message is ``expired``: messages may be lost, and all that are left
    are unread.  Saved offsets are one row per group and partition, so they meet the messages in a broadcast join
    after a size check.
    """
    saved = offsets.groupBy("group_id", "topic", "partition").agg(F.max("offset").alias("saved_offset"))
    held = messages.select(*MESSAGE_KEY).distinct()
    ranges = held.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("_all"))
    ahead = (held.join(broadcast_if_small(saved), ["topic", "partition"])
             .groupBy("group_id", "topic", "partition").agg(F.count_if(F.col("offset") >= F.col("saved_offset")).alias("_left")))
    rows = (ranges.join(saved.select("group_id", "topic").distinct(), "topic")
            .join(saved, ["group_id", "topic", "partition"], "left").join(ahead, ["group_id", "topic", "partition"], "left"))
    status = (F.when(F.col("saved_offset").isNull(), "unsaved")
              .when(F.col("saved_offset") < F.col("earliest_offset"), "expired")
              .when(F.col("saved_offset") > F.col("end_offset"), "ahead").otherwise("current"))
    return rows.withColumn("status", status).select(
        "group_id", "topic", "partition", "saved_offset", "earliest_offset", "end_offset", "status",
        F.when(F.col("status").isin("unsaved", "expired"), F.col("_all")).otherwise(F.col("_left")).alias("lag"))


def replay_from_offsets(messages: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Messages at or after each partition's saved offset, each message once.

    Every retained offset is at least the partition's earliest one, so a
    saved offset older than the earliest message keeps the whole partition
    and a partition without a saved offset starts at its earliest message:
    the rule needs no pass over the messages to find the earliest offsets.
    The saved offsets (one row per group and partition) are broadcast after
    a size check.
    """
    saved = (offsets.where(F.col("group_id") == F.lit(group_id))
             .groupBy("topic", "partition").agg(F.max("offset").alias("_saved")))
    kept = (messages.join(broadcast_if_small(saved), ["topic", "partition"], "left")
            .where(F.col("_saved").isNull() | (F.col("offset") >= F.col("_saved"))))
    return kept.dropDuplicates(MESSAGE_KEY).select("topic", "partition", "offset", "service", "value", "arrival_ts")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Row count and ``[from, until)`` offsets per topic partition; a redelivery counts once."""
    distinct = messages.select(*MESSAGE_KEY).distinct()
    return distinct.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"))


def next_offsets(messages: DataFrame, group_id: str) -> DataFrame:
    """Rows to save after a batch: the next offset to read per topic partition."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset")) \
        .select(F.lit(group_id).alias("group_id"), "topic", "partition", "offset",
                F.current_timestamp().alias("saved_at"))


def starting_offsets_json(rows) -> str:
    """Kafka ``startingOffsets`` JSON from collected ``(topic, partition, offset)`` start rows.

    The start table has one row per topic partition, so collecting it is bounded
    by the partition count of the subscribed topics.
    """
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start"])
    return json.dumps(spec, sort_keys=True)
