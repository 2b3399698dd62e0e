"""Starting, finishing and flushing streaming queries.

Streams read messages with the declared schema, drop redeliveries by the
ranges of offsets already read, and either hand each micro-batch to idempotent sinks or keep a
Spark-managed windowed aggregate.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sinks import tables as sinks
from driftline.sources.tables import MESSAGE_KEY
from driftline.streaming.progress import merge_ranges, message_ranges, unseen


def each_once(handler, progress: str):
    """``handler`` for batches without the messages that this or an earlier batch has had already.

    The ranges of offsets read so far are a snapshot per batch under ``progress``; what each batch read, as ranges with row
    counts, is the table ``progress``/read.  A batch that is run again starts from the ranges before it.
    """
    ranges, read = sub(progress, "ranges"), sub(progress, "read")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = sinks.latest_snapshot(spark, ranges, batch_id)
        sinks.write_batch(message_ranges(batch), read, batch_id)
        now = spark.read.parquet(sub(read, f"batch_id={batch_id}"))
        all_read = now if seen is None else merge_ranges(seen.unionByName(now))
        all_read.coalesce(1).write.mode("overwrite").parquet(sub(ranges, f"snapshot={batch_id}"))
        fresh = batch if seen is None else unseen(batch, seen)
        handler(fresh.dropDuplicates(MESSAGE_KEY), batch_id)

    return handle


def read_progress(spark: SparkSession, progress: str) -> DataFrame:
    """All ranges of offsets read so far, from a stream's ``progress`` folder."""
    return sinks.latest_snapshot(spark, sub(progress, "ranges"))


def run_batches(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None, name: str | None = None,
                progress: str | None = None):
    """Run ``handler(batch_df, batch_id)`` for each micro-batch; by default until the input is drained.

    Progress lives in ``checkpoint``, so a restarted job continues after the
    last committed batch and re-runs at most the batch that was in flight.
    With a ``progress`` folder, redelivered messages are left out (see :func:`each_once`).
    """
    if progress:
        handler = each_once(handler, progress)

    def non_empty(batch: DataFrame, batch_id: int) -> None:
        # Batches run only to advance the watermark carry no rows and need no writes.
        if not batch.isEmpty():
            handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(non_empty).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if "availableNow" in (trigger or {"availableNow": True}):
        query.awaitTermination()
    return query


def run_to_files(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                 trigger: dict | None = None):
    """Write a stream to parquet files with the file sink's exactly-once log."""
    query = (stream.writeStream.outputMode(output_mode).format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    if "availableNow" in (trigger or {"availableNow": True}):
        query.awaitTermination()
    return query


def state_rows(spark: SparkSession, checkpoint: str, key_field: str = "window") -> DataFrame | None:
    """Rows held in the state of the stateful operator whose key has ``key_field``.

    For an event-time aggregate these are the windows the watermark has not
    closed yet; reading them is how a finished stream flushes its last windows.
    """
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    for op in meta:
        st = spark.read.format("statestore").option("operatorId", op["operatorId"]).load(checkpoint)
        if key_field in st.schema["key"].dataType.fieldNames():
            return st
    return None


def sub(root: str, name: str) -> str:
    return posixpath.join(root, name)
