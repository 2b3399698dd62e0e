"""Sinks whose re-run for the same batch id changes nothing.

Each micro-batch writes into its own ``batch_id=N`` folder with overwrite, so
a batch replayed after a failure replaces its earlier attempt instead of
adding to it.  Readers see the union of all batch folders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.grouping import latest_per_key
from driftline.functions.timefn import utc_text


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Overwrite the folder of one batch id."""
    df.write.mode("overwrite").parquet(posixpath.join(target, f"batch_id={int(batch_id)}"))


def read_batches(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """All batch folders of a sink as one table (with its ``batch_id`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)


def has_batches(spark: SparkSession, target: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def merge_counters(deltas: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Sum per-batch counter deltas into absolute values (a partial-aggregating sum)."""
    return deltas.groupBy(*keys).agg(F.sum(value).alias(value))


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to a parquet table and return the whole table.

    A failed append leaves no rows.  One that is run again after it finished adds its rows again, so readers
    of such a table drop copies by its key.
    """
    df.write.mode("append").parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)


def counter_key(cols: list[str]) -> F.Column:
    r"""A flat text key for exporting a counter to a key-value store.

    Parts are joined by ``|``; inside a part, ``\`` and ``|`` are escaped by ``\``, and null is ``\N``, so that
    two counters never share a key.
    """
    def part(c):
        escaped = F.replace(F.replace(F.col(c).cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
        return F.coalesce(escaped, F.lit("\\N"))

    return F.concat_ws("|", *[part(c) for c in cols])


def message_id(kind: F.Column, source_key: F.Column) -> F.Column:
    """Stable id of an outbox message: the same kind and source give the same id on every run."""
    return F.sha2(F.concat_ws("\u0001", kind, source_key), 256)


def outbox_rows(kind: str, source_key: F.Column, body: F.Column) -> list[F.Column]:
    k = F.lit(kind)
    return [k.alias("kind"), source_key.alias("source_key"), message_id(k, source_key).alias("message_id"),
            body.alias("body")]


def position_key() -> F.Column:
    return F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def alarm_key(service="service", key="alarm_key", start="from_time") -> F.Column:
    return F.concat_ws("|", F.col(service), F.coalesce(F.col(key), F.lit("")), utc_text(F.col(start)))


def write_outbox(df: DataFrame, target: str, batch_id: int) -> None:
    """Append outbox messages of one batch; readers dedupe by message id."""
    write_batch(df, target, batch_id)


def read_outbox(spark: SparkSession, target: str) -> DataFrame:
    """Each message id once, with the body of the last batch that wrote it."""
    latest = latest_per_key(read_batches(spark, target), ["message_id"], ["batch_id"])
    return latest.select("kind", "source_key", "message_id", "body")


def deliver(outbox: DataFrame, sender, delivered: DataFrame | None = None) -> DataFrame:
    """Hand undelivered messages to ``sender`` batch by batch; returns the ids it confirms.

    ``sender(batch)`` runs on the executors with a pandas DataFrame of
    messages and returns the ids it sent, so one client serves a whole
    partition.  Ids already in ``delivered`` are skipped.  Delivery is at
    least once; a receiver dedupes by ``message_id``.
    """
    import pandas as pd

    todo = outbox if delivered is None else outbox.join(delivered.select("message_id"), "message_id", "left_anti")

    def send(batches):
        for batch in batches:
            yield pd.DataFrame({"message_id": pd.Series(list(sender(batch)), dtype="object")})

    return todo.mapInPandas(send, "message_id string")


def write_snapshot(df: DataFrame, target_root: str, version: int) -> str:
    """Write a new snapshot folder of a mutable table; readers switch to it, nothing is overwritten."""
    path = posixpath.join(target_root, f"snapshot={int(version)}")
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, target_root: str, below: int | None = None) -> int | None:
    """The version of the newest finished snapshot (under ``below``, if given), or None."""
    if not has_batches(spark, target_root):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    for version in sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("snapshot=")), reverse=True):
        done = jvm.org.apache.hadoop.fs.Path(posixpath.join(target_root, f"snapshot={version}"), "_SUCCESS")
        if (below is None or version < below) and fs.exists(done):
            return version
    return None


def latest_snapshot(spark: SparkSession, target_root: str, below: int | None = None) -> DataFrame | None:
    """The newest finished snapshot (with a version under ``below``, if given), or None."""
    version = latest_version(spark, target_root, below)
    return None if version is None else spark.read.parquet(posixpath.join(target_root, f"snapshot={version}"))


def read_revised(spark: SparkSession, target: str, part: str, below: int | None = None) -> DataFrame | None:
    """A table written by :func:`write_revised`: each part in its newest version (under ``below``, if given), or None."""
    if not has_batches(spark, target):
        return None
    rows = spark.read.parquet(target)
    if below is not None:
        rows = rows.where(F.col("version") < below)
    newest = rows.groupBy(part).agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), [part, "version"]).drop("version")


def write_revised(df: DataFrame, target: str, keys: list[str], part: str, batch_id: int) -> None:
    """Insert or replace rows by ``keys``: only the parts (values of the column ``part``) that ``df`` touches are rewritten.

    Readers see one row per key.  A batch that is run again replaces its earlier version.
    """
    if df.isEmpty():
        return
    old = read_revised(df.sparkSession, target, part, batch_id)
    if old is not None:
        touched = F.broadcast(df.select(part).distinct())
        df = old.join(touched, part, "left_semi").join(df, keys, "left_anti").unionByName(df)
    df.write.mode("overwrite").partitionBy(part).parquet(posixpath.join(target, f"version={int(batch_id)}"))


def write_shards(df: DataFrame, target: str, shard_col: str, tasks_per_shard: int = 16) -> None:
    """Write rows into one folder per shard (``shard_col=N``), so each shard database loads its own part."""
    slices = F.pmod(F.xxhash64(*df.columns), F.lit(tasks_per_shard))
    df.repartition(shard_col, slices).write.mode("overwrite").partitionBy(shard_col).parquet(target)


def _latest_compaction(spark: SparkSession, target: str, below: int | None = None) -> int | None:
    root = target.rstrip("/") + "_compacted"
    if not has_batches(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [st.getPath().getName() for st in fs.listStatus(path)
            if st.getPath().getName().startswith("through=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    versions = [int(n.split("=", 1)[1]) for n in done]
    return max((v for v in versions if below is None or v < below), default=None)


def read_merged(spark: SparkSession, target: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per-batch deltas summed per key, reading the latest compaction plus only the batches after it."""
    through = _latest_compaction(spark, target)
    deltas = read_batches(spark, target)
    if through is not None:
        base = spark.read.parquet(posixpath.join(target.rstrip("/") + "_compacted", f"through={through}"))
        deltas = deltas.where(F.col("batch_id") > through).drop("batch_id").unionByName(base)
    return deltas.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def compact_deltas(spark: SparkSession, target: str, keys: list[str], values: list[str], through_batch: int) -> str:
    """Sum all deltas up to ``through_batch`` into one new table that :func:`read_merged` starts from.

    Nothing is deleted: later reads skip the batch folders the compaction covers, and a compaction
    interrupted before it finished (no success marker) is ignored.
    """
    through = _latest_compaction(spark, target, through_batch)
    deltas = read_batches(spark, target).where(F.col("batch_id") <= through_batch)
    if through is not None:
        base = spark.read.parquet(posixpath.join(target.rstrip("/") + "_compacted", f"through={through}"))
        deltas = deltas.where(F.col("batch_id") > through).drop("batch_id").unionByName(base)
    else:
        deltas = deltas.drop("batch_id")
    out = posixpath.join(target.rstrip("/") + "_compacted", f"through={int(through_batch)}")
    deltas.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]).write.mode("overwrite").parquet(out)
    return out


def read_latest(spark: SparkSession, target: str, keys: list[str], order: list[str], below: int | None = None) -> DataFrame:
    """A table of upserts written batch by batch: each key's row with the greatest ``order``.

    Reading starts from the last merged table (see :func:`merge_latest`; one ``below`` that batch, if given) and adds only
    the batches after it.
    """
    merged = target.rstrip("/") + "_merged"
    version = latest_version(spark, merged, below)
    rows = read_batches(spark, target)
    if version is None:
        rows = rows.drop("batch_id")
    else:
        rows = rows.where(F.col("batch_id") > version).drop("batch_id").unionByName(
            spark.read.parquet(posixpath.join(merged, f"snapshot={version}")))
    return latest_per_key(rows, keys, order)


def merge_latest(spark: SparkSession, target: str, keys: list[str], order: list[str], through_batch: int) -> None:
    """Fold all upserts up to ``through_batch``, the newest batch, into one table that later reads start from."""
    read_latest(spark, target, keys, order, through_batch).write.mode("overwrite").parquet(
        posixpath.join(target.rstrip("/") + "_merged", f"snapshot={int(through_batch)}"))
