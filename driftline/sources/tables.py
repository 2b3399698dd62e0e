"""Table and message-topic readers with declared schemas.

A message is one record of a log topic: ``(service, key, value, topic,
partition, offset, arrival_ts)``.  The same schema is used for archived topics
(parquet folders), for file streams and for Kafka, so batch and streaming jobs
share every operator downstream.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

MESSAGE_SCHEMA = StructType([
    StructField("service", StringType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("arrival_ts", TimestampType()),
])

MESSAGE_KEY = ["topic", "partition", "offset"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Archived messages of any number of topics, read with the declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_path(path: str) -> str:
    """The file stream source lists folders; a single archived file is read through a glob."""
    return path if path.endswith("/") or not path.endswith(".parquet") else path + "*"


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Messages as an unbounded stream of parquet files with the declared schema.

    A micro-batch takes whole files, up to a number of them or, without one, up to a number of bytes.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(stream_path(path))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages from Kafka in the same schema; ``service`` is the topic name without ``_log``.

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's per-partition JSON,
    for instance one built by :func:`driftline.sources.offsets.starting_offsets_json`.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.regexp_replace("topic", "_log$", "").alias("service"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_ts"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: redelivered copies are identical rows."""
    return df.dropDuplicates(MESSAGE_KEY)


def read_log_topic(spark: SparkSession, path: str, topic: str, start: str = "earliest") -> DataFrame:
    """One topic of an archive as message rows, each message once.

    ``start='latest'`` begins after the last retained message, so on a finished
    archive it yields no rows; values are passed through unparsed.
    """
    msgs = read_messages(spark, path).where(F.col("topic") == F.lit(topic))
    if start == "latest":
        msgs = msgs.where(F.lit(False))
    elif start != "earliest":
        raise ValueError(f"unknown start position {start!r}")
    return distinct_messages(msgs).select(*MESSAGE_SCHEMA.fieldNames())
