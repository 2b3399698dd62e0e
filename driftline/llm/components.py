"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.common import work_table


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: links move towards the smallest neighbour without joining components."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .distinct())
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    pairs = moved.unionByName(least.withColumnRenamed("m", "v"))
    return pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes of ``links`` (u, v) that are not their component's smallest.

    Every step writes its links to the shared work folder; the number of steps grows with the logarithm of the
    number of nodes.  No component is ever gathered in one place.
    """
    state = None
    while True:
        links = work_table(_stars(links), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
