"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.llm.common import WORD, work_table

# Rates and offsets are whole multiples of 1/UNIT, so that running sums are exact.
UNIT = 1 << 24
BUCKET_ROWS = 20_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source, from rows of (source, n_docs, source_size).

    The sources, by code point with null last, get ``weights`` in turn and share ``share`` times all words.  No
    target exceeds ``most`` times its source; what is above is shared again by weight.  Sources fill up in the order
    of size / weight, so the sources at their limit are those before the first whose share fits.
    The input has one row per source, so ordering it in one place is cheap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    whole = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    return (sizes
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
            .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_total", F.sum("source_size").over(whole) * F.lit(float(share)))
            .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                        / F.sum("_weight").over(after))
            .withColumn("_fits", F.col("_level") * F.col("_weight") <= F.col("_limit"))
            .withColumn("_level", F.min(F.when(F.col("_fits"), F.struct(F.col("_limit") / F.col("_weight"), "_level")))
                        .over(whole)["_level"])
            .withColumn("target", F.when(F.col("_level").isNull(), F.col("_limit"))
                        .otherwise(F.least("_limit", F.col("_level") * F.col("_weight"))))
            .select("source", "n_docs", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17, keep_text: bool = True) -> DataFrame:
    """How often the mix takes each document: ``docs`` with size, source_size, target, copies and taken.

    Every document of a source is expected ``target / source_size`` times.  The running sum of expected copies within
    the source, plus one random offset, gives a document one copy for each whole number it passes, so counts hold
    within one copy.  Documents run in hashed buckets, by size inside a bucket, which keeps taken words close to the
    target; a bucket's start comes from the row counts of the buckets before it, so no task sorts a whole source.
    Texts are moved once, into these buckets, or not at all with ``keep_text=False``, which leaves them out.

    Null or blank texts have size 0 and take no words; null sources form one source; equal rows differ by at most one
    copy; an empty table gives an empty one.  Columns of ``docs`` named like the new ones are replaced.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    sized = docs.withColumns({"size": word_count(), "_order": order, "_tie": F.xxhash64("text")})
    small = work_table(sized.drop("text") if not keep_text else sized.select("source", "size", "_order"), "sizes")
    sized = sized if keep_text else small
    totals = small.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    targets = (source_targets(totals, weights, share, most)
               .withColumn("_buckets", F.ceil(F.col("n_docs") / BUCKET_ROWS))
               .withColumn("_rate", F.when(F.col("source_size") > 0,
                                           F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0))
               .withColumn("_offset", F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNIT)))
               .withColumnRenamed("source", "_source").drop("n_docs"))
    targets = broadcast_if_small(work_table(targets, "targets"))
    place = lambda rows: (rows.drop("source_size", "target", "copies", "taken")
                          .join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
                          .withColumn("_bucket", F.pmod("_order", "_buckets")))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (place(small).groupBy("_source", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"),
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    starts = broadcast_if_small(work_table(starts, "starts"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("size", "_order", "_tie")
    rank = F.col("_before") + F.col("_row")
    passed = lambda n: F.floor((F.col("_offset") + F.col("_rate") * n) / F.lit(UNIT))
    return (place(sized).withColumn("_row", F.row_number().over(inside))
            .join(starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
            .withColumn("copies", (passed(rank) - passed(rank - 1)).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_order", "_tie", "_source", "_buckets", "_rate", "_offset", "_bucket", "_row", "_s", "_b", "_before"))


def take_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as many times as ``mix_sources`` decided."""
    return (mixed.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns))
