"""Text matching and cleaning over whole tables.

Both similarity joins are exact and never form all pairs: candidates come
from an equi-join on pieces of text or on rare characters, and only candidates
are scored.  The character alphabet is bounded, so its frequency table is
safe to broadcast after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.functions.textfn import decode_escapes, fold_full_width, han_characters


def normalize_text(df: DataFrame, column: str, out: str = "normalized") -> DataFrame:
    """Decode literal escapes, then fold full-width forms and U+3000 to ASCII; null stays null."""
    return df.withColumn(out, fold_full_width(decode_escapes(F.col(column))))


def _char_order(*count_tables: DataFrame) -> DataFrame:
    """Global order of characters: rarest (fewest texts) first, ties by the character."""
    freq = None
    for t in count_tables:
        f = t.select("_text", "_ch").distinct().groupBy("_ch").agg(F.count(F.lit(1)).alias("_df"))
        freq = f if freq is None else freq.unionByName(f)
    return freq.groupBy("_ch").agg(F.sum("_df").alias("_df"))


def edit_candidates(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (_l, _r) that can reach an edit similarity of ``threshold``; ``left`` has _l and ``right`` _r.

    A pair may differ by ``k`` edits, set by its longer text.  The right text is cut into ``k + 1`` pieces, of which
    at least one stands unchanged in the left text, moved by no more than the edits before and after it allow.  So
    the two sides meet on whole pieces, by length, number and content of the piece.  Empty texts form no pair.
    """
    scale = int(round(threshold * 1000))
    edits = lambda longer: f"CAST(floor({longer} * {1000 - scale} / 1000) AS INT)"
    begin, end = "CAST(floor(i * n / (k + 1)) AS INT)", "CAST(floor((i + 1) * n / (k + 1)) AS INT)"
    longest = f"CAST(floor({{}} * 1000 / {scale}) AS INT)"

    pieces = (right.selectExpr("_r", "length(_r) AS n").where("n > 0")
              .selectExpr("_r", "n", f"explode(sequence({edits('n')}, {edits(longest.format('n'))})) AS k")
              .selectExpr("_r", "n", "k", "explode(sequence(0, k)) AS i")
              .selectExpr("_r", f"xxhash64(n, k, i, substring(_r, {begin} + 1, {end} - {begin})) AS piece"))
    places = (left.selectExpr("_l", "length(_l) AS m").where("m > 0")
              .selectExpr("_l", "m", f"explode(sequence(CAST(ceil(m * {scale} / 1000) AS INT), {longest.format('m')})) AS n")
              .selectExpr("_l", "m", "n", f"{edits('greatest(m, n)')} AS k")
              .selectExpr("_l", "m", "n", "k", "explode(sequence(0, k)) AS i")
              .selectExpr("*", f"{begin} AS b", f"{end} - {begin} AS size")
              .selectExpr("*", "greatest(0, b - i, b + m - n - k + i) AS low", "least(m - size, b + i, b + m - n + k - i) AS high")
              .where("low <= high").selectExpr("_l", "n", "k", "i", "size", "explode(sequence(low, high)) AS at")
              .selectExpr("_l", "xxhash64(n, k, i, substring(_l, at + 1, size)) AS piece"))
    return places.join(pieces, "piece").select("_l", "_r").distinct()


def edit_join(left: DataFrame, left_col: str, right: DataFrame, right_col: str, threshold: float = 0.8,
              right_keep: list[str] | None = None) -> DataFrame:
    """Pairs with ``1 - levenshtein / max(length) >= threshold`` (code points, case-sensitive); null and empty texts have none.

    ``threshold`` is above 0 and counts to three decimals.
    """
    right_keep = right_keep or []
    rt = right.select(F.col(right_col).alias("_r"), *right_keep)
    pairs = edit_candidates(left.select(F.col(left_col).alias("_l")).distinct(), rt.select("_r").distinct(), threshold)
    longer = F.greatest(F.length("_l"), F.length("_r"))
    hits = (pairs.withColumn("_lev", F.levenshtein("_l", "_r"))
            .where(1000 * F.col("_lev") <= longer * (1000 - int(round(threshold * 1000))))
            .withColumn("similarity", 1 - F.col("_lev") / longer))
    return hits.join(rt, "_r").select(F.col("_l").alias(left_col), *right_keep, F.col("_r").alias(right_col),
                                      "similarity")


def cosine_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (_l, _r, cosine) with a cosine of at least ``threshold``, from character counts (_text, _ch, _cnt).

    Characters are ordered from rare to common.  From the rarest character that two texts share, the product of the
    lengths of the rest of both normalised vectors bounds their cosine.  So each text offers only the characters
    from which on its own rest is long enough, and a meeting counts only if the product is.  Every offer carries the
    text's counts, so a pair is scored where it meets and only similar pairs are kept.
    """
    order = broadcast_if_small(_char_order(left, right))
    least = max(threshold - 1e-9, 0.0) ** 2
    whole = Window.partitionBy("_text")
    rest = whole.orderBy(F.col("_df").desc(), F.col("_ch").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def offered(counts, text, length, vector, norm):
        square = F.col("_cnt") * F.col("_cnt")
        return (counts.join(order, "_ch").withColumn(length, F.sum(square).over(rest) / F.sum(square).over(whole))
                .withColumn(norm, F.sqrt(F.sum(square).over(whole)))
                .withColumn(vector, F.collect_list(F.struct("_ch", "_cnt")).over(whole))
                .where(F.col(length) >= least).select(F.col("_text").alias(text), "_ch", length, vector, norm))

    x = offered(left, "_l", "_x", "_a", "_nl")
    y = offered(right, "_r", "_y", "_b", "_nr").withColumn("_b", F.map_from_entries("_b"))
    dot = F.aggregate("_a", F.lit(0).cast("bigint"), lambda total, e: total + e["_cnt"] * F.coalesce(
        F.try_element_at(F.col("_b"), e["_ch"]), F.lit(0).cast("bigint")))
    return (x.join(y, "_ch").where(F.col("_x") * F.col("_y") >= least)
            .select("_l", "_r", (dot / (F.col("_nl") * F.col("_nr"))).alias("cosine"))
            .where(F.col("cosine") >= threshold).distinct())


def cosine_join(left: DataFrame, left_col: str, right: DataFrame, right_col: str, threshold: float = 0.95,
                explode_chars=han_characters, alphabet: DataFrame | None = None) -> DataFrame:
    """Pairs whose character-count vectors have cosine >= ``threshold``.

    Exact; texts without a counted character form no pair.
    ``alphabet`` (a one-column table of characters) restricts the counted
    characters further, for instance to those a legacy encoding can store.
    """
    lt = left.select(F.col(left_col).alias("_text")).distinct()
    rt = right.select(F.col(right_col).alias("_text")).distinct()
    lc = lt.select("_text", F.explode(explode_chars(F.col("_text"))).alias("_ch")).groupBy("_text", "_ch") \
        .agg(F.count(F.lit(1)).alias("_cnt"))
    rc = rt.select("_text", F.explode(explode_chars(F.col("_text"))).alias("_ch")).groupBy("_text", "_ch") \
        .agg(F.count(F.lit(1)).alias("_cnt"))
    if alphabet is not None:
        allowed = broadcast_if_small(alphabet.select(F.col(alphabet.columns[0]).alias("_ch")).distinct())
        lc, rc = lc.join(allowed, "_ch", "left_semi"), rc.join(allowed, "_ch", "left_semi")
    return cosine_pairs(lc, rc, threshold).select(F.col("_l").alias(left_col), F.col("_r").alias(right_col), "cosine")
