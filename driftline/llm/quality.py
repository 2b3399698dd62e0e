"""Quality rules with thresholds learned per language and source from mergeable quantile sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.llm.common import SPACE_RUN, WORD, work_table

# Measures that the learned limits judge, with the slack each limit gets: only high values are suspect.
SLACK = {"symbol_ratio": 0.05, "dup_line_ratio": 0.4, "repeat_ratio": 0.4, "word_length": 2.0}
GROUP = ("lang", "source")


# Words covered by the repeated three-word windows that start at ``_starts`` (ascending): each start adds the words
# that the one before it has not covered.
REPEATED_WORDS = """
    coalesce(aggregate(_starts, named_struct('n', 0L, 'next', 0),
        (a, p) -> named_struct('n', a.n + p + 3 - greatest(a.next, p), 'next', p + 3), a -> a.n), 0L)"""


def text_features(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, characters, symbols, repeated lines and repeated words of the whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    step = docs.withColumn("_words", F.array_remove(F.split(text, SPACE_RUN), ""))
    step = step.withColumn("_windows", F.expr(
        "transform(arrays_zip(_words, slice(_words, 2, greatest(size(_words) - 1, 0)), "
        "slice(_words, 3, greatest(size(_words) - 2, 0))), x -> xxhash64(x))"))
    # The last two windows are cut short by the end of the text.
    step = step.withColumn("_windows", F.expr("slice(_windows, 1, greatest(size(_windows) - 2, 0))"))
    step = step.withColumn("_sorted", F.expr("""
        CASE WHEN size(array_distinct(_windows)) < size(_windows)
             THEN sort_array(transform(_windows, (h, i) -> named_struct('h', h, 'i', i))) END"""))
    step = step.withColumn("_starts", F.expr("""
        sort_array(transform(filter(_sorted, (x, k) -> (k > 0 AND _sorted[greatest(k - 1, 0)].h = x.h)
            OR (k < size(_sorted) - 1 AND _sorted[least(k + 1, size(_sorted) - 1)].h = x.h)), x -> x.i))"""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return (step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "_n_lines": F.size(lines).cast("long"),
        "n_repeat_words": F.expr(REPEATED_WORDS),
    }).drop("_words", "_windows", "_sorted", "_starts"))


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def learned_limits(counted: DataFrame, quantile: float, reach: float, min_docs: int) -> DataFrame:
    """The highest accepted value of each measure, per language and source, from merged KLL sketches."""
    sketches = [f"_{r}" for r in SLACK]
    groups = counted.groupBy(*GROUP).agg(*[F.kll_sketch_agg_double(r).alias(f"_{r}") for r in SLACK])
    merged = lambda keys, tag: groups.groupBy(*keys).agg(
        *[F.kll_merge_agg_double(s).alias(s + tag) for s in sketches])
    by_lang = merged(["lang"], "_lang").withColumnRenamed("lang", "_lang")
    out = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").crossJoin(merged([], "_all"))
    enough = lambda s: F.kll_sketch_get_n_double(s) >= min_docs
    for r, s in zip(SLACK, sketches):
        sketch = F.when(enough(s), F.col(s)).when(enough(s + "_lang"), F.col(s + "_lang")).otherwise(F.col(s + "_all"))
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, quantile))
        out = out.withColumn(f"{r}_limit", middle + reach * (high - middle) + SLACK[r])
    return out.select(*[F.col(g).alias(f"_{g}") for g in GROUP], *[f"{r}_limit" for r in SLACK])


def quality_rules(docs: DataFrame, keep_text: bool = True, quantile: float = 0.75, reach: float = 6.0,
                  min_docs: int = 100) -> DataFrame:
    """``docs`` with text counts, the learned limits, ``base_failed`` and ``kept``.

    The base rule rejects texts of under 50 words and those in which over half of the words repeat.  The other rules
    compare symbols per word character, repeated lines per line, repeated words per word and the mean word length with
    a limit for the document's language and source: median + ``reach`` * (``quantile`` - median) + slack, so ordinary documents
    of any group stay however that group is written.  The quantiles come from KLL sketches, built per group and
    merged: a group with fewer than ``min_docs`` documents uses its language's merged sketch, and a rare language
    the one of all documents.  ``keep_text=False`` leaves the text out of the result.

    Null and blank texts have no words and fail the base rule; null languages and sources form groups of their own;
    equal rows get equal verdicts; an empty table gives an empty one.  Columns of ``docs`` named like the new ones
    are replaced.
    """
    counted = text_features(docs).withColumns({
        "symbol_ratio": _ratio("n_symbols", "word_chars"), "dup_line_ratio": _ratio("n_dup_lines", "_n_lines"),
        "repeat_ratio": _ratio("n_repeat_words", "n_words"), "word_length": _ratio("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    }).drop("_n_lines", *([] if keep_text else ["text"]), *[f"{r}_limit" for r in SLACK])
    counted = work_table(counted, "quality")
    limits = broadcast_if_small(work_table(learned_limits(counted, quantile, reach, min_docs), "limits"))
    fits = F.lit(True)
    for r in SLACK:
        fits = fits & (F.col(r) <= F.col(f"{r}_limit"))
    same_group = F.lit(True)
    for g in GROUP:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (counted.join(limits, same_group, "left").drop(*[f"_{g}" for g in GROUP])
            .withColumn("kept", ~F.col("base_failed") & fits))
