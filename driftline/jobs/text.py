"""Address text jobs: cleaning and similarity matching against the dictionary and gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.textfn import strip_white_space
from driftline.jobs.geo import WHITE_SPACE_RE2
from driftline.operators import text
from driftline.sources.tables import read_table


def _position_addresses(spark, root):
    rows = read_table(spark, root, "position_rows")
    cleaned = rows.select(strip_white_space(F.col("address")).alias("address"))
    return cleaned.where(F.col("address").isNotNull() & (F.col("address") != F.lit(""))).distinct()


def normalize_text_table(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "position_rows").select("id", "address")
    return text.normalize_text(rows, "address")


def edit_similarity_join(spark: SparkSession, root: str) -> DataFrame:
    book = read_table(spark, root, "address_book").select(F.col("id").alias("address_id"), "name")
    out = text.edit_join(_position_addresses(spark, root), "address", book, "name", 0.8, right_keep=["address_id"])
    return out.select("address", "address_id", "name", "similarity")


def char_cosine_join(spark: SparkSession, root: str) -> DataFrame:
    gaz = read_table(spark, root, "gazetteer").select(F.col("address").alias("gazetteer_address")).distinct()
    return text.cosine_join(_position_addresses(spark, root), "address", gaz, "gazetteer_address", 0.95)


def enrich_with_provider(spark: SparkSession, root: str) -> DataFrame:
    """Every position row through a provider (here the province-prefix model), failures kept as errors."""
    from driftline.operators import providers

    rows = read_table(spark, root, "position_rows").select("id", "address")
    return providers.apply_provider(rows, providers.province_prefix_model, "address")


# SQL statement (DuckDB dialect) of what the cosine join returns, used to cross-check it.

CHAR_COSINE_JOIN_SQL = f"""
WITH l AS (SELECT DISTINCT regexp_replace(address, '{WHITE_SPACE_RE2}', '', 'g') AS a FROM position_rows),
r AS (SELECT DISTINCT address AS g FROM gazetteer),
lc AS (SELECT a, ch, count(*) AS n FROM (SELECT a, unnest(regexp_extract_all(a, '([一-龥])', 1)) AS ch FROM l)
       GROUP BY ALL),
rc AS (SELECT g, ch, count(*) AS n FROM (SELECT g, unnest(regexp_extract_all(g, '([一-龥])', 1)) AS ch FROM r)
       GROUP BY ALL),
ln AS (SELECT a, sqrt(sum(n * n)) AS norm FROM lc GROUP BY a),
rn AS (SELECT g, sqrt(sum(n * n)) AS norm FROM rc GROUP BY g),
dots AS (SELECT lc.a, rc.g, sum(lc.n * rc.n) AS dot FROM lc JOIN rc USING (ch) GROUP BY ALL)
SELECT d.a AS address, d.g AS gazetteer_address, d.dot / (ln.norm * rn.norm) AS cosine
FROM dots d JOIN ln USING (a) JOIN rn USING (g)
WHERE d.dot / (ln.norm * rn.norm) >= 0.95
"""
