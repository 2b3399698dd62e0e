"""Runnable corpus jobs taking ``(spark, root)``, where ``root`` is a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import (decontamination, language_model, license_scan, line_dedup, mixing, near_dedup, quality,
                           simhash, substring_dedup, warc)
from driftline.session import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, with up to a fifth of an item's words changed."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at weights 3, 1, 2 takes from each document."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, keep_text=False).select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def frequent_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because five or more documents hold them, and a digest of what is left."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_lines(docs, line_dedup.new_store(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as web archives and read back: payload size and digest, and which page a revisit refers to."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).where("gap IS NULL").select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        warc.page_of("refers_to").alias("refers_to"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in documents, with the part of the notice that is there."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 per cent, and the document that each group keeps."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), size=3, percent=85)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the quality verdict of each document."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return quality.quality_rules(docs, keep_text=False)


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and smoothed bigram scores of each document under a model of six sevenths of the documents."""
    return language_model.score_texts(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document because a run of 20 words stands earlier, and a digest of what is left."""
    return substring_dedup.drop_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document, and its group of documents with at most two other bits."""
    return simhash.simhash_groups(_table(spark, root, "documents"))
