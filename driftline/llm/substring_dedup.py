"""Substring deduplication by seed and extend over winnowed anchors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.llm.common import WordHasher, as_bytes, chunks, signed, sliding_min, window_hashes, work_table

SEED_WORDS = 7


def _windows(hasher: WordHasher, texts: list[bytes], length: int):
    """All windows of ``length`` words that lie inside one text: text index, start, hash and anchor of each,
    and whether the anchor stands in another place than that of the window before.

    The anchor is the smallest hash of a short run of words inside the window (winnowing), so equal windows have equal
    anchors and neighbouring windows mostly share theirs.
    """
    words, _, _, begins, _ = hasher.words(texts)
    hashes = window_hashes(words, length)
    seeds = min(SEED_WORDS, length)
    grams = window_hashes(words, seeds)
    anchors = sliding_min(grams, length - seeds + 1) if len(hashes) else hashes
    at = np.arange(len(hashes))
    doc = np.searchsorted(begins, at, "right") - 1
    inside = at + length <= begins[doc + 1] if len(at) else np.zeros(0, bool)
    moved = np.ones(len(at), bool)
    moved[1:] = (anchors[1:] != anchors[:-1]) | (grams[:len(at) - 1] == anchors[1:]) | (doc[1:] != doc[:-1])
    doc, at = doc[inside], at[inside]
    return doc, at - begins[doc], hashes[inside], anchors[inside], moved[inside]


def _same(other: DataFrame):
    """Condition that joins (doc_id, version) with ``other``'s (_doc_id, _version), nulls being equal."""
    return F.col("doc_id").eqNullSafe(other["_doc_id"]) & (F.col("version") == other["_version"])


def repeated_windows(texts: DataFrame, copies: DataFrame, length: int) -> DataFrame:
    """(doc_id, version, starts), outside of ``copies``, of the windows of ``length`` words whose words also start earlier.

    Anchors that occur once in the whole table rule out most of the text.  Around each repeated anchor the match is
    extended to both sides by comparing the windows that hold it, and every window but the first of its kind counts.
    """
    def seeds(batches):
        hasher = WordHasher()
        for batch, raw in chunks(batches):
            doc, _, _, anchors, new = _windows(hasher, raw, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(anchors[new])), *(batch.column(c).take(pa.array(doc[new])) for c in ("doc_id", "version"))],
                ["anchor", "doc_id", "version"])

    anchors = work_table(texts.mapInArrow(seeds, "anchor long, doc_id long, version int")
                         .join(broadcast_if_small(copies), _same(copies), "left_anti"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    per_doc = (anchors.join(shared, "anchor").groupBy("doc_id", "version")
               .agg(F.collect_set("anchor").alias("anchors")))

    def extend(batches):
        hasher = WordHasher()
        for batch, raw in chunks(batches):
            doc, start, hashes, own, _ = _windows(hasher, raw, length)
            cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            lists = batch.column("anchors")
            keep = np.zeros(len(doc), bool)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                keep[a:b] = np.isin(signed(own[a:b]), lists[i].values.to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes[keep])), *(batch.column(c).take(pa.array(doc[keep])) for c in ("doc_id", "version")),
                 pa.array(start[keep].astype(np.int32))], ["window", "doc_id", "version", "start"])

    named = texts.select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "text")
    found = work_table(per_doc.join(named, _same(named)).select("doc_id", "version", "anchors", "text")
                       .mapInArrow(extend, "window long, doc_id long, version int, start int"), "windows")
    place = F.struct("doc_id", "version", "start")
    first = (found.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select("window", "first"))
    return (found.join(first, "window").where(place != F.col("first"))
            .groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts")))


def drop_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of each row, without passages that stand earlier in the table.

    A word goes when a run of ``length`` words around it also starts earlier: in a document with a smaller doc_id, or
    before it in the same document.  Runs are judged on the input.  The words left are joined by one space.

    Whole copies of an earlier text are decided by their text hash.  Null texts count as empty; null doc_ids come
    first; equal rows are one document and keep the same words; rows with one doc_id and different texts are ordered
    by a hash of the text; an empty table gives an empty one.
    """
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text"))
    texts = texts.withColumn("version", F.hash("text"))
    place = F.struct("doc_id", "version")
    digests = texts.select("doc_id", "version", F.md5("text").alias("digest"))
    firsts = (digests.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first != last").select("digest", "first"))
    copies = work_table(digests.join(firsts, "digest").where(place != F.col("first"))
                        .select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version")).distinct(), "copies")
    repeats = (repeated_windows(texts, copies, length)
               .select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "starts")
               .unionByName(copies, allowMissingColumns=True).withColumn("repeats", F.lit(True)))

    def cut(batches):
        hasher = WordHasher()
        for batch, raw in chunks(batches):
            _, starts, ends, begins, joined = hasher.words(raw)
            counts, removed, kept = np.diff(begins), [], []
            for i, (flag, windows) in enumerate(zip(batch.column("repeats").to_pylist(), batch.column("starts"))):
                n, a = int(counts[i]), int(begins[i])
                gone = np.zeros(n + 1, np.int32)
                if flag and not windows.is_valid:  # a whole copy
                    gone[0] = n >= length
                elif flag:
                    at = windows.values.to_numpy()
                    gone[at] += 1
                    gone[at + length] -= 1
                stays = np.flatnonzero(np.cumsum(gone)[:n] == 0) + a
                removed.append(n - len(stays))
                kept.append(b" ".join([joined[x:y] for x, y in zip(starts[stays].tolist(), ends[stays].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (texts.join(repeats, _same(repeats), "left").select("doc_id", "text", "repeats", "starts")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))
