"""Spelling variants of the corpus vocabulary, found through Bloom-guided edit neighbourhoods.

The vocabulary's words go into blocked Bloom filters, one set per word length, which are sent to the tasks.  Each task
makes the possible edits of its words and keeps those that a filter knows.  Only these are joined with the vocabulary,
which removes the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.common import each, mix, powers, signed, work_table

LETTERS = "a-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# How many letters stand before each in code-point order: a replacement is tried only with these, so common letters,
# which come first, have few, and each pair of words is found from one side.
EARLIER = np.cumsum([0] + [chr(c) in LOWER or c >= 0xC0 for c in range(255)])
ALPHABET = np.array([c for c in range(256) if chr(c) in LOWER or c >= 0xC0], np.uint8)

KEYS_PER_BLOCK = 4  # words per 64-bit block of a filter
SHARD_WORDS = 1 << 20  # about the most words in one filter
SENT_BYTES = 128 << 20  # most filter bytes sent to the tasks at once
EDITS = 1 << 20  # edits tried at once
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.Generator(np.random.PCG64(13)).integers(1, 1 << 63, 256, dtype=np.uint64)


def vocabulary(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): the lower-cased letter runs of all texts with at least ``min_length`` letters and ``min_count`` uses."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def letter_rows(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, letters) of the words of each length; a row of ``letters`` holds one word's code points."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        text = "".join(words.take(pa.array(at)).to_pylist())
        yield at, np.frombuffer(text.encode("latin-1"), np.uint8).reshape(len(at), size)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Running sums whose last column tells words apart: a polynomial in the letters, modulo 2**64."""
    out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(VALUES[letters] * powers(BASE, letters.shape[1]), axis=1, out=out[:, 1:])
    return out


def bits_of(h: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter of so many, and the four bits that it sets there."""
    h = mix(h ^ np.uint64(BASE))
    bits = np.zeros(len(h), np.uint64)
    for i in range(4):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), bits


def build_filters(words: DataFrame, parts: dict[int, int]) -> DataFrame:
    """(size, part, bits): the filters of the ``words``, ``parts[size]`` of them for each word length."""
    def hashed(batches):
        for batch in batches:
            for at, letters in letter_rows(batch.column("word")):
                h = mix(word_hashes(letters)[:, -1])
                size = letters.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), size, np.int32)), pa.array((h % np.uint64(parts[size])).astype(np.int32)),
                     pa.array(signed(h))], ["size", "part", "hash"])

    def build(table: pa.Table) -> pa.Table:
        blocks = np.zeros(-(-len(table) // KEYS_PER_BLOCK), np.uint64)
        block, bits = bits_of(table["hash"].to_numpy().view(np.uint64), len(blocks))
        np.bitwise_or.at(blocks, block, bits)
        return pa.table({"size": table["size"][:1], "part": table["part"][:1], "bits": pa.array([blocks.tobytes()], pa.binary())})

    return (words.select("word").mapInArrow(hashed, "size int, part int, hash long")
            .groupBy("size", "part").applyInArrow(build, "size int, part int, bits binary"))


def known(h: np.ndarray, size: int, parts: dict[int, int], filters: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    """Indexes of the hashes of words of length ``size`` that one of the ``filters`` at hand holds."""
    h, out = mix(h), []
    part = h % np.uint64(parts.get(size, 1))
    for p in range(parts.get(size, 0)):
        if (size, p) in filters:
            at = np.flatnonzero(part == p)
            block, bits = bits_of(h[at], len(filters[size, p]))
            out.append(at[filters[size, p][block] & bits == bits])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def known_edits(letters: np.ndarray, parts: dict[int, int],
                filters: dict[tuple[int, int], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, letters) of the edits that the ``filters`` know: one letter replaced by an earlier one, or deleted.

    An inserted or later letter needs no trial, as the other word of such a pair finds this one.
    """
    size = letters.shape[1]
    sums, power = word_hashes(letters), powers(BASE, size)
    cell, nth = each(EARLIER[letters].ravel())
    row, at = cell // size, cell % size
    new = ALPHABET[nth]
    hit = known(sums[row, -1] + (VALUES[new] - VALUES[letters[row, at]]) * power[at], size, parts, filters)
    edited = letters[row[hit]]
    edited[np.arange(len(hit)), at[hit]] = new[hit]
    yield row[hit], edited
    if size > 1:
        # Of a run of equal letters, deleting the first is enough.
        row, at = np.nonzero(np.concatenate([np.ones((len(letters), 1), bool), letters[:, 1:] != letters[:, :-1]], axis=1))
        rest = (sums[row, -1] - sums[row, at + 1]) * np.uint64(pow(BASE, -1, 1 << 64))
        hit = known(sums[row, at] + rest, size - 1, parts, filters)
        kept = np.arange(size - 1)
        yield row[hit], letters[row[hit, None], kept + (kept >= at[hit, None])]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` that differ by one letter, in both directions."""
    counts = words.groupBy(F.length("word").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()
    parts = {r["size"]: -(-r["n"] // SHARD_WORDS) for r in counts}
    filters = work_table(build_filters(words, parts), "filters")
    turns, held = [[]], 0
    for r in filters.select("size", "part", F.length("bits").alias("held")).orderBy("size", "part").collect():
        if turns[-1] and held + r["held"] > SENT_BYTES:
            turns.append([])
            held = 0
        held += r["held"]
        turns[-1].append((r["size"], r["part"]))
    found = None
    for turn in turns:
        sizes = sorted({s for s, _ in turn})
        table = filters.where(F.concat_ws(":", "size", "part").isin([f"{s}:{p}" for s, p in turn])).toArrow()
        sent = words.sparkSession.sparkContext.broadcast(
            {(s, p): np.frombuffer(b, np.uint64) for s, p, b in zip(*(table[c].to_pylist() for c in table.column_names))})

        def probe(batches, sent=sent):
            for batch in batches:
                for at, letters in letter_rows(batch.column("word")):
                    step = max(1, EDITS // (letters.shape[1] * 12))
                    for a in range(0, len(at), step):
                        for row, edited in known_edits(letters[a:a + step], parts, sent.value):
                            size, text = edited.shape[1], edited.tobytes().decode("latin-1")
                            picked = batch.take(pa.array(at[a:a + step][row]))
                            near = pa.array([text[i * size:(i + 1) * size] for i in range(len(row))], pa.string())
                            yield pa.RecordBatch.from_arrays([*picked.columns, near], ["word", "n", "near"])

        reached = [*sizes, *(s + 1 for s in sizes)]
        hits = work_table(words.where(F.length("word").isin(reached)).mapInArrow(probe, "word string, n long, near string"), "edits")
        found = hits if found is None else found.unionByName(hits)
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))).alias("p")).select("p.*")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) of the words that have a form: the last of the forms from word to word.

    Each step doubles the distance that a word has followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("farther"))
        roots = work_table(roots.join(on, "root", "left")
                           .select("word", F.coalesce("farther", "root").alias("root"), F.col("farther").isNotNull().alias("moved")),
                           "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every word of the vocabulary and the common word it is a variant of.

    Words are runs of Latin letters, lower-cased from A to Z, with at least ``min_length`` letters and ``min_count`` uses.
    Two are near if one inserted, deleted or replaced letter turns one into the other.  A word's form is its commonest
    near word (the first of them by code points), if that is used at least ``ratio`` times as often; ``root`` follows the
    forms to the last.

    The filters take two bytes a word.  When they pass SENT_BYTES they are sent in turns, by word length, and each turn
    looks only at words that are one letter longer or as long; only a length of over 60 million words takes several turns.

    Null and blank texts have no words; repeated rows count again; an empty table gives an empty one.
    """
    words = work_table(vocabulary(docs, min_length, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = (near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("m"))
            .withColumn("fits", -F.col("m.less") >= ratio * F.col("n"))
            .select("word", "n_near", F.when(F.col("fits"), F.col("m.form")).alias("form"),
                    F.when(F.col("fits"), -F.col("m.less")).alias("form_n")))
    near = work_table(near, "near")
    roots = follow(near.where("form IS NOT NULL"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
