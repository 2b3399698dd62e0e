"""Benchmark decontamination by pigeonhole edit matching."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.common import WordHasher, chunks, window_hashes

# Text is compared without case and without ASCII punctuation.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
# Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
LEAD_BYTES = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")  # of all these characters in UTF-8
BLOCK_ITEM_BYTES = 16 << 20
LEAKS = "doc_id long, item_id long, distance int, item_words int, first_word long, last_word long"


def best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any run of ``text``, and the index after the run's last word.

    Myers' bit-parallel algorithm over words: bit i of the vectors stands for row i of the distance column.
    """
    m = len(pattern)
    where = defaultdict(int)
    for i, w in enumerate(pattern):
        where[w] |= 1 << i
    mask, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance = mask, 0, m
    best, end = m, 0
    for j, w in enumerate(text):
        eq = where.get(w, 0)
        xv = eq | minus
        xh = (((eq & plus) + plus) ^ plus) | eq
        ph, mh = (minus | ~(xh | plus)) & mask, plus & xh
        distance += bool(ph & top) - bool(mh & top)
        ph, mh = ph << 1 & mask, mh << 1 & mask
        plus, minus = (mh | ~(xv | ph)) & mask, ph & xv
        if distance < best:
            best, end = distance, j + 1
    return best, end


def spaced(text: bytes) -> bytes:
    """``text`` with each character of a script without spaces as a word of its own, and without wide punctuation."""
    if not LEAD_BYTES.search(text):
        return text
    marked = WIDE_MARKS.sub(" ", text.decode("utf-8", "surrogateescape"))
    return UNSPACED.sub(r" \1 ", marked).encode("utf-8", "surrogateescape")


class LeakFinder:
    """Finds benchmark items in texts with up to ``error_rate`` of an item's words changed, missing or added.

    Items of fewer than ``min_words`` words or ``min_chars`` characters match only unchanged, and those of less than
    ``least`` times that length do not match.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_words: int, min_chars: int, least: float = 0.0):
        self.hasher = WordHasher(separators=SEPARATORS)
        self.items, pieces = [], defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = self.hasher.words([spaced((text or "").lower().encode())])[0]
            m, chars = len(words), len(UNSPACED.findall(text or ""))
            length = (m - chars) / min_words + chars / min_chars
            if not m or length < least:
                continue
            budget = int(error_rate * m) if length >= 1 else 0
            size = m // (budget + 1)  # one of budget + 1 pieces has no error
            for i in range(budget + 1):
                at = i * m // (budget + 1)
                pieces[size][int(window_hashes(words[at:at + size], size)[0])].append((len(self.items), at))
            self.items.append((item_id, words.tolist(), budget))
        self.pieces = {size: (np.array(sorted(found), np.uint64), dict(found)) for size, found in pieces.items()}

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(text index, item id, distance, words of the item, first word, last word) of each text and item that match."""
        words, _, _, begins, _ = self.hasher.words([spaced(t) for t in texts])
        spans = defaultdict(list)
        for size, (keys, found) in self.pieces.items():
            grams = window_hashes(words, size)
            marked = np.zeros(1 << 20, bool)
            marked[keys >> np.uint64(44)] = True
            likely = np.flatnonzero(marked[grams >> np.uint64(44)])
            for p in likely[np.isin(grams[likely], keys)].tolist():
                doc = int(np.searchsorted(begins, p, "right")) - 1
                for item, at in found[int(grams[p])]:
                    _, pattern, budget = self.items[item]
                    a = max(int(begins[doc]), p - at - budget)
                    b = min(int(begins[doc + 1]), p - at + len(pattern) + budget)
                    spans[doc, item].append((a, b))
        for (doc, item), found in spans.items():
            item_id, pattern, budget = self.items[item]
            best = (budget + 1, 0, 0)
            merged: list[list[int]] = []
            for a, b in sorted(found):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            for a, b in merged:
                text = words[a:b].tolist()
                distance, end = best_match(pattern, text)
                if distance < best[0]:
                    best = (distance, a, end)
            if best[0] <= budget:
                distance, a, end = best
                back = words[max(a, a + end - len(pattern) - budget):a + end].tolist()[::-1]
                length = best_match(pattern[::-1], back)[1]
                first = a + end - length - int(begins[doc])
                yield doc, item_id, distance, len(pattern), first, first + length - 1


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_ITEM_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in hashed blocks of about ``block_bytes``, so that what a task holds has a bound."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for i in range(n):
        block = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i)
        yield [(r.item_id, r.text) for r in block.select("item_id", "text").toLocalIterator()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, min_words: int = 8,
               min_chars: int = 16) -> DataFrame:
    """One row per document and benchmark item found in it: distance and place of the best match, in words.

    With an error budget of k words, one of k + 1 pieces of the item must stand in the text unchanged.  Exact hits of
    the pieces are verified with the bit-parallel edit distance.  Case and ASCII punctuation do not count.  Each
    document is read once per block of items and never shuffled.

    In scripts without spaces between words, such as Chinese, Japanese and Thai, each character counts as a word.

    Items of fewer than ``min_words`` words, or ``min_chars`` characters of such a script, are found only unchanged (in
    mixed items the shares add up).  Null and empty texts and items match nothing; repeated rows are reported each; an
    empty table on either side gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.lower(F.col("text").cast("string")), F.lit("")).cast("binary").alias("text"))
    out = None
    for items in item_blocks(benchmark):
        def scan(batches, items=items):
            finder = LeakFinder(items, error_rate, min_words, min_chars)
            for batch, raw in chunks(batches):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[doc], *rest) for doc, *rest in finder.find(raw)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.int32()] * 2
                                                        + [pa.int64()] * 2)],
                        ["doc_id", "item_id", "distance", "item_words", "first_word", "last_word"])
        part = texts.mapInArrow(scan, LEAKS)
        out = part if out is None else out.unionByName(part)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, min_words: int = 8,
               min_chars: int = 16) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, by the rules of ``find_leaks``; nothing is shuffled.

    Items of less than half of ``min_words`` or ``min_chars`` are everyday phrases and take no document out.
    """
    out = docs
    for items in item_blocks(benchmark):
        def scan(batches, items=items):
            finder = LeakFinder(items, error_rate, min_words, min_chars, 0.5)
            for batch, raw in chunks(batches, "_lowered"):
                clean = np.ones(batch.num_rows, bool)
                clean[[doc for doc, *_ in finder.find(raw)]] = False
                yield batch.filter(pa.array(clean)).drop_columns(["_lowered"])
        lowered = F.coalesce(F.lower(F.col("text").cast("string")), F.lit("")).cast("binary")
        out = out.withColumn("_lowered", lowered).mapInArrow(scan, docs.schema)
    return out
