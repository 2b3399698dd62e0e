"""Helpers shared by the corpus operators: work tables, Arrow batches and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.session import new_work_dir

# White space that separates words: space and \t \n \v \f \r.
SPACES = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_RUN = r"[\x20\x09-\x0D]+"

BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 1 << 22
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python in Arrow batches of about CHUNK_BYTES, so that a task never holds a whole file split twice."""
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared work root and read it back.

    It cuts the lineage: executors lost later do not force the steps before it to run again.
    """
    path = new_work_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(name: str = "text"):
    """The column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(name).cast("string").cast("binary"), F.lit(b""))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``size`` text bytes (at least one row each)."""
    for batch in batches:
        lengths = np.diff(np.frombuffer(batch.column(column).buffers()[1], np.int32)
                          [batch.column(column).offset:batch.column(column).offset + batch.num_rows + 1]) \
            if batch.num_rows else np.zeros(0, np.int32)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                piece = batch.slice(a, b - a)
                yield piece, piece.column(column).to_pylist()


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of the words of many texts at once, equal in every process.

    A word's hash is a polynomial in its bytes modulo 2**64, read off running sums over a block of text, so no
    Python object is made for a word.  ``lower`` treats A-Z as a-z; ``separators`` are the bytes between words.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, lower: bool = False, separators: bytes = SPACES):
        values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
        if lower:
            values[65:91] = values[97:123]
        self.values = values
        self.inside = np.ones(257, bool)
        self.inside[list(separators)] = False
        self.up = self.down = np.zeros(0, np.uint64)

    def _block(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = self.inside[data]
        edge = np.diff(inside)
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if len(data) > len(self.up):
            self.up = powers(self.BASE, max(len(data), BLOCK_BYTES + 4096))
            self.down = powers(pow(self.BASE, -1, 1 << 64), len(self.up))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), starts, ends

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
        """Hashes, start and end bytes of all words; the first word of each text (one more entry); the joined text."""
        joined = b"\n".join(texts)
        data = np.frombuffer(joined, np.uint8)
        found, at = [], 0
        while at < len(data):
            end = at + BLOCK_BYTES
            if end < len(data):  # cut between words
                while end < len(data) and self.inside[data[end]]:
                    end += 1
            h, s, e = self._block(data[at:end])
            found.append((h, s + at, e + at))
            at = end
        if not found:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return hashes, starts, ends, np.searchsorted(starts, begins), joined


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (empty when there are fewer words)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling the covered width."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out


def signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row i ``counts[i]`` times, and the number of each repetition from 0."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
