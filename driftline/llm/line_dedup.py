"""Reversible line deduplication: exact reference counts behind sharded cuckoo filters."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.common import SPACES, as_bytes, chunks, mix, work_table

SLOTS = 4
SHARD_KEYS = 1 << 20
BLOCK_BYTES = 256 << 20


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit key of the line without outer white space and the case of A-Z; none for lines that are too short."""
    line = line.strip(SPACES)
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh128_digest(line.lower())


class CuckooFilter:
    """A set of keys as 16-bit fingerprints that supports deletion; members are always found.

    Each key has two buckets.  When both are full, fingerprints move on to their other bucket; a table that is
    too full for that gets a further one beside it.
    """

    def __init__(self, tables: list[bytes] | None = None):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables or []]

    @staticmethod
    def _places(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (keys & np.uint64(len(table) - 1)).astype(np.int64)
        return prints, first, first ^ CuckooFilter._shift(prints, table)

    @staticmethod
    def _shift(prints: np.ndarray, table: np.ndarray) -> np.ndarray:
        return (mix(prints.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            prints, a, b = self._places(keys, table)
            found |= (table[a] == prints[:, None]).any(1) | (table[b] == prints[:, None]).any(1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        while len(keys):
            free = sum(int((t == 0).sum()) - t.size // 8 for t in self.tables[-1:])
            if free <= 0:
                self.tables.append(np.zeros((1 << max(4, int(len(keys) * 1.6 / SLOTS).bit_length()), SLOTS), np.uint16))
                continue
            now, keys = keys[:free], keys[free:]
            table = self.tables[-1]
            prints, a, b = self._places(now, table)
            for i, (p, x, y) in enumerate(zip(prints.tolist(), a.tolist(), b.tolist())):
                if not self._put(table, p, x, y):
                    # The print moved last has no place: it starts the next table with the keys still waiting.
                    self.tables.append(np.zeros((len(table) * 2, SLOTS), np.uint16))
                    keys = np.concatenate([now[i:], keys])
                    break

    def _put(self, table: np.ndarray, p: int, x: int, y: int) -> bool:
        path = []
        for turn in range(200):
            for bucket in (x, y):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = p
                    return True
            slot = turn % SLOTS
            path.append((y, slot, int(table[y, slot])))
            p, table[y, slot] = int(table[y, slot]), p
            x = y
            y = x ^ int(self._shift(np.array([p], np.uint16), table)[0])
        for bucket, slot, old in reversed(path):  # give up: all moves are taken back
            table[bucket, slot] = old
        return False

    def delete(self, keys: np.ndarray) -> None:
        for key in keys:
            for table in self.tables:
                p, a, b = self._places(np.array([key], np.uint64), table)
                hit = next(((x, s) for x in (int(a[0]), int(b[0])) for s in range(SLOTS) if table[x, s] == p[0]), None)
                if hit:
                    table[hit] = 0
                    break


class LineStore(NamedTuple):
    """The documents that hold each line key, exact counts per key, and filters of the keys that are frequent."""

    holders: DataFrame  # key, doc_id
    counts: DataFrame  # key, n_docs, last_doc
    filters: DataFrame  # shard, tables
    shards: int
    min_docs: int
    min_chars: int


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, doc_id) of the lines of at least ``min_chars`` characters, once per row."""
    def scan(batches):
        for batch, raw in chunks(batches):
            keys = [{k for line in text.split(b"\n") if len(line) >= min_chars and (k := line_key(line, min_chars))}
                    for text in raw]
            doc = np.repeat(np.arange(len(raw)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array([k for own in keys for k in own], pa.binary()),
                                              batch.column("doc_id").take(pa.array(doc, pa.int64()))], ["key", "doc_id"])
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text"))
    return texts.mapInArrow(scan, "key binary, doc_id long")


def _count(holders: DataFrame) -> DataFrame:
    return holders.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _update_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Insert (``up``) or delete keys in the filters of their shards; ``changes`` holds a key at most once."""
    def apply(_, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        kept = CuckooFilter(list(old["tables"].iloc[0]) if len(old) else None)
        keys = np.frombuffer(b"".join(k[:8] for k in new["key"]), np.uint64)
        up = new["up"].to_numpy(bool)
        kept.delete(keys[~up])
        kept.insert(keys[up])
        shard = (old if len(old) else new)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "tables": [[t.tobytes() for t in kept.tables]]})

    changes = changes.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    if filters is None:
        filters = changes.sparkSession.createDataFrame([], "shard int, tables array<binary>")
    return work_table(filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                      .applyInPandas(apply, "shard int, tables array<binary>"), "filters")


def new_store(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineStore:
    """A store of the lines of ``docs``: lines of ``min_docs`` documents or more are frequent."""
    holders = work_table(line_keys(docs, min_chars).distinct(), "holders")
    counts = work_table(_count(holders), "counts")
    frequent = counts.where(F.col("n_docs") >= min_docs)
    shards = 1 + frequent.count() // SHARD_KEYS
    return LineStore(holders, counts, _update_filters(None, frequent.select("key", F.lit(True).alias("up")), shards),
                     shards, min_docs, min_chars)


def _change(store: LineStore, holders: DataFrame, touched: DataFrame) -> LineStore:
    """The store with new ``holders``, of which only the ``touched`` keys changed."""
    holders = work_table(holders, "holders")
    again = _count(holders.join(touched, "key", "left_semi"))
    counts = work_table(store.counts.join(touched, "key", "left_anti").unionByName(again), "counts")
    was, now = (c.where(F.col("n_docs") >= store.min_docs).join(touched, "key", "left_semi").select("key")
                for c in (store.counts, counts))
    changes = (now.join(was, "key", "left_anti").withColumn("up", F.lit(True))
               .unionByName(was.join(now, "key", "left_anti").withColumn("up", F.lit(False))))
    return store._replace(holders=holders, counts=counts, filters=_update_filters(store.filters, changes, store.shards))


def add_documents(store: LineStore, docs: DataFrame) -> LineStore:
    """The store after more documents; adding a document again changes nothing."""
    new = work_table(line_keys(docs, store.min_chars).distinct(), "new_lines")
    return _change(store, store.holders.unionByName(new).distinct(), new.select("key").distinct())


def remove_documents(store: LineStore, doc_ids: DataFrame) -> LineStore:
    """The store as if the documents of ``doc_ids`` (doc_id) had never been added."""
    ids = doc_ids.select(F.col("doc_id").cast("long").alias("gone")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone"))
    return _change(store, store.holders.join(ids, same, "left_anti"),
                   store.holders.join(ids, same, "left_semi").select("key").distinct())


def filter_blocks(store: LineStore) -> Iterator[dict[int, list[bytes]]]:
    """The filters in blocks of at most BLOCK_BYTES (or one shard), so that what is broadcast has a bound."""
    block, size = {}, 0
    for r in store.filters.toLocalIterator():
        own = sum(len(t) for t in r.tables)
        if block and size + own > BLOCK_BYTES:
            yield block
            block, size = {}, 0
        block[r.shard] = [bytes(t) for t in r.tables]
        size += own
    yield block


def drop_lines(docs: DataFrame, store: LineStore) -> DataFrame:
    """``docs`` without the lines that are frequent in ``store``, plus ``n_lines`` (before) and ``n_dropped``.

    A frequent line stays in the document with the largest doc_id that holds it, wherever and however often it stands
    there.  The filters, sent to the workers, rule out nearly all lines; those they let through are looked up in the
    exact counts.  The text keeps its other lines, joined by new lines.

    Null and empty texts are one empty line; rows without a doc_id count as one document, which keeps no frequent
    line that another has; rows with one doc_id are judged as one document; an empty table gives an empty one.
    Columns of ``docs`` named like the new ones are replaced.
    """
    lines = line_keys(docs, store.min_chars).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(store.shards)).cast("int"))
    likely, sc = None, docs.sparkSession.sparkContext
    for block in filter_blocks(store):
        shared = sc.broadcast(block)

        def probe(batches, shared=shared):
            filters = {s: CuckooFilter(t) for s, t in shared.value.items()}
            for batch in batches:
                keys = np.frombuffer(b"".join(k[:8] for k in batch.column("key").to_pylist()), np.uint64)
                shard, hit = batch.column("shard").to_numpy(), np.zeros(len(keys), bool)
                for s, f in filters.items():
                    own = np.flatnonzero(shard == s)
                    hit[own] = f.contains(keys[own])
                yield batch.select(["key", "doc_id"]).filter(pa.array(hit))

        part = lines.mapInArrow(probe, "key binary, doc_id long")
        likely = part if likely is None else likely.unionByName(part)
    frequent = store.counts.where(F.col("n_docs") >= store.min_docs)
    dropped = (likely.join(frequent, "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
               .groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("key").alias("_dropped")))
    min_chars = store.min_chars
    plain = docs.drop("n_lines", "n_dropped")

    def cut(batches):
        for batch, raw in chunks(batches, "_raw"):
            texts, before, gone = [], [], []
            for text, keys in zip(raw, batch.column("_dropped").to_pylist()):
                lines, keys = text.split(b"\n"), set(keys or ())
                kept = [x for x in lines if line_key(x, min_chars) not in keys] if keys else lines
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                gone.append(len(lines) - len(kept))
            out = batch.drop_columns(["_raw", "_dropped"])
            out = out.set_column(out.schema.names.index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))
            yield out.append_column("n_lines", pa.array(before, pa.int64())).append_column("n_dropped",
                                                                                         pa.array(gone, pa.int64()))

    schema = plain.withColumns({"text": F.lit("").cast("string"), "n_lines": F.lit(0).cast("long"),
                                "n_dropped": F.lit(0).cast("long")}).schema
    return (plain.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc_id")), "left").drop("_doc_id")
            .withColumn("_raw", as_bytes()).withColumn("text", F.lit("")).mapInArrow(cut, schema))
