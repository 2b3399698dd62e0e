"""Language-model scores from a log-frequency Bloom filter of n-gram counts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.common import WordHasher, as_bytes, chunks, mix, signed, work_table

END = np.uint64(0x5851F42D4C957F2D)  # the end of a text, counted as a token
STEP = 1.5  # an n-gram seen c times stands in the filter at the levels 1 .. 1 + floor(log(c) / log(STEP))
BITS, PROBES = 10, 4  # per level of an n-gram
SEGMENT_TOKENS = 1 << 20
FLUSH_TOKENS = 1 << 22
BLOCK_BYTES = 512 << 20


def held_out(doc_id: int | None, folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def token_stream(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (each text's words, then its end) and the index of each text's first token."""
    words, _, _, begins, _ = hasher.words(texts)
    return np.insert(words, begins[1:], END), (begins + np.arange(len(begins)))[:-1]


def with_context(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first of a text follows an end."""
    return mix(np.concatenate([[END], tokens[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of hash values each gram is in."""
    return ((grams >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int32)


def level_hits(grams: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The bits, within segments of ``sizes`` bits, that stand for ``grams`` at ``level``."""
    h = mix(grams + np.uint64(level * 0x9FB21C651E98DF25 % (1 << 64)))
    step = mix(h) | np.uint64(1)
    for i in range(PROBES):
        yield ((h + np.uint64(i) * step) % sizes).astype(np.int64)


def build_filter(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    levels = 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)
    bits = np.zeros(max(64, int(levels.sum()) * BITS + 7 & ~7), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for hit in level_hits(grams[levels >= level], level, np.uint64(len(bits))):
            bits[hit] = True
    return np.packbits(bits, bitorder="little")


class Filter:
    """Segments of a log-frequency Bloom filter, looked up together."""

    def __init__(self, segments: list[bytes]):
        self.sizes = np.array([8 * len(s) for s in segments], np.uint64)
        self.starts = np.cumsum([0, *(len(s) for s in segments)])[:-1]
        self.data = np.frombuffer(b"".join(segments), np.uint8)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The least count of each gram's level, 0 if it has none: levels are probed upwards until one is missing."""
        out, at, level = np.zeros(len(grams)), np.arange(len(grams)), 1
        while len(at) and len(self.sizes):
            segment = part_of(grams[at], len(self.sizes))
            start, there = self.starts[segment], np.ones(len(at), bool)
            for hit in level_hits(grams[at], level, self.sizes[segment]):
                there &= (self.data[start + (hit >> 3)] >> (hit & 7).astype(np.uint8) & 1).astype(bool)
            at = at[there]
            out[at] = np.ceil(STEP ** (level - 1))
            level += 1
        return out


class Block(NamedTuple):
    """What scores the words of some slices: their exact counts, and the pairs that end in them."""

    slices: int
    words: dict[int, tuple[np.ndarray, np.ndarray]]
    pairs: dict[int, Filter]


class Model(NamedTuple):
    table: DataFrame
    slices: int
    segments: int


def count_grams(texts: DataFrame, slices: int, segments: int, folds: int, fold: int) -> DataFrame:
    """Counts of words and word pairs of the texts outside ``fold``, combined per task before they are shuffled."""
    def scan(batches):
        hasher, waiting, size = WordHasher(lower=True), [], 0

        def flush():
            tokens = np.concatenate([t for t, _ in waiting])
            words, n = np.unique(tokens, return_counts=True)
            home = (words % np.uint64(slices)).astype(np.int32)
            yield home, np.ones(len(words), bool), words, n
            home = (tokens % np.uint64(slices)).astype(np.uint16 if slices <= 1 << 16 else np.int64)
            order, pairs = np.argsort(home, kind="stable"), np.concatenate([p for _, p in waiting])
            cuts = np.flatnonzero(np.diff(home[order])) + 1
            for at in np.split(order, cuts):
                s = int(home[at[0]])
                grams, n = np.unique(pairs[at], return_counts=True)
                yield np.full(len(grams), s, np.int32), np.zeros(len(grams), bool), grams, n

        def rows():
            for part, exact, grams, n in flush():
                for a in range(0, len(grams), 1 << 18):
                    cut = slice(a, a + (1 << 18))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[cut]), pa.array(part_of(grams[cut], segments)), pa.array(exact[cut]),
                         pa.array(signed(grams[cut])), pa.array(n[cut])], ["slice", "segment", "word", "gram", "n"])

        for batch, raw in chunks(batches):
            raw = [t for t, d in zip(raw, batch.column("doc_id").to_pylist()) if not held_out(d, folds, fold)]
            if raw:
                tokens, _ = token_stream(hasher, raw)
                waiting.append((tokens, with_context(tokens)))
                size += len(tokens)
            if size >= FLUSH_TOKENS:
                yield from rows()
                waiting, size = [], 0
        if waiting:
            yield from rows()

    return texts.mapInArrow(scan, "slice int, segment int, word boolean, gram long, n long")


def train(texts: DataFrame, folds: int, fold: int) -> Model:
    """The model as a table of segments, each with exact word counts or filter bits.

    Segments grow in number with the text, not in size, and each is built by one task.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 4 * (1 + size // BLOCK_BYTES // 2)
    segments = 1 + size // 6 // SEGMENT_TOKENS // slices
    counted = (count_grams(texts, slices, segments, folds, fold)
               .repartition(slices * segments, "slice", "segment")
               .groupBy("slice", "segment", "word", "gram").agg(F.sum("n").alias("n")))

    def build(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        part, segment, gram, n = (table.column(c).to_numpy() for c in ("slice", "segment", "gram", "n"))
        word = table.column("word").to_numpy()
        order = np.lexsort((gram.view(np.uint64), word, segment, part))
        part, segment, word, gram, n = part[order], segment[order], word[order], gram[order].view(np.uint64), n[order]
        cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(segment) != 0) | np.diff(word)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(gram)]):
            exact = bool(word[a])
            yield pa.RecordBatch.from_pylist([{
                "slice": int(part[a]), "segment": int(segment[a]), "word": exact,
                "data": gram[a:b].tobytes() if exact else build_filter(gram[a:b], n[a:b]).tobytes(),
                "counts": n[a:b].tobytes() if exact else None,
                "n_words": b - a if exact else 0, "n_tokens": int(n[a:b].sum()) if exact else 0}], schema)

    schema = pa.schema([("slice", pa.int32()), ("segment", pa.int32()), ("word", pa.bool_()), ("data", pa.binary()),
                        ("counts", pa.binary()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])
    return Model(work_table(counted.mapInArrow(
        build, "slice int, segment int, word boolean, data binary, counts binary, n_words long, n_tokens long"),
        "model"), slices, segments)


def load_blocks(model: Model) -> Iterator[Block]:
    """The model in blocks of at most BLOCK_BYTES (or one slice), so that what is broadcast has a bound."""
    table = model.table
    sizes = {r.slice: r.size for r in table.groupBy("slice").agg(
        F.sum(F.octet_length("data") + F.coalesce(F.octet_length("counts"), F.lit(0))).alias("size")).collect()}
    groups, room = [[]], BLOCK_BYTES
    for s in range(model.slices):
        if groups[-1] and sizes.get(s, 0) > room:
            groups.append([])
            room = BLOCK_BYTES
        groups[-1].append(s)
        room -= sizes.get(s, 0)
    for group in groups:
        words: dict[int, dict[int, tuple[bytes, bytes]]] = {s: {} for s in group}
        pairs: dict[int, dict[int, bytes]] = {s: {} for s in group}
        for r in table.where(F.col("slice").between(group[0], group[-1])).toLocalIterator():
            if r.word:
                words[r.slice][r.segment] = r.data, r.counts
            else:
                pairs[r.slice][r.segment] = r.data
        joined = lambda found, i, kind: np.frombuffer(b"".join(found[k][i] for k in sorted(found)), kind)
        yield Block(model.slices, {s: (joined(w, 0, np.uint64), joined(w, 1, np.int64)) for s, w in words.items()},
                    {s: Filter([bytes(p.get(i, bytes(8))) for i in range(model.segments)]) for s, p in pairs.items()})


def score_texts(docs: DataFrame, folds: int = 7, fold: int = 2, prior: float = 2000.0) -> DataFrame:
    """Log10 probabilities of each row's text under a unigram and a smoothed bigram model of the same table.

    Both learn from the documents whose crc32(doc_id) modulo ``folds`` is not ``fold``; ``held_out`` marks the others.
    Tokens are the words, A-Z lower-cased, and the end of the text.  ``base_score`` uses exact word counts with
    add-one smoothing.  ``score`` mixes that probability, weighted as ``prior`` observations, with the pair counts
    that repeated probes of the log-frequency filter return.  A text's contexts are its own tokens, so each token brings
    the numerator of its own probability and the denominator of the next one's.  So the model goes to the workers in
    blocks of bounded size; every block adds the scores of its own words in one more pass over the texts.

    Null and blank texts have the end as their only token; rows without a doc_id are learned from; repeated rows count
    each time; an empty table gives an empty one.
    """
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text"))
    model = train(texts, folds, fold)
    total, distinct = model.table.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    total, distinct = total or 0, distinct or 0
    keyed = texts.withColumn("version", F.xxhash64("text"))
    parts, sc = [], docs.sparkSession.sparkContext
    for block in load_blocks(model):
        shared = sc.broadcast(block)

        def scan(batches, shared=shared):
            hasher, block = WordHasher(lower=True), shared.value
            for batch, raw in chunks(batches):
                tokens, first = token_stream(hasher, raw)
                known, place = np.unique(tokens, return_inverse=True)
                home = (known % np.uint64(block.slices)).astype(np.int64)
                seen = np.zeros(len(known))
                for s, (words, counts) in block.words.items():
                    own = np.flatnonzero(home == s)
                    if len(words):
                        at = np.minimum(np.searchsorted(words, known[own]), len(words) - 1)
                        seen[own] = np.where(words[at] == known[own], counts[at], 0)
                grams, both = with_context(tokens), np.zeros(len(tokens))
                homes = home[place]
                for s, f in block.pairs.items():
                    own = np.flatnonzero(homes == s)
                    both[own] = f.counts(grams[own])
                mine = np.isin(homes, list(block.words))
                single = (seen[place] + 1) / (total + distinct + 1)
                both = np.minimum(both, seen[place])  # a pair is no more frequent than its word
                smooth = (both + prior * single) / (seen[place] + prior)
                add = lambda x: pa.array(np.add.reduceat(np.where(mine, x, 0), first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("version"), add(np.ones(len(tokens), np.int64)),
                     add((seen[place] > 0).astype(np.int64)), add(np.log10(single)), add(np.log10(smooth))],
                    ["doc_id", "version", "n_tokens", "n_known", "base_score", "score"])

        parts.append(keyed.mapInArrow(
            scan, "doc_id long, version long, n_tokens long, n_known long, base_score double, score double"))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    # Each row has one part per block; equal rows are summed together and then restored.
    copies = F.count(F.lit(1)) / len(parts)
    sums = scored.groupBy("doc_id", "version").agg(
        copies.cast("int").alias("copies"), *[(F.sum(c) / copies).alias(c) for c in ("n_tokens", "n_known",
                                                                                    "base_score", "score")])
    out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))
    return (sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", out.alias("held_out"), F.col("n_tokens").cast("long").alias("n_tokens"),
                    F.col("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", "score"))
