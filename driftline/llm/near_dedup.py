"""Near-duplicate documents by MinHash with tensored banding."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.llm.common import WordHasher, as_bytes, chunks, mix, signed, window_hashes, work_table
from driftline.llm.components import components

HALF = 2  # min-hashes in one collection; a table key joins two collections
DRAWS = 8  # different members that the buckets of one large group draw
SLOTS = 1 << 20  # counters that tell common shingles from rare ones
MISSED = 1e-4  # accepted chance that a pair at the threshold shares no table key


def collections_per_side(percent: int) -> int:
    agree = (percent / 100) ** HALF
    return max(1, math.ceil(math.log(MISSED / 2) / math.log(1 - agree))) if percent < 100 else 1


def least_agreement(percent: int) -> int:
    """Collections in which the sketches of a pair at the threshold agree, but for a chance of MISSED / 10."""
    n, p = 2 * collections_per_side(percent), (percent / 100) ** HALF
    least, missed = 0, 0.0
    while (missed := missed + math.comb(n, least) * p ** least * (1 - p) ** (n - least)) < MISSED / 10:
        least += 1
    return max(least, 2)


def shingle_sets(hasher: WordHasher, texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle, one without words has none."""
    words, _, _, begins, _ = hasher.words(texts)
    out = []
    for a, b in zip(begins.tolist(), begins[1:].tolist()):
        out.append(np.unique(window_hashes(words[a:b], min(size, max(b - a, 1)))))
    return out


def sketch(docs: DataFrame, size: int, sides: int) -> DataFrame:
    """Per row: shingle count, a 128-bit signature of the set, and two lists of ``sides`` small min-hash collections."""
    def scan(batches):
        hasher = WordHasher(lower=True)
        rng = np.random.Generator(np.random.PCG64(11))
        factors = rng.integers(1, 1 << 63, 2 * sides * HALF, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch, raw in chunks(batches):
            sets = shingle_sets(hasher, raw, size)
            counts = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(counts)
            at = np.cumsum(np.concatenate([[0], counts[full]]))[:-1]
            values = np.concatenate([*sets, np.zeros(0, np.uint64)])
            total = np.zeros((2, len(sets)), np.uint64)
            least = np.zeros((len(factors), len(sets)), np.uint64)
            if len(full):
                for i, salt in enumerate((1, 2)):
                    total[i, full] = np.add.reduceat(mix(values ^ np.uint64(salt)), at)
                for i, f in enumerate(factors):
                    least[i, full] = np.minimum.reduceat(values * f, at)
            keys = least[::2].copy()
            for i in range(1, HALF):
                keys = mix(keys + np.uint64(i)) ^ least[i::HALF]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(signed(np.ascontiguousarray(k.T).ravel())), sides)
                     .cast(pa.list_(pa.int64())) for k in (keys[:sides], keys[sides:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(signed(total[0])), pa.array(signed(total[1])), *lists],
                ["doc_id", "n_shingles", "sig_a", "sig_b", "left", "right"])

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text")).mapInArrow(
        scan, "doc_id long, n_shingles long, sig_a long, sig_b long, left array<long>, right array<long>")


def buckets(classes: DataFrame) -> DataFrame:
    """(key, doc_id, n_shingles) of the classes that share a table key with another.

    A table key joins one collection of each side, so few min-hashes give many tables.
    """
    keys = (classes.select("doc_id", "n_shingles", F.posexplode("left").alias("i", "l"), "right")
            .select("doc_id", "n_shingles", "i", "l", F.posexplode("right").alias("j", "r"))
            .select("doc_id", "n_shingles", F.xxhash64("i", "l", "j", "r").alias("key")))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return work_table(keys.join(shared, "key"), "buckets")


def similar_sketches(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sketches agree in as many collections as those of similar pairs do."""
    sketch_of = lambda c: classes.select(F.col("doc_id").alias(c), F.concat("left", "right").alias(f"sketch_{c}"))
    agree = F.expr("aggregate(zip_with(sketch_a, sketch_b, (x, y) -> int(x = y)), 0, (n, x) -> n + x)")
    return (pairs.join(sketch_of("a"), "a").join(sketch_of("b"), "b")
            .where(agree >= least_agreement(percent)).select(*pairs.columns))


def packed_sketches(classes: DataFrame, percent: int) -> DataFrame:
    """(doc_id, s0, s1, ..): one byte of each collection, eight to a number, so that a join can compare sketches."""
    both = F.concat("left", "right")
    byte = lambda i: F.shiftleft(F.get(both, F.lit(i)).bitwiseAND(F.lit(255).cast("long")), i % 8 * 8)
    n = 2 * collections_per_side(percent)
    return classes.select("doc_id", *[reduce(Column.bitwiseOR, [byte(i) for i in range(at, min(at + 8, n))]).alias(f"s{at // 8}")
                                      for at in range(0, n, 8)])


def agreeing_bytes(x: Column, y: Column) -> Column:
    """How many of the eight bytes of two numbers are equal."""
    differ = x.bitwiseXOR(y)
    for shift in (4, 2, 1):
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
    return 8 - F.bit_count(differ.bitwiseAND(F.lit(0x0101010101010101)))


def close_sizes(percent: int, other: Column) -> Column:
    """Whether doc_id and the partner ``other`` (id, n) differ and have set sizes that allow the similarity."""
    return ((100 * F.least("n_shingles", other.n) >= percent * F.greatest("n_shingles", other.n))
            & (F.col("doc_id") != other.id))


def candidates(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes to compare, with the number of table keys that propose them.

    Inside a bucket every class meets only the bucket's smallest id and one member drawn by the key, so rows stay in
    proportion to the members.  Similar classes share many keys: in small groups they meet each other, in large ones
    up to DRAWS + 1 partners each.
    """
    drawn = F.struct(F.xxhash64(F.pmod("key", F.lit(DRAWS)), "doc_id"), "doc_id", "n_shingles")
    centres = members.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("first"),
                                         F.min(drawn).alias("drawn"))
    met = members.join(centres, "key").select(
        "doc_id", "n_shingles", F.explode(F.array(
            F.struct(F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n")),
            F.struct(F.col("drawn.doc_id").alias("id"), F.col("drawn.n_shingles").alias("n")))).alias("o"))
    pairs = (met.where(close_sizes(percent, F.col("o")))
             .groupBy(F.greatest("doc_id", "o.id").alias("a"), F.least("doc_id", "o.id").alias("b"))
             .agg(F.count(F.lit(1)).alias("keys")))
    return similar_sketches(pairs, classes, percent)


def open_classes(members: DataFrame, found: DataFrame) -> DataFrame:
    """(id, component) of the classes that share a table key with a class of another component."""
    placed = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("key", F.col("doc_id").alias("id"), F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key"))
    return work_table(placed.join(mixed, "key").select("id", "component").distinct(), "open")


def texts_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, component, text) of the documents that ``classes`` (id, component) name."""
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text"))
    return texts.join(broadcast_if_small(classes), texts.doc_id == classes.id).select("doc_id", "component", "text")


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many of the ``texts`` the shingles of each slot stand."""
    def count(batches):
        hasher, total = WordHasher(lower=True), np.zeros(SLOTS, np.int64)
        for _, raw in chunks(batches):
            for shingles in shingle_sets(hasher, raw, size):
                np.add.at(total, slots_of(shingles), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    sums = work_table(texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")), "counts")
    found, out = sums.toArrow(), np.zeros(SLOTS, np.int32)
    out[found["slot"].to_numpy()] = np.minimum(found["n"].to_numpy(), (1 << 31) - 1)
    return out


def rare_shingles(texts: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """(doc_id, component, n, left, shingle): the rarest shingles of each text, one more than a similar text can lack.

    ``n`` is the size of the text's set and ``left`` how many of its shingles are not rarer than this one.
    """
    def scan(batches):
        hasher = WordHasher(lower=True)
        for batch, raw in chunks(batches):
            rare, sizes, left = [], [], []
            for shingles in shingle_sets(hasher, raw, size):
                n = len(shingles)
                rare.append(shingles[np.lexsort((shingles, counts[slots_of(shingles)]))[:n - -(-percent * n // 100) + 1]])
                sizes.append(n)
                left.append(n - np.arange(len(rare[-1])))
            rows = np.repeat(np.arange(len(raw)), [len(r) for r in rare])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("component").take(pa.array(rows)),
                 pa.array(np.array(sizes, np.int64)[rows]), pa.array(np.concatenate(left)),
                 pa.array(signed(np.concatenate(rare)))], ["doc_id", "component", "n", "left", "shingle"])

    return work_table(texts.mapInArrow(scan, "doc_id long, component long, n long, left long, shingle long"), "rare")


def rare_candidates(rare: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can be similar, by the ``rare`` shingles they share.

    With all shingles in one order, from rare to common, the first one that two similar sets share has enough shingles
    from there on in both.  So texts of one template meet only where they also share what is not of the template.
    One side of each pair is outside the component that holds a shingle most often; members of that one do not meet.
    The join itself compares the packed sketches, so texts that only share a common passage give no row.
    """
    largest = (rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("held"))
               .groupBy("shingle").agg(F.max(F.struct("held", "component")).alias("m"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("shingle", F.col("m.component").alias("largest")))
    shared = work_table(rare.join(largest, "shingle").withColumn("inside", F.expr("component = largest"))
                        .drop("largest").join(packed_sketches(classes, percent), "doc_id"), "shared")
    sketch = [c for c in shared.columns if c[0] == "s" and c[1:].isdigit()]
    carried = ["doc_id", "component", "n", "left", *sketch]
    x = shared.select("shingle", "inside", *[F.col(c).alias(f"x_{c}") for c in carried])
    meets = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    y = (shared.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n"))  # the smaller set of a pair
         .select("shingle", F.explode(meets).alias("inside"),
                 *[F.col(c).alias(f"y_{c}") for c in carried]))
    enough = (100 + percent) * F.least("x_left", "y_left") >= percent * (F.col("x_n") + F.col("y_n"))
    unused = 8 * len(sketch) - 2 * collections_per_side(percent)  # bytes that are zero on both sides
    alike = sum(agreeing_bytes(F.col(f"x_{c}"), F.col(f"y_{c}")) for c in sketch) >= least_agreement(percent) + unused
    pairs = (x.join(y, ["shingle", "inside"]).where(enough & F.expr("x_n >= y_n AND x_component != y_component") & alike)
             .select(F.greatest("x_doc_id", "y_doc_id").alias("a"), F.least("x_doc_id", "y_doc_id").alias("b")).distinct())
    return similar_sketches(pairs, classes, percent)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough, as links (u, v)."""
    def compare(batches):
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["u", "v"]).filter(pa.array(ok, pa.bool_()))

    x = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("y"))
    return (pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).join(x, "u").join(y, "v")
            .select("u", "v", "x", "y").mapInArrow(compare, "u long, v long"))


def shingle_table(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) of the documents that ``pairs`` (a, b) name."""
    def to_sets(batches):
        hasher = WordHasher(lower=True)
        for batch, raw in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(hasher, raw, size)], pa.binary())],
                ["doc_id", "shingles"])

    ids = pairs.select(F.col("a").alias("id")).distinct().unionByName(pairs.select(F.col("b").alias("id")).distinct())
    needed = broadcast_if_small(work_table(ids.distinct(), "needed"))
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text"))
    return work_table(texts.join(needed, texts.doc_id == needed.id, "left_semi")
                      .mapInArrow(to_sets, "doc_id long, shingles binary"), "sets")


def join_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``found`` so far (node, component), joined by further ``links`` (u, v)."""
    return components(found.select(F.col("node").alias("u"), F.col("component").alias("v"))
                      .unionByName(work_table(links, "links")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row: groups of documents linked by similar shingle sets.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of at least ``percent``
    per cent, confirmed on the full sets.  ``component_id`` is the smallest doc_id reachable over links and ``kept``
    marks that document.  Equal sets are merged before the search, so exact copies cost one member.  The most
    promising pair of each class is confirmed first, the others only where they would join two components.  Classes that
    still share table keys with other components are then compared with all of them that share rare shingles.

    Null and blank texts have no shingles and are linked with nothing, nor are rows without a doc_id (always kept);
    rows that share a doc_id count as one document; an empty table gives an empty one.
    """
    sketches = work_table(sketch(docs, size, collections_per_side(percent)), "sketches")
    real = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = work_table(
        real.groupBy("sig_a", "sig_b", "n_shingles").agg(F.min(F.struct("doc_id", "left", "right")).alias("m"))
        .select("sig_a", "sig_b", "n_shingles", "m.*"), "classes")
    members = buckets(classes)
    pairs = work_table(candidates(members, classes, percent), "pairs")
    sets = shingle_table(docs, pairs, size)
    best = pairs.groupBy("a").agg(F.max(F.struct("keys", "b")).alias("m")).select("a", "m.b")
    links = work_table(confirm(best, sets, percent), "links")
    joined = components(links)
    of = lambda c: joined.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in"))
    open_pairs = (pairs.join(best, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
                  .where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")))
    found = join_components(joined, confirm(open_pairs, sets, percent))
    apart = open_classes(members, found)
    texts = texts_of(docs, apart)
    rare = rare_shingles(texts, size, percent, shingle_counts(texts, size))
    late = work_table(rare_candidates(rare, classes, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    found = join_components(found, confirm(late, shingle_table(docs, late, size), percent))

    merged = classes.select("sig_a", "sig_b", "n_shingles", F.col("doc_id").alias("first")).join(
        found.withColumnRenamed("node", "first"), "first", "left")
    return (sketches.select("doc_id", "n_shingles", "sig_a", "sig_b")
            .join(merged, ["sig_a", "sig_b", "n_shingles"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first"))
                        .otherwise(F.col("doc_id")))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
