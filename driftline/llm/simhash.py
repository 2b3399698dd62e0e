"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

The anchors are the words of a covering code over 64 bits, a product of four perfect codes: two binary Golay codes
(23 bits, radius 3) and two repetition codes (9 bits, radius 4).  Every fingerprint has one nearest anchor, its home.
Fingerprints are copied to all anchors near enough to be the home of a similar one, and compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.llm.common import SPACES, as_bytes, chunks, each, signed, work_table
from driftline.llm.components import components

REACH = 2  # most differing bits of linked fingerprints
GOLAY = 0xAE3  # generator polynomial of the binary Golay code
CODES = ("golay", "golay", "repetition", "repetition")
LENGTH, RADIUS = {"golay": 23, "repetition": 9}, {"golay": 3, "repetition": 4}
CELL = 20_000  # most fingerprints of one home that a task compares with others
PAIRS = 1 << 21  # comparisons made at once
ONES = np.uint64(0x0101010101010101)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SPACES, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(SPACES))


def bit_majority(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of ``hashes`` from one of ``starts`` to the next: the bits set in over half of them."""
    sizes = np.diff(np.append(starts, len(hashes)))
    pieces = -(-sizes // 255)  # sums of up to 255 bits fit in a byte
    of = np.repeat(np.arange(len(starts)), pieces)
    first = np.cumsum(pieces) - pieces
    cuts = starts[of] + 255 * (np.arange(len(of)) - first[of])
    out = np.zeros(len(starts), np.uint64)
    for low in range(8):  # bits low, low + 8, low + 16, ... side by side in the bytes of one number
        sums = np.add.reduceat((hashes >> np.uint64(low)) & ONES, cuts).view(np.uint8).reshape(-1, 8)
        over = 2 * np.add.reduceat(sums.astype(np.int64), first, axis=0) > sizes[:, None]
        for byte in range(8):
            out |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + low)
    return out


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``size`` lower-cased words joined by one space; of all words if they are fewer."""
    words = text.translate(LOWER).split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-size] + 1])
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, fp) of each row: the 64-bit SimHash of its word shingles, zero for texts without words."""
    def scan(batches):
        for batch, raw in chunks(batches):
            hashes = [np.array(shingle_hashes(text, size), np.uint64) for text in raw]
            counts = np.array([len(h) for h in hashes])
            full = np.flatnonzero(counts)
            fp = np.zeros(len(raw), np.uint64)
            if len(full):
                fp[full] = bit_majority(np.concatenate(hashes), (np.cumsum(counts) - counts)[full])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(fp))], ["doc_id", "fp"])

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text")).mapInArrow(
        scan, "doc_id long, fp long")


def check_columns(code: str) -> list[int]:
    """What each bit adds to the syndrome, which is the same for all words at equal offsets from the code."""
    n = LENGTH[code]
    if code == "repetition":
        return [1 << i for i in range(n - 1)] + [(1 << (n - 1)) - 1]
    out = [1]
    while len(out) < n:
        r = out[-1] << 1
        out.append(r ^ GOLAY if r >> 11 else r)
    return out


@lru_cache(maxsize=None)
def offsets(code: str) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Per syndrome, what leads from a word to its nearest code word, and from there to those 1 and 2 bits farther.

    The latter are given as (first, count, values): the values of syndrome s are ``values[first[s]:first[s] + count[s]]``.
    """
    columns, found = check_columns(code), {}
    for weight in range(RADIUS[code] + REACH + 1):
        for bits in combinations(range(LENGTH[code]), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= columns[b]
            found.setdefault(syndrome, []).append((weight, sum(1 << b for b in bits)))
    rows = [found[s] for s in range(len(found))]
    nearest = np.array([r[0][1] for r in rows], np.uint64)
    farther = []
    for more in range(1, REACH + 1):
        values = [[e ^ r[0][1] for w, e in r if w == r[0][0] + more] for r in rows]
        count = np.array([len(v) for v in values])
        farther.append((np.cumsum(count) - count, count, np.array([e for v in values for e in v], np.uint64)))
    return nearest, farther


def syndromes(part: np.ndarray, code: str) -> np.ndarray:
    out = np.zeros(len(part), np.int64)
    for i, column in enumerate(check_columns(code)):
        out ^= ((part >> np.uint64(i)) & np.uint64(1)).astype(np.int64) * column
    return out


def home_anchors(fp: np.ndarray) -> tuple[np.ndarray, list[tuple[str, int, np.ndarray]]]:
    """The nearest anchor of each fingerprint, and (code, first bit, syndromes) of the code's parts."""
    home, parts, at = fp.copy(), [], 0
    for code in CODES:
        s = syndromes(fp >> np.uint64(at), code)
        home ^= offsets(code)[0][s] << np.uint64(at)
        parts.append((code, at, s))
        at += LENGTH[code]
    return home, parts


def anchors_in_reach(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor): all anchors at which each fingerprint has to look for similar ones at home there.

    A similar fingerprint is at most REACH bits farther from its home than from the other's, so of a pair, the one
    farther from its home finds the other one's home among the anchors up to REACH bits farther than its own.  At REACH
    bits both are equally far, and the one with the larger home looks.
    """
    home, parts = home_anchors(fp)
    rows, found, far = [np.arange(len(fp))], [home], [np.zeros(len(fp), bool)]
    steps = []
    for code, at, s in parts:
        for more, (first, count, values) in enumerate(offsets(code)[1], 1):
            r, k = each(count[s])
            rows.append(r)
            found.append(home[r] ^ values[first[s[r]] + k] << np.uint64(at))
            far.append(np.full(len(r), more == REACH))
        steps.append((at, s, *offsets(code)[1][0]))
    for (at, s, first, count, values), (at2, s2, first2, count2, values2) in combinations(steps, 2):
        r, k = each(count[s] * count2[s2])
        one, two = values[first[s[r]] + k // count2[s2[r]]], values2[first2[s2[r]] + k % count2[s2[r]]]
        rows.append(r)
        found.append(home[r] ^ one << np.uint64(at) ^ two << np.uint64(at2))
        far.append(np.ones(len(r), bool))
    rows, found, far = np.concatenate(rows), np.concatenate(found), np.concatenate(far)
    keep = ~far | (found < home[rows])
    return rows[keep], found[keep]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect the same values as the pairs (a, b), one for each value at most."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(u):
        low = np.minimum(root[u], root[v])
        new = root.copy()
        np.minimum.at(new, root[u], low)
        np.minimum.at(new, root[v], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(fp: np.ndarray, group: np.ndarray, at_home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the fingerprints at home in a group and the similar ones that visit it, a bounded number at once.

    Rows are sorted by group, those at home first.
    """
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    homes = np.add.reduceat(at_home.astype(np.int64), starts)
    of = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
    visitors = np.flatnonzero(~at_home & (homes[of] > 0))
    counts = homes[of[visitors]]
    part = np.cumsum(counts) // PAIRS
    for cut in np.split(np.arange(len(visitors)), np.flatnonzero(np.diff(part)) + 1):
        r, k = each(counts[cut])
        x, y = fp[visitors[cut][r]], fp[starts[of[visitors[cut]]][r] + k]
        apart = np.bitwise_count(x ^ y)
        close = (apart > 0) & (apart <= REACH)
        if close.any():
            yield forest(x[close], y[close])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (u, v) that connect all fingerprints ``fp`` with at most REACH differing bits.

    Fingerprints of one home beyond CELL are dealt over several cells, and so are their visitors, so every task holds a
    bounded number of them.
    """
    def homes(batches):
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("fp"), pa.array(signed(home_anchors(fp)[0]))], ["fp", "anchor"])

    def visits(batches):
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            for a in range(0, len(fp), 20_000):
                rows, anchors = anchors_in_reach(fp[a:a + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(signed(fp[a:a + 20_000][rows])), pa.array(signed(anchors))],
                                                 ["fp", "anchor"])

    def compare(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "cell", "fp", "visits")])
            if (held[0][0][0], held[0][1][0]) == (held[-1][0][-1], held[-1][1][-1]):
                continue  # one group so far, which may go on in the next batch
            anchor, cell, fp, visits = (np.concatenate(x) for x in zip(*held))
            last = np.flatnonzero((anchor != anchor[-1]) | (cell != cell[-1]))[-1] + 1
            yield from found(anchor[:last], cell[:last], fp[:last], visits[:last])
            held = [[anchor[last:], cell[last:], fp[last:], visits[last:]]]
        if held:
            yield from found(*(np.concatenate(x) for x in zip(*held)))

    def found(anchor, cell, fp, visits):
        if len(fp):
            changed = (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])
            for u, v in close_pairs(fp.view(np.uint64), np.cumsum(np.concatenate([[0], changed])), visits == 0):
                yield pa.RecordBatch.from_arrays([pa.array(signed(u)), pa.array(signed(v))], ["u", "v"])

    at_home = distinct.select("fp").mapInArrow(homes, "fp long, anchor long")
    full = broadcast_if_small(work_table(
        at_home.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts")).where("parts > 1"), "full"))
    slot = F.pmod(F.xxhash64("fp"), F.col("parts"))
    others = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)

    def dealt(rows: DataFrame, cells: Column, visits: int) -> DataFrame:
        """``rows`` with the cells they take part in: (row, column) of a square of ``parts`` x ``parts`` per anchor."""
        rows = rows.join(full, "anchor", "left")
        return rows.select("anchor", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
                                               .otherwise(cells)).alias("cell"), "fp", F.lit(visits).alias("visits"))

    rows = dealt(at_home, F.transform(others, lambda i: slot * F.col("parts") + i), 0).unionByName(
        dealt(distinct.select("fp").mapInArrow(visits, "fp long, anchor long"),
              F.transform(others, lambda i: i * F.col("parts") + slot), 1))
    return (rows.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell", "visits")
            .mapInArrow(compare, "u long, v long"))


def simhash_groups(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row: groups of documents linked by similar fingerprints.

    The fingerprint, as 16 hexadecimal digits, has a bit set where over half of the text's ``size``-word shingles,
    repeats included, have it set in their XXH64 hash.  Documents are linked when at most two bits differ, and
    ``component_id`` is the smallest doc_id reachable over links.  Equal fingerprints are merged before the search.

    Null and blank texts have fingerprint zero and are linked like any other; rows that share a doc_id keep their own
    fingerprints; a component whose rows all lack a doc_id has a null id; an empty table gives an empty one.
    """
    marked = work_table(fingerprints(docs, size), "fingerprints")
    distinct = work_table(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    joined = components(work_table(fingerprint_links(distinct).distinct(), "links"))
    placed = (distinct.join(joined.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = work_table(placed.join(least, "component").select("fp", "component_id"), "groups")
    return marked.join(broadcast_if_small(groups), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
