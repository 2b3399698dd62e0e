"""Fingerprint groups, hard negatives and spelling variants against brute-force versions, on rows made for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from driftline.llm import hard_negatives as negatives
from driftline.llm import simhash, spelling

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def fingerprint(text):
    words = WORDS.findall(lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 500, 400)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One"), (4, "one"), (5, "two\twords"), (None, "two words"), (6, "a " * 9000)]
    for i in range(120):  # a large group of near copies, each with a few other words
        words = list(base)
        for at in rng.integers(0, 400, i % 5):
            words[at] = f"x{i}"
        rows.append((10 + i, " ".join(words)))
    rows += [(200 + i, " ".join(f"v{x}" for x in rng.integers(0, 90, 30))) for i in range(60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    want = [(d, fingerprint(t)) for d, t in rows]
    component = {f: f for _, f in want}
    changed = True
    while changed:
        changed = False
        for a in component:
            for b in component:
                if (a ^ b).bit_count() <= 2 and component[a] < component[b]:
                    component[b], changed = component[a], True
    least = {c: min((d for d, f in want if component[f] == c and d is not None), default=None) for c in component.values()}
    got = simhash.simhash_groups(docs)
    assert Counter(map(tuple, got.collect())) == Counter((d, f"{f:016x}", least[component[f]]) for d, f in want)
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_similar_fingerprints_always_meet_at_an_anchor():
    x = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    for bits in (0, 1, 2):
        y = x.copy()
        for b in range(bits):
            y ^= np.uint64(1) << np.random.default_rng(b).integers(0, 32, len(x), dtype=np.uint64) + np.uint64(32 * b)
        visits = [set(zip(*(z.tolist() for z in simhash.anchors_in_reach(v)))) for v in (x, y)]
        homes = [simhash.home_anchors(v)[0].tolist() for v in (x, y)]
        assert all((i, homes[1][i]) in visits[0] or (i, homes[0][i]) in visits[1] for i in range(len(x)))


def test_full_homes_are_dealt_over_cells(spark, monkeypatch):
    """Fingerprints of one home that no task may hold at once are still all compared."""
    monkeypatch.setattr(simhash, "CELL", 10)
    codes = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i in range(3) for j in range(4, 30))]
    distinct = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)], "fp long, first long")
    links = simhash.fingerprint_links(distinct).collect()
    joined = {0}
    for _ in range(4):
        joined |= {x for u, v in links if joined & {u, v} for x in (u, v)}
    assert len(joined) == len(codes)


def vector_rows():
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 4)), (rng.normal(size=8) / 3).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[7][2]) for i in range(12)] + [(500 + i, 2, rows[7][2][:5]) for i in range(3)]  # ties, short ones
    return rows + [(600, None, rows[0][2]), (601, 1, None), (602, 1, [1.0, None]), (603, 1, [math.nan] * 8), (604, 1, [math.inf] * 8),
                   (None, 1, rows[0][2]), (605, 9, rows[3][2]), (606, 3, [])]


@pytest.mark.parametrize("block_bytes", [negatives.BLOCK_BYTES, 1000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(negatives, "BLOCK_BYTES", block_bytes)
    rows = vector_rows()
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, rank int")
    is_anchor = lambda i: i % 90 == 0 or i in (405, 605, 606)
    got = negatives.hard_negatives(table, table.where("vec_id % 90 = 0 OR vec_id IN (405, 605, 606)"))
    good = [(i, label, np.floor(256 * np.array(v + [0.0] * (8 - len(v)), np.float32).astype(float))) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for i, label, v in good:
        if is_anchor(i):
            order = sorted((-int(v @ w), j, other) for j, other, w in good if j != i)
            for score, positive, _ in [o for o in order if o[2] == label][:5]:
                fits = [o for o in order if o[2] != label and 30 * -score <= 100 * -o[0] <= 90 * -score][:10]
                want |= {(i, positive, k, o[1], -score, -o[0]) for k, o in enumerate(fits, 1)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want and want
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
    assert negatives.hard_negatives(table, table.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("sent_bytes,shard", [(spelling.SENT_BYTES, spelling.SHARD_WORDS), (200, 20)])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, sent_bytes, shard):
    """Also with filters so small that they are split and sent in several turns."""
    monkeypatch.setattr(spelling, "SENT_BYTES", sent_bytes)
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    rng = np.random.default_rng(9)
    stems = ["".join(rng.choice(list("abeinrstüé"), 8)) for _ in range(12)] + ["aaaaaaaa", "Öffnung", "étrangère"]
    text, uses = [], Counter()
    for stem in stems:
        text += [stem] * 230
        for _ in range(12):
            at, letter = int(rng.integers(0, 8)), str(rng.choice(list("abzÿà")))
            word = [stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]][int(rng.integers(0, 3))]
            text += [word] * int(rng.integers(1, 24))
    text += ["x" * 3000] * 2 + ["x" * 2999] * 2 + ["short"] * 9
    rng.shuffle(text)
    docs = spark.createDataFrame([(i, " 1".join(text[i::7]), "x") for i in range(7)] + [(8, None, "x"), (9, "", "x")],
                                 "doc_id long, text string, word string")
    for word in text:
        if len(word) >= 7:
            uses[lower(word)] += 1
    uses = {w: n for w, n in uses.items() if n >= 2}
    form, close = {}, {w: [x for x in uses if near(w, x)] for w in uses}
    for w, others in close.items():
        best = min(others, key=lambda x: (-uses[x], x), default=None)
        if best and uses[best] >= 10 * uses[w]:
            form[w] = best
    def root(w):
        return root(form[w]) if w in form else w
    got = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert got == {(w, form.get(w), root(w), n, len(close[w]), uses.get(form.get(w))) for w, n in uses.items()}
    assert len(form) > 20 and spelling.spelling_variants(docs.limit(0)).count() == 0
