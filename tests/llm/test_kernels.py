"""The single-process parts: hashing, edit distance, alignment, cuckoo filter and archive salvage."""

import gzip
import random

import numpy as np
import pytest

from driftline.llm import decontamination, language_model, license_scan, line_dedup, warc
from driftline.llm.common import WordHasher, sliding_min, window_hashes


def test_word_hashes_depend_on_the_word_alone():
    texts = [b"a bb  a\n", b"", b"bb\x0bccc A", b" "]
    words, starts, ends, begins, joined = WordHasher(lower=True).words(texts)
    assert [joined[a:b] for a, b in zip(starts, ends)] == [b"a", b"bb", b"a", b"bb", b"ccc", b"A"]
    assert begins.tolist() == [0, 3, 3, 6, 6]
    assert words[0] == words[2] == words[5] and words[1] == words[3] and len(set(words.tolist())) == 3


def test_words_across_blocks_hash_like_others():
    long_word = b"x" * (3 << 20)
    words = WordHasher().words([b"ab " * 800_000 + long_word + b" ab"])[0]
    assert len(words) == 800_002 and len(set(words.tolist())) == 2


def test_sliding_min_and_windows():
    values = np.array(random.Random(3).choices(range(50), k=200))
    for width in (1, 2, 5, 13):
        assert sliding_min(values, width).tolist() == [min(values[i:i + width]) for i in range(201 - width)]
    assert len(window_hashes(values.astype(np.uint64), 201)) == 0


def plain_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edit_distance_equals_plain_dynamic_programming():
    rng = random.Random(5)
    for _ in range(300):
        pattern, text = rng.choices(range(4), k=rng.randint(1, 80)), rng.choices(range(4), k=rng.randint(0, 40))
        assert decontamination.best_match(pattern, text)[0] == plain_match(pattern, text)


def test_alignment_pairs_equal_words_in_order():
    pairs = license_scan.align([1, 2, 3, 4, 5, 2], [9, 1, 3, 8, 4, 2, 5, 2])
    assert [([1, 2, 3, 4, 5, 2][i], [9, 1, 3, 8, 4, 2, 5, 2][j]) for i, j in pairs] == [(x, x) for x in (1, 3, 4, 5, 2)]
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_cuckoo_filter_keeps_members_through_growth_and_deletion():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 30_000, dtype=np.uint64) * np.uint64(2)
    kept = line_dedup.CuckooFilter()
    for part in np.array_split(keys[:20_000], 7):
        kept.insert(part)
    assert kept.contains(keys[:20_000]).all() and kept.contains(keys[20_000:]).mean() < 0.01
    kept.delete(keys[:10_000])
    again = line_dedup.CuckooFilter([t.tobytes() for t in kept.tables])
    assert again.contains(keys[10_000:20_000]).all() and again.contains(keys[:10_000]).mean() < 0.01


def test_filter_counts_are_close_to_the_counts_put_in():
    grams = np.random.default_rng(2).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    counts = np.arange(1, 20_001) % 40 + 1
    kept = language_model.Filter([language_model.build_filter(grams, counts).tobytes()])
    ratio = kept.counts(grams) / counts
    assert ratio.min() > 0.6 and np.mean(ratio > 1.6) < 0.05
    assert np.mean(kept.counts(grams + np.uint64(1)) > 0) < 0.05


def record(n, body):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\nWARC-Block-Digest: sha1:"
            f"{warc._sha1(block)}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_recovers_the_records_around_damage(pack):
    # Deliberately corrupted archives, made up for the test.
    records = [pack(record(i, b"page %d WARC/1.1\r\n" % i * 50)) for i in range(6)]
    at = [sum(map(len, records[:i])) for i in range(7)]
    data = bytearray(b"".join(records))
    data[at[2] + len(records[2]) // 2] ^= 0xFF
    del data[at[5] + 30:]
    found = list(warc.salvage(b"junk" + bytes(data)))
    sound = [f["warc-record-id"] for _, _, gap, f, _ in found if gap is None]
    assert sound == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    assert [(o, n) for o, n, gap, _, _ in found if gap] == [(0, 4), (4 + at[2], len(records[2])), (4 + at[5], 30)]
    assert sum(n for _, n, *_ in found) == len(data) + 4


def test_salvage_reads_all_records_of_a_gzip_member():
    # Archives made up for the test, some deliberately corrupted.
    records = [record(i, random.Random(i).randbytes(40_000)) for i in range(5)]
    ids = lambda data: [gap or f["warc-record-id"][10:-1] for _, _, gap, f, _ in warc.salvage(data)]
    whole = gzip.compress(b"".join(records))
    assert ids(whole) == ["0", "1", "2", "3", "4"]
    assert ids(gzip.compress(records[0] + b"junk" + records[1]) + gzip.compress(records[2])) == ["0", "no version line", "1", "2"]
    assert ids(whole[:len(whole) // 2]) == ["0", "1", "gzip member without end"]
    assert ids(whole[:-8] + bytes(8)) == ["0", "1", "2", "3", "4", "damaged gzip member"]


def test_license_notices_are_sought_near_their_rarest_words():
    words, repeats, counts = np.array([0, 1, 3]), np.array([2, 1, 1]), np.array([9, 2, 7, 0])
    found = lambda needed, missing: license_scan.rarest(words, repeats, np.array(needed, int), counts, missing).tolist()
    assert found([], 0) == [3] and found([], 1) == [3, 1] and found([], 2) == [3, 1, 0] and found([0, 1], 2) == [1]
    places = np.array(sorted(random.Random(5).sample(range(300), 90)))
    near = places[[3, 4, 40, 88]]
    assert license_scan.within(places, near, 9).tolist() == [i for i, p in enumerate(places) if min(abs(near - p)) < 9]
