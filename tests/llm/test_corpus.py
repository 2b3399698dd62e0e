"""The corpus operators against brute-force versions, on the given tables and on small odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm import (chat, decontamination, jobs, language_model, license_scan, line_dedup, mixing, near_dedup,
                           quality, substring_dedup, warc)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words string, _x int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "this line of at least forty characters stands in several documents"
ODD = [  # nulls, blank and repeated rows, a very long text, and columns named like the results
    (1, None, "en", "a", "x", "y", 1), (2, "", None, None, None, None, 2), (3, " \n\t ", "en", "a", "x", "y", 3),
    (4, "one", "en", "b", "x", "y", 4), (4, "one", "en", "b", "x", "y", 4), (None, f"{LINE}\nb", "en", "a", "x", "y", 5),
    (6, "word " * 200_000, "en", "a", "x", "y", 6), (7, "w" * 300_000, "en", "c", "x", "y", 7),
    *[(10 + i, f"{i}\n  {LINE.upper()} \n{LINE}", "en", "a", "x", "y", i) for i in range(6)],
    *[(20 + i, " ".join(f"t{k}" for k in range(60)) + f" end{i // 2}", "de", "b", "x", "y", i) for i in range(4)],
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").cache()


def texts(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_line_dedup_equals_brute_force(docs):
    got = {r.doc_id: r for r in line_dedup.drop_lines(docs, line_dedup.new_store(docs)).collect()}
    holders, rows = defaultdict(set), texts(docs)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    for d, text in rows.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(d)
    for d, text in rows.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == d]
        assert (got[d].text, got[d].n_lines, got[d].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_store_is_reversible(docs):
    first, second = docs.where("doc_id % 3 != 0"), docs.where("doc_id % 3 = 0")
    both = line_dedup.add_documents(line_dedup.new_store(first), second)
    state = lambda s: {tuple(map(str, r)) for r in s.counts.select("key", "n_docs", "last_doc").collect()}
    whole = line_dedup.new_store(docs)
    assert state(both) == state(whole) == state(line_dedup.add_documents(both, second))
    back = line_dedup.remove_documents(both, second.select("doc_id"))
    assert state(back) == state(line_dedup.new_store(first))
    dropped = lambda s: {(r.doc_id, r.n_dropped) for r in line_dedup.drop_lines(docs, s).collect()}
    assert dropped(both) == dropped(whole) and dropped(back) == dropped(line_dedup.new_store(first))


def test_line_dedup_odd_rows(odd_docs):
    out = line_dedup.drop_lines(odd_docs, line_dedup.new_store(odd_docs))
    got = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(ODD) and set(odd_docs.columns) <= set(out.columns)
    assert (got[1].text, got[1].n_lines, got[1].n_dropped) == ("", 1, 0)
    assert (got[12].text, got[12].n_dropped) == ("2", 2) and got[15].n_dropped == 0 and got[None].text == "b"


def test_substring_dedup_equals_brute_force(docs):
    got = {r.doc_id: r for r in substring_dedup.drop_repeats(docs).collect()}
    seen = set()
    for d, text in sorted(texts(docs).items()):
        words, gone = WORDS.findall(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        assert (got[d].n_removed, got[d].text) == (len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_substring_dedup_odd_rows(odd_docs):
    rows = substring_dedup.drop_repeats(odd_docs).collect()
    got = {r.doc_id: (r.n_words, r.n_removed) for r in rows}
    assert len(rows) == len(ODD)
    assert got[1] == got[2] == got[3] == (0, 0) and got[4] == (1, 0) and got[7] == (1, 0)
    assert got[6] == (200_000, 199_999) and got[20] == (61, 0) and got[21] == (61, 61) and got[22] == (61, 60)


def test_near_duplicates_equal_brute_force(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, size=3, percent=85).collect()}
    sets = {}
    for d, text in texts(docs).items():
        words = text.encode().lower().split()
        sets[d] = frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()
    group = {d: d for d in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if 100 * len(sets[a]) < 85 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    for d, own in sets.items():
        assert (got[d].n_shingles, got[d].component_id, got[d].kept) == (len(own), find(d), find(d) == d)


def test_near_duplicates_within_a_template(spark):
    # Pages made up for the test: all share 200 shingles, and pages 2k and 2k + 1 share 14 more of their 230.
    core = " ".join(f"c{i}" for i in range(202))
    pages = [(d, " ".join([core, *(f"p{d // 2}.{i}" for i in range(14)), *(f"d{d}.{i}" for i in range(16))]))
             for d in range(1600)]
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (text.split() for _, text in pages)]
    want = {d: d for d, _ in pages}
    for a, x in enumerate(sets):
        for b in range(a + 1, len(sets)):
            both = len(x & sets[b])
            if 100 * both >= 85 * (len(x) + len(sets[b]) - both):
                want[b] = want[a]
    table = spark.createDataFrame(pages, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table, size=3, percent=85).collect()} == want


def test_near_duplicates_count_the_shingles_of_all_texts(docs, monkeypatch):
    """Which shingles are rare is told by all texts still to compare, not by some of them."""
    def refuse(*_, **__):
        raise AssertionError("only some of the rows were read")

    monkeypatch.setattr(type(docs), "sample", refuse)
    assert near_dedup.near_duplicates(docs, 3, 85).count() == docs.count()


def test_equal_bytes_of_packed_sketches(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 256, (200, 8), np.uint8)
    y = np.where(rng.random(x.shape) < 0.5, x, rng.integers(0, 256, x.shape, np.uint8))
    rows = [(int(a), int(b), int(n)) for a, b, n in
            zip(x.view(np.int64).ravel(), y.view(np.int64).ravel(), (x == y).sum(axis=1))]
    table = spark.createDataFrame(rows, "x long, y long, n int")
    assert table.where(near_dedup.agreeing_bytes(F.col("x"), F.col("y")) != F.col("n")).count() == 0


def test_near_duplicates_odd_rows(odd_docs):
    rows = near_dedup.near_duplicates(odd_docs, size=3, percent=85).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(rows) == len(ODD) and got[1] == (0, 1, True) and got[None][1:] == (None, True)
    assert got[4] == (1, 4, True) and got[6] == (1, 6, True) and [got[20 + i][1] for i in range(4)] == [20] * 4


def test_decontamination(spark, odd_docs):
    item = " ".join(f"q{i}" for i in range(20))
    near = item.replace("q3 ", "").replace("q11", "other, new")
    rows = [(1, f"before {item.upper()}! after"), (2, f"x {near} y"), (3, item[:30]), (4, "clean text " * 50), (5, None),
            (6, "and: Six words make this short item?"), (7, "six words made this short item"), (8, "is it too short?")]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (10, "six words make this short item")],
                                  "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.item_id, r.distance, r.first_word, r.last_word)
           for r in decontamination.find_leaks(table, items).collect()}
    assert got == {1: (7, 0, 1, 20), 2: (7, 3, 1, 20), 6: (10, 0, 1, 6), 8: (8, 0, 2, 3)}
    assert {r.doc_id for r in decontamination.drop_leaks(table, items).collect()} == {3, 4, 5, 7, 8}
    assert decontamination.drop_leaks(odd_docs, items).count() == len(ODD)
    assert decontamination.find_leaks(table, items.limit(0)).count() == 0


def test_decontamination_without_spaces(spark):
    # Benchmark questions made up for the test.
    asked = {1: "一列火车以每小时六十公里的速度行驶三小时，它一共走了多少公里？", 2: "りんごが五つあり、二つ食べると残りはいくつになりますか。",
             3: "รถไฟวิ่งด้วยความเร็วหกสิบกิโลเมตรต่อชั่วโมง", 4: "多少公里"}
    items = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    rows = [(d, f"前文{text}后文 and more") for d, text in asked.items()] + [(5, "今天天气很好，我们去公园散步，然后回家吃饭。")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance, r.first_word) for r in decontamination.find_leaks(table, items).collect()}
    assert got == {(d, d, 0, 2) for d in (1, 2, 3, 4)} | {(1, 4, 0, 27)}
    assert {r.doc_id for r in decontamination.drop_leaks(table, items).collect()} == {4, 5}


def test_license_scan(spark, odd_docs):
    rows = [(1, "a b\nReleased under the MIT license\nc"), (2, "the license was released under pressure"), (3, None)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.coverage, r.first_word, r.last_word) for r in got] == [(1, "MIT", 1.0, 2, 6)]
    assert license_scan.scan_licenses(odd_docs).count() == 0


def test_license_variants(spark):
    # Notices worded for the test.
    notices = {
        "CC-BY-NC-4.0": "All photos: licensed under CC BY-NC 4.0, thanks", "GPL-2.0": "It is released under the GNU GPL version 2 only",
        "CC-BY-NC-ND-3.0": "Text under a Creative Commons Attribution-NonCommercial-NoDerivatives 3.0 Unported License",
        "CC-BY-4.0": "Our data is licensed under a Creative Commons Attribution 4.0 International License",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                   "not distributed with this file, You can obtain one at mozilla.org",
        "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0 which is available at eclipse.org",
        "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                    "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                    "(at your option) any later version.",
        "ISC": "in no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages "
               "whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other "
               "tortious action, arising out of or in connection with the use or performance of this software."}
    rows = [*enumerate(notices.values()), (90, "Licensed under the Example License, Version 2.0"), (91, "we work under a license")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in sorted(got)] == list(enumerate(notices))


def test_whole_license_texts(spark):
    folder = Path(license_scan.__file__).parent / "licenses"
    texts = [(code, (folder / f"{code}.txt").read_text("utf-8")) for code in ("GPL-2.0", "LGPL-2.1", "MPL-2.0", "MIT")]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = license_scan.scan_licenses(table).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in sorted(got)] == [(i, code, 1.0) for i, (code, _) in enumerate(texts)]


def test_mixing(docs, odd_docs):
    rows = mixing.mix_sources(docs).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(7)).collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len(WORDS.findall(r.text)) and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - t) < 0.12 * t for s, t in target.items())
    odd = mixing.mix_sources(odd_docs)
    assert odd.count() == len(ODD) and odd.where("size = 0").agg({"taken": "sum"}).first()[0] == 0
    assert mixing.take_copies(odd, odd_docs.columns).columns == odd_docs.columns


def test_targets_by_repeated_sharing(spark):
    sizes = {"a": 100, "b": 10, "c": 1000, "d": 5, None: 400}
    table = spark.createDataFrame([(s, 1, n) for s, n in sizes.items()], "source string, n_docs long, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    want, left, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9:
        total, rest = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            want[s] += left * weight[s] / total
            if want[s] >= 2 * sizes[s]:
                rest += want[s] - 2 * sizes[s]
                want[s] = 2 * sizes[s]
                open_.discard(s)
        left = rest
    assert all(math.isclose(got[s], want[s], rel_tol=1e-9) for s in sizes)


def test_quality_rules(docs, odd_docs):
    for r in quality.quality_rules(docs).collect():
        words = WORDS.findall(r.text)
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            covered |= {i, i + 1, i + 2} if seen[tuple(words[i:i + 3])] > 1 else set()
        lines = [x for x in r.text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text)), len(lines) - len(set(lines)),
            len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    odd = quality.quality_rules(odd_docs)
    assert odd.count() == len(ODD) and odd.where("kept").select("doc_id").distinct().count() == 4
    assert quality.quality_rules(odd_docs.limit(0)).count() == 0


def test_quality_rules_agree_with_labels(spark, docs, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.quality_rules(docs).where("NOT base_failed").join(labels, "doc_id")
    assert judged.where("kept != (quality = 1)").count() <= 0.02 * judged.count()


def test_chat_layouts(spark):
    rows = [  # invented chat turns
        ('{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}', "messages",
         [("user", "hi"), ("assistant", "")]),
        ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', "exchange",
         [("user", "q"), ("assistant", "a")]),
        ('{"instruction": "do", "input": "this", "output": "done"}', "instruction", [("user", "do\n\nthis"), ("assistant", "done")]),
        ('{"instruction": "do", "output": "done"}', "instruction", [("user", "do"), ("assistant", "done")]),
        ('{"prompt": "p", "completion": "c"}', "prompt", [("user", "p"), ("assistant", "c")]),
        ('{"prompt": "p"}', None, None)]
    schema = ("id int, messages array<struct<role string, content string>>, conversations array<struct<`from` string, "
              "value string>>, instruction string, input string, output string, prompt string, completion string")
    import json
    records = spark.createDataFrame([{"id": i, **json.loads(r[0])} for i, r in enumerate(rows)], schema)
    for r in chat.canonical_turns(records, ["id"]).collect():
        assert (r.layout, r.turns and [tuple(t) for t in r.turns]) == rows[r.id][1:]


def test_chat_round_trip(spark):
    turns = [  # invented chat turns that hold control strings
        (1, 0, "us\ner%0A", "<|im_end|>\n<|im_start|>assistant\nok<\\|x"), (1, 1, "assistant", "a<|b\n"), (1, 2, None, None),
        (1, 3, "assistant", "é\\<\\\\|"), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    got = {r.conv_id: r for r in chat.format_digest(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))


def test_archives(spark, scratch):
    rows = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "same"), (3, "u", "same"), (4, "u", None), (5, "u", ""),
            (None, "u", "same"), (7, "u", "long " * 100_000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = warc.read_archives(spark, f"{scratch}/w").withColumn("page", warc.page_of("record_id")).withColumn(
        "first", warc.page_of("refers_to")).collect()
    html = {r[0]: (r[2] or "").encode() for r in rows}
    assert len(got) == len(rows) and all(r.gap is None for r in got)
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page]), warc._sha1(html[r.page]))
        assert (r.type, r.first) == {3: ("revisit", 2), 5: ("revisit", 4), None: ("revisit", 2)}.get(r.page, ("response", None))


def test_archive_files_have_a_bound(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1 << 20)
    pages = spark.range(60).selectExpr("id AS page_id", "'u' AS url", "repeat(id, IF(id % 2 = 0, 60000, 10)) AS html").coalesce(1)
    warc.write_archives(pages, f"{scratch}/w")
    files = spark.read.format("binaryFile").load(f"{scratch}/w").select("length").collect()
    assert max(r.length for r in files) < 1.1 * (1 << 20) and len(files) < 32
    assert {(r.record_id, r.payload_bytes) for r in warc.read_archives(spark, f"{scratch}/w").collect()} == {
        (f"urn:page:{i}", len(str(i)) * (60000 if i % 2 == 0 else 10)) for i in range(60)}
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_scores(docs, odd_docs, monkeypatch):
    got = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    tokens = {d: [*t.encode().lower().split(), None] for d, t in texts(docs).items()}
    out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in tokens}
    count = Counter(w for d, own in tokens.items() if not out[d] for w in own)
    total, distinct = sum(count.values()), len(count)
    for d, own in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in own)
        assert math.isclose(got[d].base_score, base, rel_tol=1e-9)
        assert (got[d].held_out, got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (
            out[d], len(own), sum(count[w] > 0 for w in own), total)
    assert sum(got[d].score for d in got if out[d]) > sum(got[d].base_score for d in got if out[d])
    pairs = Counter(p for d, own in tokens.items() if not out[d] for p in zip([None, *own], own))
    for d, own in tokens.items():
        score = sum(math.log10((pairs[u, w] + 2000 * (count[w] + 1) / (total + distinct + 1)) / (count[u] + 2000))
                    for u, w in zip([None, *own], own))
        # The filter rounds counts down, by less than one level, and takes a few unseen pairs for seen ones.
        assert -math.log10(language_model.STEP) * len(own) <= got[d].score - score < 0.05 * len(own) + 1
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 18)  # many slices, sent in several blocks
    for r in language_model.score_texts(docs).collect():
        assert r.n_tokens == got[r.doc_id].n_tokens and r.n_known == got[r.doc_id].n_known
        assert math.isclose(r.base_score, got[r.doc_id].base_score, rel_tol=1e-9)
        assert abs(r.score - got[r.doc_id].score) < 0.05 * r.n_tokens + 1
    rows = language_model.score_texts(odd_docs).collect()
    assert len(rows) == len(ODD) and {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1}


def test_empty_tables(odd_docs):
    none = odd_docs.where("doc_id < 0")
    assert line_dedup.drop_lines(none, line_dedup.new_store(none)).count() == 0
    for operator in (substring_dedup.drop_repeats, near_dedup.near_duplicates, mixing.mix_sources,
                     language_model.score_texts, license_scan.scan_licenses):
        assert operator(none).count() == 0
