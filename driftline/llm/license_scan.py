"""License scans: how much of a license notice a document holds, by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftline.llm.common import WordHasher, as_bytes, chunks, each
from driftline.llm.decontamination import SEPARATORS

# Names that notices use for each license.  Where a version is part of the name, each version has its own entry.
NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"], "BSD": ["BSD License"], "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "Unlicense": ["Unlicense"], "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    **{f"MPL-{v}": [f"Mozilla Public License, Version {v}", f"Mozilla Public License, v. {v}"] for v in ("1.0", "1.1", "2.0")},
    **{f"EPL-{v}": [f"Eclipse Public License {v}", f"Eclipse Public License v{v}", f"Eclipse Public License, Version {v}"]
       for v in ("1.0", "2.0")},
    **{f"EUPL-{v}": [f"European Union Public Licence, Version {v}", f"EUPL, Version {v}"] for v in ("1.1", "1.2")},
    **{f"{code}-{v}.{minor}": [f"{name}, version {v}{dot}", f"{name} v{v}{dot}", f"{code} version {v}{dot}", f"{code}v{v}{dot}"]
       for code, name, versions in [("GPL", "GNU General Public License", "1.0 2.0 3.0"),
                                    ("LGPL", "GNU Lesser General Public License", "2.1 3.0"),
                                    ("LGPL", "GNU Library General Public License", "2.0"),
                                    ("AGPL", "GNU Affero General Public License", "3.0"),
                                    ("GFDL", "GNU Free Documentation License", "1.1 1.2 1.3")]
       for v, minor in (x.split(".") for x in versions.split()) for dot in ["" if minor == "0" else f".{minor}"]},
    **{f"CC-{code}-{v}": [f"Creative Commons {name} {v} {area} License", f"Creative Commons {name} {v} License", f"CC {code} {v}"]
       for code, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
       for v, area in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]},
}
PHRASES = ["Licensed under the {}", "Released under the {}", "This work is licensed under a {}", "Licensed under {}"]
# The usual notices of the GNU licenses; the version stands in the middle.
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU = {"GPL-1.0": ("GNU General Public License", "1"), "GPL-2.0": ("GNU General Public License", "2"),
       "GPL-3.0": ("GNU General Public License", "3"), "LGPL-2.0": ("GNU Library General Public License", "2"),
       "LGPL-2.1": ("GNU Lesser General Public License", "2.1"), "LGPL-3.0": ("GNU Lesser General Public License", "3"),
       "AGPL-3.0": ("GNU Affero General Public License", "3")}
# Words of notices that do not tell one license from another; all others have to be there.
COMMON = set("a an and any as at by can either foundation free in is it later licence license licensed modify of option or "
             "program published redistribute released software terms that the this under universal v version work you your "
             "international unported generic public".split())
PASSAGE_WORDS = 50  # most words of the passages that license texts are cut into
LEAST_WORDS = 12  # shorter paragraphs count only together with the next one
FOUND = "doc_id long, license string, coverage double, first_word long, last_word long"


@cache
def known_notices() -> list[tuple[str, str, bool]]:
    """(license, text, exact): the notices of each license and the passages of the license texts kept beside this module.

    In ``exact`` texts the words that tell the license from others must all be found.
    """
    out = [(code, phrase.format(name), True) for code, names in NAMES.items() for name in names for phrase in PHRASES]
    out += [(code, f"SPDX-License-Identifier: {code}", True) for code in NAMES]
    out += [(code, GNU_NOTICE.format(*of), True) for code, of in GNU.items()]
    for file in sorted(files("driftline.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        short: list[str] = []
        for paragraph in re.split(r"\n\s*\n", file.read_text("utf-8")):
            own = paragraph.split()
            for words in [own, short + own] if short else [own]:
                parts = -(-len(words) // PASSAGE_WORDS)
                cuts = [i * len(words) // parts for i in range(parts + 1)] if len(words) >= LEAST_WORDS else []
                out += [(file.name.removesuffix(".txt"), " ".join(words[i:j]), False) for i, j in zip(cuts, cuts[1:])]
            short = short + own if len(short + own) < LEAST_WORDS else []
    return list(dict.fromkeys(out))


def align(a: list[int], b: list[int], a0: int = 0, b0: int = 0) -> list[tuple[int, int]]:
    """Pairs of positions of equal words in ``a`` and ``b``, both increasing.

    Words that occur once in each are the anchors; the longest run of anchors in the same order on both sides is kept
    and the gaps between them are aligned in the same way.  Equal words at the ends of a gap are paired first, which
    also aligns gaps without anchors.
    """
    pairs, tail = [], []
    while a and b and a[0] == b[0]:
        pairs.append((a0, b0))
        a, b, a0, b0 = a[1:], b[1:], a0 + 1, b0 + 1
    while a and b and a[-1] == b[-1]:
        tail.append((a0 + len(a) - 1, b0 + len(b) - 1))
        a, b = a[:-1], b[:-1]
    ca, cb = Counter(a), Counter(b)
    at = {w: j for j, w in enumerate(b) if cb[w] == 1}
    anchors = [(i, at[w]) for i, w in enumerate(a) if ca[w] == 1 and w in at]
    ends: list[int] = []  # longest increasing subsequence: pile tops and links back
    tops: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(anchors):
        pile = bisect_left(ends, j)
        back.append(tops[pile - 1] if pile else -1)
        ends[pile:pile + 1], tops[pile:pile + 1] = [j], [k]
    chain, k = [], tops[-1] if tops else -1
    while k >= 0:
        chain.append(anchors[k])
        k = back[k]
    i0 = j0 = 0
    for i, j in chain[::-1]:
        pairs += [*align(a[i0:i], b[j0:j], a0 + i0, b0 + j0), (a0 + i, b0 + j)]
        i0, j0 = i + 1, j + 1
    if chain:
        pairs += align(a[i0:], b[j0:], a0 + i0, b0 + j0)
    return pairs + tail[::-1]


def cover(found: list[tuple[str, int, int, int, int]]) -> tuple[int, list[tuple[str, int, int, int, int]]]:
    """The places of ``found`` that do not overlap and have the most words aligned, less those missing and in between."""
    found = sorted(found, key=lambda x: x[4])
    ends, sums, picks = [x[4] for x in found], [0], [(-1, -1)]
    for i, (_, n, size, first, last) in enumerate(found):
        before = bisect_left(ends, first)
        with_it = sums[before] + max(1, 3 * n - size - (last - first + 1))
        sums.append(max(sums[-1], with_it))
        picks.append((i, before) if with_it == sums[-1] else picks[-1])
    chosen, at = [], picks[-1]
    while at[0] >= 0:
        chosen.append(found[at[0]])
        at = picks[at[1]]
    return sums[-1], chosen[::-1]


def best_places(found: list[tuple[str, int, int, int, int]]) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first, last) of the best of the ``found`` (license, aligned, words, first, last) at each place.

    Where places overlap, the license that covers them best is taken; among equals, the one with more in the whole
    document.  Neighbouring passages of one license are one place.
    """
    def by_license(places):
        names = defaultdict(list)
        for x in places:
            names[x[0]].append(x)
        return {name: cover(own) for name, own in names.items()}

    total, taken, todo = by_license(set(found)), [], [set(found)]
    while todo:
        regions: list[list] = []
        end = -1
        for x in sorted(todo.pop(), key=lambda x: x[3:]):
            if x[3] > end:
                regions.append([])
            regions[-1].append(x)
            end = max(end, x[4])
        for region in regions:
            covers = by_license(region)
            chosen = covers[max(covers, key=lambda name: (covers[name][0], total[name][0], name))][1]
            taken += chosen
            firsts, lasts = [x[3] for x in chosen], [x[4] for x in chosen]
            rest = [x for x in region if bisect_left(lasts, x[3]) == bisect_right(firsts, x[4])]
            if rest:
                todo.append(rest)
    out: list[list] = []
    for name, n, size, first, last in sorted(taken, key=lambda x: x[3]):
        if out and out[-1][0] == name and first - out[-1][4] <= PASSAGE_WORDS:
            out[-1][1:3], out[-1][4] = [out[-1][1] + n, out[-1][2] + size], last
        else:
            out.append([name, n, size, first, last])
    return [(name, n / size, first, last) for name, n, size, first, last in out]


def rarest(words: np.ndarray, repeats: np.ndarray, needed: np.ndarray, counts: np.ndarray, missing: int) -> np.ndarray:
    """Few ``words`` of a notice, by their ``counts`` in the texts, of which each place that holds the notice has one.

    That is any ``needed`` word, or else more words (with their ``repeats`` in the notice) than the ``missing`` ones.
    """
    if len(needed):
        return needed[[np.argmin(counts[needed])]]
    order = np.argsort(counts[words], kind="stable")
    return words[order[:np.searchsorted(np.cumsum(repeats[order]), missing, "right") + 1]]


def within(places: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
    """Indices of the sorted ``places`` less than ``width`` from one of ``near`` (sorted), each once."""
    first, last = np.searchsorted(places, near - width, "right"), np.searchsorted(places, near + width)
    first[1:] = np.maximum(first[1:], last[:-1])
    rows, nth = each(last - first)
    return first[rows] + nth


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """One row per place of a document that holds at least ``coverage`` of a notice or of a passage of a license text.

    ``license`` is the one that fits best there.  ``coverage`` is the part of the words that are aligned, without regard
    to case or ASCII punctuation; ``first_word`` and ``last_word`` bound the place.  Only stretches a quarter longer than
    the notice that hold enough of its words are aligned, which loses none that could reach the coverage there.

    Null and empty texts hold no notice; empty notices are never found; repeated rows are reported each; an empty
    table gives no rows.
    """
    wanted = known_notices() if notices is None else [(name, text, False) for name, text in notices.items()]

    def scan(batches):
        hasher = WordHasher(lower=True, separators=SEPARATORS)
        split = lambda text: hasher.words([text.encode()])[0].tolist()
        common = {w for word in COMMON for w in split(word)}
        templates = [(name, words, {i for i, w in enumerate(words) if exact and w not in common})
                     for name, text, exact in wanted if (words := split(text))]
        known = np.unique(np.array([w for _, words, _ in templates for w in words], np.uint64))
        number = lambda words: np.unique(np.searchsorted(known, np.array(words, np.uint64)), return_counts=True)
        numbers = [(*number(words), number([words[i] for i in must])[0]) for _, words, must in templates]
        marked = np.zeros(1 << 20, bool)
        marked[known >> np.uint64(44)] = True
        for batch, raw in chunks(batches):
            ids, found = batch.column("doc_id").to_pylist(), defaultdict(list)
            words, _, _, begins, _ = hasher.words(raw)
            places = np.flatnonzero(marked[words >> np.uint64(44)])
            places = places[np.isin(words[places], known)]
            values = np.searchsorted(known, words[places])
            by_word = places[np.argsort(values, kind="stable")]
            bounds = np.cumsum([0, *np.bincount(values, minlength=len(known))])
            counts = np.diff(bounds)
            for (name, template, must), (own_numbers, own_counts, needed) in zip(templates, numbers):
                need, width = int(np.ceil(coverage * len(template))), len(template) * 5 // 4 + 1
                rare = rarest(own_numbers, own_counts, needed, counts, len(template) - need)
                near = np.sort(np.concatenate([by_word[bounds[w]:bounds[w + 1]] for w in rare.tolist()]))
                if not len(near) or not counts[needed].all():
                    continue
                member = np.zeros(len(known), bool)
                member[own_numbers] = True
                around = within(places, near, width)
                own = places[around[member[values[around]]]]
                if len(own) < need:
                    continue
                starts = own[:len(own) - need + 1][own[need - 1:] - own[:len(own) - need + 1] < width]
                starts = starts[np.searchsorted(near, starts + width) > np.searchsorted(near, starts)]
                if len(starts):  # how many words of the template each stretch holds, in any order
                    held = np.zeros(len(starts), np.int64)
                    required = set(needed.tolist())
                    for word, n in zip(own_numbers.tolist(), own_counts.tolist()):
                        at = by_word[bounds[word]:bounds[word + 1]]
                        here = np.searchsorted(at, starts + width) - np.searchsorted(at, starts)
                        held += np.where(here > 0, np.minimum(here, n), -len(template) if word in required else 0)
                    starts = starts[held >= need]
                whole = -1  # end of the last place that holds all of the template without a gap
                for start in starts.tolist():
                    if start <= whole:
                        continue
                    doc = int(np.searchsorted(begins, start, "right")) - 1
                    text = words[start:min(start + width, int(begins[doc + 1]))].tolist()
                    if len(text) < need:
                        continue
                    pairs = align(template, text)
                    if len(pairs) >= need and must <= {i for i, _ in pairs}:
                        first = start - int(begins[doc])
                        found[doc].append((name, len(pairs), len(template), first + pairs[0][1], first + pairs[-1][1]))
                        if len(pairs) == len(template) == pairs[-1][1] - pairs[0][1] + 1:
                            whole = start + pairs[-1][1]
            rows = [(ids[doc], *place) for doc in sorted(found) for place in best_places(found[doc])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.float64(), pa.int64(),
                                                                 pa.int64()])],
                    ["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), as_bytes().alias("text")).mapInArrow(scan, FOUND)
