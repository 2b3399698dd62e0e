import math
import random
from collections import Counter

from driftline.operators import geo, text
from driftline.operators.text import normalize_text


def test_cosine_example(spark):
    left = spark.createDataFrame([("中中文",), ("abc",)], "a string")
    right = spark.createDataFrame([("中文",)], "b string")
    got = text.cosine_join(left, "a", right, "b", threshold=0.0).collect()
    assert len(got) == 1 and abs(got[0]["cosine"] - 3 / math.sqrt(10)) < 1e-12


def test_edit_example(spark):
    left = spark.createDataFrame([("kitten",), ("abcdefghij",)], "a string")
    right = spark.createDataFrame([("sitting", 1), ("abcdefghiX", 2), ("xbcdefghiX", 3)], "b string, id bigint")
    got = {(r["a"], r["id"]): r["similarity"] for r in text.edit_join(left, "a", right, "b", 0.8, ["id"]).collect()}
    assert got == {("abcdefghij", 2): 0.9, ("abcdefghij", 3): 0.8}
    low = text.edit_join(left, "a", right, "b", 0.4, ["id"]).collect()
    assert any(r["a"] == "kitten" and abs(r["similarity"] - 4 / 7) < 1e-12 for r in low)


def test_joins_equal_all_pairs_and_compare_few(spark):
    """Made-up street addresses: numbers and letters changed, added and removed at random."""
    rng = random.Random(5)
    streets = ["".join(rng.choice("东南西北中山人民大学路街巷里") for _ in range(rng.randint(1, 14))) for _ in range(60)]

    def changed(text):
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "号", "甲", "😀"]) + text[at + rng.randint(0, 1):]
        return text

    names = [[*{"上海市" + changed(rng.choice(streets)) for _ in range(150)}, "", "路", None] for _ in range(2)]
    left, right = (spark.createDataFrame([(n,) for n in x], f"{c} string") for x, c in zip(names, ("_l", "_r")))

    def edits(x, y):
        row = list(range(len(y) + 1))
        for i, a in enumerate(x, 1):
            before, row[0] = row[0], i
            for j, b in enumerate(y, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
        return row[-1]

    texts = [[t for t in x if t] for x in names]
    for percent in (60, 80, 90):
        want = {(x, y) for x in texts[0] for y in texts[1]
                if 100 * edits(x, y) <= (100 - percent) * max(len(x), len(y))}
        assert {(r[0], r[1]) for r in text.edit_join(left, "_l", right, "_r", percent / 100).collect()} == want
    assert text.edit_candidates(left, right, 0.9).count() < len(texts[0]) * len(texts[1]) / 10

    def cosine(x, y):
        x, y = (Counter(c for c in t if "一" <= c <= "龥") for t in (x, y))
        norms = math.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values()))
        return sum(n * y[c] for c, n in x.items()) / norms if norms else 0

    want = {(x, y) for x in texts[0] for y in texts[1] if cosine(x, y) >= 0.93}
    assert {(r[0], r[1]) for r in text.cosine_join(left, "_l", right, "_r", 0.93).collect()} == want


def test_normalize_escapes_and_full_width(spark):
    df = spark.createDataFrame([(1, r"中😀x\ty\nＡ１　！"), (2, None)], "id int, address string")
    got = {r["id"]: r["normalized"] for r in normalize_text(df, "address").collect()}
    assert got == {1: "中😀x\ty\nA1 !", 2: None}


def test_shard_rules(spark):
    ids = spark.createDataFrame([(4_999_999,), (5_000_000,), (40_000_000,), (40_000_001,), (80_000_000,),
                                 (80_000_001,)], "id bigint")
    got = {r["id"]: (r["range_shard"], r["banded_shard"]) for r in geo.shard_assignment(ids).collect()}
    assert got[4_999_999][0] == 0 and got[5_000_000][0] == 1
    assert [got[i][1] for i in (40_000_000, 40_000_001, 80_000_000, 80_000_001)] == [0, 9, 8, 17]


def test_nearby_matches_brute_force_at_high_latitude(spark):
    pts = spark.createDataFrame([("p", 10.0, 70.0), ("q", 116.4, 39.9)], "address string, lng double, lat double")
    stations = spark.createDataFrame(
        [(i, f"s{i}", 10.0 + 0.004 * i, 70.0 + 0.001 * (i % 3), "a;b") for i in range(-12, 13)]
        + [(100, "far", 116.5, 39.9, "x")], "station_id int, name string, lng double, lat double, lines string")
    got = {(r["address"], r["station_id"], r["distance"]) for r in geo.nearby(pts, stations).collect()}

    def hav(lng1, lat1, lng2, lat2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
        return math.floor(2 * 6371000 * math.asin(math.sqrt(a)) + 0.5)

    exp = set()
    for a, lng, lat in [("p", 10.0, 70.0), ("q", 116.4, 39.9)]:
        for r in stations.collect():
            d = hav(lng, lat, r["lng"], r["lat"])
            if d <= 1000:
                exp.add((a, r["station_id"], d))
    assert got == exp and exp


def test_metro_lines_skip_empty_pieces(spark):
    st = spark.createDataFrame([(1, "s", 0.0, 0.0, "L1;;L2;", 7)],
                               "station_id int, name string, lng double, lat double, lines string, city_id int")
    al = spark.createDataFrame([("L1", 7, 5), ("L1", 7, 3)], "name string, city_id int, metro_id int")
    got = [(r["line_pos"], r["line_name"], r["metro_id"]) for r in geo.resolve_lines(st, al).orderBy("line_pos").collect()]
    assert got == [(0, "L1", 3), (1, "L2", None)]


def test_cosine_pairs_are_scored_where_they_meet(spark):
    """Texts that only share a character add no rows to a later join or grouping."""
    texts = spark.createDataFrame([("中中文",), ("中文",), ("中国",)], "a string")
    plan = text.cosine_join(texts, "a", texts.withColumnRenamed("a", "b"), "b", 0.9)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 3  # the order of the characters on each side, and the meeting
