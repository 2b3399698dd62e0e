"""Changes between resume versions, on resumes made up for the test."""

import datetime as dt
import json

from driftline.operators.resume_history import change_history

T = dt.datetime(2025, 3, 1)


def test_changes_of_each_version(spark):
    stored = [(1, json.dumps({"basic": {"id": 1, "name": "a"}, "work": {"7": {"title": "x", "n": 1}, "8": {"title": "y"}}})),
              (2, ""), (3, "[1]"), (4, None)]
    second = {"work": {"8": {"title": "y", "city": None}, "7": {"n": 2, "title": "X", "tags": {"a": 1, "b": 2}}, "9": {"x": None}},
              "basic": {"name": "a", "id": 1}}
    third = {"basic": {"id": 1, "name": "a"}, "work": [
        {"id": 7, "n": 5}, {"id": "7", "n": 2, "title": "X", "tags": {"b": 2, "a": 1}}, {"title": "no id"}, 5]}
    sent = [(0, 12, T, third), (0, 11, T, second), (0, 11, T, second), (1, 5, T, {"basic": {"id": 2}, "skill": None}),
            (1, 6, T, {"contact": {"name": "without id"}}), (1, 7, T, [1])]
    messages = spark.createDataFrame([("resume_hub", p, o, t, json.dumps(v)) for p, o, t, v in sent]
                                     + [("resume_hub", 1, 8, T, "{broken"), ("resume_hub", 1, 9, T, None), ("other", 0, 1, T, "{}")],
                                     "topic string, partition int, offset bigint, arrival_ts timestamp, value string")
    got = {(r.offset, r.resume_id, r.section, r.entry_id, r.change, tuple(r.changed_fields or ()))
           for r in change_history(messages, spark.createDataFrame(stored, "id bigint, document string")).collect()}
    assert got == {
        (11, 1, "work", "7", "edited", ("n", "tags", "title")),
        (12, 1, "work", "7", "edited", ("id",)), (12, 1, "work", "8", "removed", ()), (12, 1, "work", "2", "added", ()),
        (5, 2, "basic", "", "added", ()),
    }
