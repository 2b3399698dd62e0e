"""Incremental tagging on resumes made up for the test: only new requests are sent, in any batch split."""

import datetime as dt
import json

import pytest

from driftline.jobs import streams
from driftline.sources.tables import MESSAGE_SCHEMA
from driftline.streaming import tagging

T0 = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
JOB = {"position_name": "cook", "corporation_name": "inn", "is_deleted": "N"}
DOCUMENTS = [
    {"basic": {"id": 1}, "work": {"0": JOB}},
    {"work": [{**JOB, "reason": None, "industry_name": ""}], "basic": {"id": 1, "name": ""}, "language": {}},  # the same
    {"basic": {"id": 1}, "work": {"0": {**JOB, "position_name": "baker"}}},  # another position
    {"basic": {"id": 1}, "work": {"0": JOB}, "education": {"7": {"school_name": "s"}}},
    {"basic": {"id": 2}, "work": {"0": JOB}},
    {"basic": {"id": 2}, "work": None},
    {"basic": {}, "work": {"0": JOB}},
]


@pytest.mark.parametrize("files", [1, 100])
def test_only_changed_requests_are_sent(spark, scratch, files):
    for i, d in enumerate([*map(json.dumps, DOCUMENTS), '{"basic": {"id": 1}, "cut']):
        spark.createDataFrame([("data_hub", None, d, "resume_hub", 0, i, T0 + dt.timedelta(minutes=i))], MESSAGE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for name, schema in {"resume_activity": "resume_id long, days7_deliver_num int, days7_update_num int",
                         "resume_store": "id long, tags string", "tagger_replies": "resume_id long, tagger string, reply string, "
                                                                                    "replied_at timestamp"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")

    def service():
        def call(request):
            if request["tagger"] == "cv_trade":
                raise RuntimeError("down")
            if request["tagger"] == "cv_workyear":
                return json.dumps({"err_no": 0, "results": 25})
            return json.dumps({"err_no": 0, "results": {"0": {"phrase": "VP"}}})

        return call

    got = {}
    for r in streams.incremental_resume_tagging(spark, scratch, f"{scratch}/in", files, f"{scratch}/work",
                                                tagging.called_answers(service)).collect():
        got.setdefault(r.offset, {})[r.tagger] = (r.sent, r.results_json is not None)
    on_work = {"cv_trade", "cv_title", "cv_tag", "cv_entity", "cv_workyear", "cv_quality", "cv_feature", "cv_resign"}
    assert {o: set(t) for o, t in got.items()} == {0: on_work, 1: on_work, 2: on_work, 3: on_work | {"cv_education"}, 4: on_work,
                                                   5: {"cv_feature", "cv_resign"}}
    sent = {o: {t for t, (s, _) in row.items() if s} for o, row in got.items()}
    assert sent[0] == sent[4] == on_work and sent[1] == {"cv_trade"}
    assert sent[2] == on_work - {"cv_quality"} - {"cv_tag"}  # the title is no part of these two
    assert sent[3] == {"cv_trade", "cv_education", "cv_workyear", "cv_feature", "cv_resign"}
    assert all(ok == (t != "cv_trade") for row in got.values() for t, (_, ok) in row.items())
