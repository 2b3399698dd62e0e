import json
import zlib

import pyarrow as pa

from driftline.operators import resumes as rs
from tests.helpers import messages


def _docs(spark, docs):
    return rs.ingest_resumes(messages(spark, [("data_hub", json.dumps(d, ensure_ascii=False)) for d in docs])
                             .withColumn("topic", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(
                                 "resume_hub")))


def test_employment_status_rules(spark):
    docs = [
        {"basic": {"id": 1, "current_status": 1}, "work": None},
        {"basic": {"id": 2, "current_status": 0}, "work": {}},
        {"basic": {"id": 3, "current_status": 0}, "work": {"9": {"sort_id": 1, "end_time": "2020-1"}}},
        {"basic": {"id": 4, "current_status": 0}, "work": [{"sort_id": 1, "end_time": " "}]},
    ]
    got = {r["resume_id"]: r["status"] for r in rs.employment_status(_docs(spark, docs)).collect()}
    assert got == {1: 2, 2: 0, 3: 1, 4: 0}


def test_order_and_tenure(spark):
    starts = ["2013年", "2013年09月", "2014年11月", "2018年1月", "2018年11月"]
    work = {str(i): {"start_time": s, "end_time": ""} for i, s in enumerate(starts)}
    work["9"] = {"start_time": "2020年3月", "end_time": "2021-2"}
    work["8"] = {"start_time": "2021-2", "end_time": "2020年3月"}
    work["7"] = {"start_time": "", "end_time": "bad"}
    df = _docs(spark, [{"basic": {"id": 5}, "work": work}])
    order = [r["work_id"] for r in rs.order_work_history(df).orderBy("pos").collect()]
    assert order[:3] == ["8", "9", "4"] and order[3:7] == ["3", "2", "1", "0"] and order[-1] == "7"
    ten = {r["work_id"]: r["tenure_months"] for r in rs.job_tenure(df, 2025, 3).collect()}
    assert ten["9"] == 11 and ten["8"] == -1 and ten["7"] == 0 and ten["0"] is None
    assert ten["4"] == (2025 - 2018) * 12 + (3 - 11)


def test_career_span(spark):
    df = _docs(spark, [{"basic": {"id": 6}, "work": {"1": {"start_time": "2020-5", "end_time": "2021-1"},
                                                     "2": {"start_time": "", "end_time": ""}}},
                       {"basic": {"id": 7}, "work": {"1": {"start_time": "2019-5", "end_time": "2021-1"}}}])
    got = {r["resume_id"]: (str(r["first_start"]), r["last_end"], r["ongoing"]) for r in rs.career_span(df).collect()}
    assert got[6] == ("2020-05-01", None, True)
    assert got[7][2] is False and str(got[7][1]) == "2021-01-01"


def test_decode_archive_forms(spark):
    doc = '{"a": 1}'.encode()
    raw = zlib.compress(doc)
    rows = [(1, raw), (2, raw.hex().encode()), (3, None), (4, b"not zlib")]
    df = spark.createDataFrame(rows, "id bigint, compress binary")
    got = {r["id"]: (r["document"], r["decode_status"]) for r in rs.decode_archive(df).collect()}
    assert got == {1: ('{"a": 1}', "raw"), 2: ('{"a": 1}', "hex"), 3: ("", "null"), 4: (None, "failed")}


def test_documents_are_decoded_a_few_at_a_time():
    blobs = [zlib.compress(f'{{"a": {i}}}'.encode()) for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "compress": blobs})
    parts = list(rs.decode_batches([batch], "compress"))
    assert max(p.num_rows for p in parts) == rs.DECODED_ROWS < 1000
    assert pa.Table.from_batches(parts).to_pylist() == [
        {"id": i, "document": f'{{"a": {i}}}', "decode_status": "raw"} for i in range(1000)]


def test_tagger_results_latest_and_ok(spark):
    rows = [(1, "cv_workyear", '{"err_no":0,"results":126}', "2025-03-01 00:00:00"),
            (1, "cv_workyear", '{"err_no":0,"results":7}', "2025-03-02 00:00:00"),
            (2, "cv_title", '{"err_no":0,"results":{"10":{"phrase":"VP","level":4,"id":9}}}', "2025-03-01 00:00:00"),
            (3, "cv_quality", '{"err_no":1,"results":{}}', "2025-03-01 00:00:00"),
            (4, "cv_quality", '{"err_no":0,"results":{"score":5.5}', "2025-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "resume_id bigint, tagger string, reply string, replied_at string") \
        .selectExpr("resume_id", "tagger", "reply", "to_timestamp(replied_at) AS replied_at")
    got = {r["resume_id"]: r for r in rs.tagger_results(df).collect()}
    assert got[1]["workyear_months"] == 7 and got[1]["ok"]
    assert got[2]["title_tags"]["10"]["phrase"] == "VP"
    assert not got[3]["ok"] and got[3]["results_json"] is None
    assert not got[4]["ok"]
