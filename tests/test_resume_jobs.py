"""Resume jobs that write: the refreshed store and the enrichment, on messages made up for the tests."""

import datetime as dt
import json
import zlib

from pyspark.sql import functions as F

from driftline.jobs import resumes
from driftline.operators import resumes as rs
from driftline.sources.tables import MESSAGE_SCHEMA, read_messages

T0 = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)


def feed(spark, documents):
    rows = [("data_hub", key, text, "resume_hub", 0, i, T0 + dt.timedelta(minutes=i)) for i, (key, text) in enumerate(documents)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_refreshed_store_takes_the_newest_document_and_keeps_bad_bytes(spark):
    old, stored = zlib.compress(b'{"old": 1}'), dt.datetime(2024, 1, 1)
    new = '{ "basic": {"id": 1, "resume_updated_at": "2025-01-02 03:04:05", "work_experience": 9} }'
    store = spark.createDataFrame([(1, 3, stored, old, "{}"), (2, 4, stored, old, "t"), (3, None, None, b"not zlib", None),
                                   (4, None, None, None, None)],
                                  "id long, work_experience int, resume_updated_at timestamp, compress binary, tags string")
    messages = feed(spark, [(None, '{"basic": {"id": 1}, "first": 1}'), (None, new), ("5", '{"work": null}'), (None, "{}"),
                            (None, '{"basic": {"id": 2}, "cut')])
    for _ in range(2):  # again on the store it made
        store = rs.refresh_store(messages, store)
        got = {r.id: r for r in store.withColumn("d", rs.inflate_documents(F.col("compress"))).collect()}
        assert {i: (r.d.document, r.source, r.tags) for i, r in got.items()} == {
            1: (new, "feed", "{}"), 2: ('{"old": 1}', "store", "t"), 3: (None, "store", None), 4: ("", "store", None),
            5: ('{"work": null}', "feed", None)}
        assert got[1].resume_updated_at == dt.datetime(2025, 1, 2, 3, 4, 5) and got[2].resume_updated_at == stored
        assert bytes(got[3].compress) == b"not zlib" and got[1].d.decode_status == "hex" and got[1].work_experience == 9
        assert got[5].resume_updated_at is None


def test_refresh_job_changes_no_document_the_second_time(spark, sf001, scratch):
    first = resumes.refresh_resume_store(spark, sf001, target=f"{scratch}/store")
    again = resumes.refresh_resume_store(spark, sf001, spark.read.parquet(f"{scratch}/store/snapshot=0"), f"{scratch}/store")
    rows = lambda df: {tuple(r) for r in df.collect()}
    assert rows(first) == rows(again) and len(rows(first)) == first.count()
    decoded = {r.id: r.document for r in rs.decode_archive(spark.read.parquet(f"{sf001}/resume_store.parquet")).collect()}
    kept = {r.id: r.document for r in first.where("source = 'store'").collect()}
    assert kept and all(decoded[i] == d for i, d in kept.items())


def small_tables(spark, sf, root, extra):
    """The tables of ``sf`` with messages added to the feed."""
    messages = read_messages(spark, f"{sf}/feed_messages.parquet")
    messages.unionByName(extra).write.parquet(f"{root}/feed_messages.parquet")
    for name in ("tagger_replies", "resume_activity", "resume_store", "resume_sources"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_enrichment_equals_its_parts_also_without_an_id(spark, data_root, scratch):
    nameless = json.dumps({"basic": {"current_status": 0, "degree": 2}, "work": {"1": {"sort_id": 1, "end_time": "2020-1"}}})
    extra = feed(spark, [(None, nameless)]).withColumn("partition", F.lit(99))
    root = small_tables(spark, f"{data_root}/sf0.001", scratch, extra)
    got = {(r.topic, r.partition, r.offset): r for r in resumes.resume_enrichment(spark, root).collect()}
    row = got["resume_hub", 99, 0]
    assert (row.resume_id, row.status, row.degree, row.times_deliver, row.tags) == (None, 1, 2, 0, None)
    parts = {"employment_status": ["status"], "merge_degree": ["declared_degree", "degree"], "attach_behavior": ["times_deliver", "history"],
             "quality_features": ["corpnames", "ranktitleid", "workexpyears"]}
    for job, columns in parts.items():
        rows = getattr(resumes, job)(spark, root).collect()
        assert rows and all(got[r.topic, r.partition, r.offset][c] == r[c] for r in rows for c in columns)
    ok = {}
    for r in resumes.tagger_results(spark, root).where("ok").collect():
        ok.setdefault(r.resume_id, {})[r.tagger] = r.results_json
    assert all((r.tags or {}) == ok.get(r.resume_id, {}) for r in got.values())


def test_attached_sources_and_typed_tags(spark, data_root):
    root = f"{data_root}/sf0.001"
    kept = {}
    for r in spark.read.parquet(f"{root}/resume_sources.parquet").where("is_deleted = 'N'").collect():
        kept.setdefault(r.resume_id, []).append(r.id)
    rows = resumes.attach_sources(spark, root).collect()
    assert rows and all([s.id for s in r.sources or []] == sorted(kept.get(r.resume_id, []))[:1000] for r in rows)
    ok = {(r.resume_id, r.tagger): r.results_json for r in resumes.tagger_results(spark, root).where("ok").collect()}
    tags = resumes.resume_tags(spark, root).collect()
    assert {r.resume_id for r in tags} == {i for i, _ in ok}
    for r in tags:
        assert (r.cv_workyear is None) == ((r.resume_id, "cv_workyear") not in ok)
        if r.cv_title is not None:
            want = json.loads(ok[r.resume_id, "cv_title"])
            assert {k: v["phrase"] for k, v in r.cv_title.items()} == {k: v.get("phrase") for k, v in want.items()}
