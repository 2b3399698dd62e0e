"""Tagging of incoming resumes that asks a tagger only about requests it has not answered yet."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from driftline.functions.grouping import latest_per_key
from driftline.operators import resumes as rs
from driftline.operators.providers import apply_provider
from driftline.sinks import tables as sinks
from driftline.sources.tables import MESSAGE_KEY
from driftline.streaming.runner import sub

# What each tagger is asked about: sections with their fields (all fields where none are named).  The first section must
# have entries.  cv_quality gets features made from the answers of others, so only its condition stands here.
SECTIONS = {
    "cv_trade": {"work": ("position_name", "corporation_name", "corporation_desc", "industry_name")},
    "cv_title": {"work": ("position_name",)},
    "cv_tag": {"work": ("title_name", "responsibilities", "corporation_name", "industry_name")},
    "cv_entity": {"work": ("position_name", "responsibilities"), "project": ("name", "describe", "responsibilities")},
    "cv_education": {"education": ("school_name", "discipline_name", "degree"), "basic": ("degree",)},
    "cv_workyear": {"work": (), "education": ()},
    "cv_language": {"language": ("certificate", "name", "level")},
    "cv_certificate": {"certificate": ()},
    "cv_quality": {"work": ()},
}
WHOLE = ("cv_feature", "cv_resign")  # these get the whole document
REQUEST = ArrayType(StructType([StructField("tagger", StringType()), StructField("request", StringType())]))
ANSWER = ["resume_id", "tagger", "digest"]


def _filled(x):
    """``x`` without fields that are null or empty text."""
    return {k: _filled(v) for k, v in x.items() if v not in (None, "")} if isinstance(x, dict) else x


def requests_of(text: str) -> list[tuple[str, str]]:
    """(tagger, request) of one resume document; equal requests have equal text."""
    document = json.loads(text)
    if isinstance(document.get("work"), list):
        document["work"] = {str(i): job for i, job in enumerate(document["work"])}
    document = {k: _filled(v) for k, v in document.items() if v not in (None, "", {}, [])}
    out = {tagger: document for tagger in WHOLE}
    for tagger, sections in SECTIONS.items():
        if next(iter(sections)) in document:
            out[tagger] = request = {}
            for name, fields in sections.items():
                section = document.get(name)
                pick = lambda x: {f: x[f] for f in fields if f in x} if fields and isinstance(x, dict) else x
                if section:
                    request[name] = pick(section) if name == "basic" else {k: pick(e) for k, e in section.items()} \
                        if isinstance(section, dict) else section
    return [(tagger, json.dumps(request, sort_keys=True, ensure_ascii=False)) for tagger, request in out.items()]


@F.pandas_udf(REQUEST)
def tagger_requests(documents: pd.Series) -> pd.Series:
    return documents.map(requests_of)


def stored_answers(results: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A service that answers from the table of typed tagger results."""
    ok = results.where("ok").select("resume_id", "tagger", "results_json")
    return lambda requests: requests.join(ok, ["resume_id", "tagger"], "left").select(*MESSAGE_KEY, "tagger", "results_json")


def called_answers(make_service, time_limit: float = 1.0, attempts: int = 4) -> Callable[[DataFrame], DataFrame]:
    """A service of calls: ``make_service()`` returns ``call(request) -> reply text`` (see ``apply_provider``)."""
    def ask(requests: DataFrame) -> DataFrame:
        rows = requests.select(*MESSAGE_KEY, "tagger", F.struct("resume_id", "tagger", "request").alias("_request"))
        called = apply_provider(rows, make_service, "_request", attempts, time_limit=time_limit, judge=rs.reply_outcome)
        return called.select(*MESSAGE_KEY, "tagger", F.get_json_object("result", "$.results").alias("results_json"))

    return ask


def answer(requests: DataFrame, kept: DataFrame | None, ask, path: str) -> DataFrame:
    """``requests`` with ``sent`` and ``results_json``, written to ``path``.

    A request that ``kept`` has an answer for is not sent.  Of equal ones the first is sent, and the others only if it got
    no good answer.
    """
    spark, columns = requests.sparkSession, [*MESSAGE_KEY, "arrival_ts", *ANSWER]
    first = Window.partitionBy(*ANSWER).orderBy("arrival_ts", "partition", "offset")
    if kept is None:
        kept = requests.select(*ANSWER, F.lit("").alias("results_json")).limit(0)
    rows = requests.join(kept.withColumnRenamed("results_json", "_kept"), ANSWER, "left").withColumn("_nth", F.row_number().over(first))
    rows.write.mode("overwrite").parquet(sub(path, "asked"))
    rows = spark.read.parquet(sub(path, "asked"))
    new = rows.where("_kept IS NULL")
    ask(new.where("_nth = 1")).write.mode("overwrite").parquet(sub(path, "first"))
    got = new.where("_nth = 1").select(*MESSAGE_KEY, *ANSWER).join(spark.read.parquet(sub(path, "first")), [*MESSAGE_KEY, "tagger"])
    later = new.where("_nth > 1").join(got.select(*ANSWER, F.col("results_json").alias("_first")), ANSWER)
    again = ask(later.where("_first IS NULL"))
    parts = [rows.where("_kept IS NOT NULL").select(*columns, F.lit(False).alias("sent"), F.col("_kept").alias("results_json")),
             new.where("_nth = 1").join(spark.read.parquet(sub(path, "first")), [*MESSAGE_KEY, "tagger"])
             .select(*columns, F.lit(True).alias("sent"), "results_json"),
             later.where("_first IS NOT NULL").select(*columns, F.lit(False).alias("sent"), F.col("_first").alias("results_json")),
             later.where("_first IS NULL").join(again, [*MESSAGE_KEY, "tagger"])
             .select(*columns, F.lit(True).alias("sent"), "results_json")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out.write.mode("overwrite").parquet(sub(path, "answers"))
    return spark.read.parquet(sub(path, "answers"))


def quality_requests(messages: DataFrame, answers: DataFrame) -> DataFrame:
    """(topic, partition, offset, request) for cv_quality: features of each message's resume and of the answers about it."""
    one = F.xxhash64(*MESSAGE_KEY)  # answers belong to a message here, not to a resume
    resumes = rs.ingest_resumes(messages).withColumn("resume_id", one)
    results = answers.select(
        one.alias("resume_id"), "tagger", F.col("results_json").isNotNull().alias("ok"), "results_json",
        F.when(F.col("tagger") == "cv_workyear", F.col("results_json").try_cast("int")).alias("workyear_months"),
        F.when(F.col("tagger") == "cv_title", F.from_json("results_json", rs.TITLE_TAGS)).alias("title_tags"))
    features = rs.quality_features(resumes, rs.merge_degree(resumes, results), results).drop("resume_id")
    return features.select(*MESSAGE_KEY, F.to_json(F.struct(*[c for c in features.columns if c not in MESSAGE_KEY])).alias("_features"))


def tagging_handler(work: str, ask, activity: DataFrame, store: DataFrame):
    """Asks the taggers about each batch of resumes and keeps their good answers for later batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, tagged, scratch = batch.sparkSession, sub(work, "tagged"), sub(work, f"steps/batch_id={batch_id}")
        batch = batch.where(F.col("topic") == rs.RESUME_TOPIC).persist()
        resume_id = F.get_json_object("value", "$.basic.id").try_cast("bigint")
        resumes = batch.where(F.try_parse_json("value").isNotNull()).withColumn("resume_id", resume_id).where("resume_id IS NOT NULL")
        behaviour = rs.attach_behavior(resumes, activity, store)
        requests = (resumes.select(*MESSAGE_KEY, "arrival_ts", "resume_id", F.explode(tagger_requests("value")).alias("_r"))
                    .select("*", "_r.*").drop("_r").join(behaviour.drop("resume_id"), MESSAGE_KEY))
        extra = F.when(F.col("tagger") == "cv_resign", F.to_json(F.struct("times_deliver", "times_update", "history")))
        requests = requests.withColumn("request", F.concat_ws("\n", "request", extra)).drop("times_deliver", "times_update", "history")
        requests.write.mode("overwrite").parquet(sub(scratch, "requests"))
        requests = spark.read.parquet(sub(scratch, "requests"))
        digest = F.sha2("request", 256)
        kept = None
        if sinks.has_batches(spark, tagged):
            earlier = sinks.read_batches(spark, tagged).where((F.col("batch_id") < batch_id) & F.col("results_json").isNotNull())
            kept = latest_per_key(earlier.select(*ANSWER, "results_json", "arrival_ts"), ANSWER, ["arrival_ts"]).drop("arrival_ts")
        answers = answer(requests.where("tagger != 'cv_quality'").withColumn("digest", digest), kept, ask, sub(scratch, "others"))
        quality = (requests.where("tagger = 'cv_quality'").drop("request").join(quality_requests(batch, answers), MESSAGE_KEY)
                   .withColumnRenamed("_features", "request").withColumn("digest", digest))
        answers = answers.unionByName(answer(quality, kept, ask, sub(scratch, "quality")))
        sinks.write_batch(answers, tagged, batch_id)
        batch.unpersist()

    return handle
