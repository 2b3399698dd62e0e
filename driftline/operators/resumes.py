"""Resume documents: ingest, decode, export and the data work around the taggers.

Per-resume logic (current job, ordering, tenure, spans, features) runs on the
nested columns of one row with higher-order functions, so it needs no
shuffle; only lookups keyed by resume id are joins.
"""

from __future__ import annotations

import json
import re
import zlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from driftline.functions.grouping import latest_per_key
from driftline.functions.textfn import is_blank
from driftline.functions.timefn import parse_utc, utc_text
from driftline.operators.providers import apply_provider
from driftline.sources.tables import MESSAGE_KEY

RESUME_TOPIC = "resume_hub"

WORK = ("struct<id:string,start_time:string,end_time:string,so_far:string,corporation_name:string,"
        "industry_name:string,architecture_name:string,position_name:string,title_name:string,station_name:string,"
        "reporting_to:string,subordinates_count:int,responsibilities:string,management_experience:string,"
        "work_type:string,basic_salary:double,bonus:double,annual_salary:double,corporation_desc:string,"
        "scale:string,city:string,corporation_type:string,reason:string,is_oversea:string,achievement:string,"
        "corporation_id:int,industry_ids:string,is_deleted:string,created_at:string,updated_at:string,"
        "sort_id:int,title_category_id:int,architecture_id:int,position_id:int>")
EDUCATION = ("struct<id:string,start_time:string,end_time:string,so_far:string,school_name:string,"
             "discipline_name:string,degree:int,is_entrance:string,discipline_desc:string,is_deleted:string,"
             "sort_id:int,created_at:string,updated_at:string>")
LANGUAGE = "struct<id:string,name:string,certificate:string,level:string,is_deleted:string>"
CERTIFICATE = "struct<id:string,name:string,startTime:string,description:string,is_deleted:string,sort_id:int>"
PROJECT = ("struct<id:string,start_time:string,end_time:string,name:string,describe:string,responsibilities:string,"
           "position_name:string,corporation_name:string,is_deleted:string,sort_id:int>")
BASIC = ("struct<id:bigint,name:string,current_status:int,degree:int,school_name:string,work_experience:int,"
         "resume_updated_at:string,expect_city_names:string,gender:string,is_deleted:string,self_remark:string>")
RESUME_INFO = "struct<id:bigint,user_id:bigint,work_experience:int,resume_updated_at:string,is_deleted:string>"
CONTACT = "struct<name:string,phone:bigint,email:string,is_deleted:string>"

DOCUMENT = (f"struct<basic:{BASIC},resume_info:{RESUME_INFO},work:map<string,{WORK}>,"
            f"education:map<string,{EDUCATION}>,language:map<string,{LANGUAGE}>,"
            f"certificate:map<string,{CERTIFICATE}>,project:map<string,{PROJECT}>,contact:{CONTACT}>")
WORK_LIST = f"struct<work:array<{WORK}>>"


def ingest_resumes(messages: DataFrame, topic: str = RESUME_TOPIC) -> DataFrame:
    """Serialized resume documents -> one typed nested row per message.

    ``work`` given as a list is keyed by its 0-based position; a document
    that is not valid JSON is left out (see :func:`unreadable_resumes`).
    """
    rows = messages.where(F.col("topic") == F.lit(topic)).dropDuplicates(MESSAGE_KEY)
    val = F.col("value")
    doc = F.from_json(val, DOCUMENT)
    as_list = F.from_json(val, WORK_LIST)["work"]
    keyed = F.map_from_arrays(F.transform(as_list, lambda _, i: i.cast("string")), as_list)
    parsed = rows.where(F.try_parse_json(val).isNotNull()).select(
        "topic", "partition", "offset", "arrival_ts", "key", doc.alias("_d"), as_list.alias("_list"),
        keyed.alias("_keyed"))
    rid = F.coalesce(F.col("key").try_cast("bigint"), F.col("_d.basic.id"), F.col("_d.resume_info.id"))
    work = F.when(F.col("_list").isNotNull(), F.col("_keyed")).otherwise(F.col("_d.work"))
    return parsed.select("topic", "partition", "offset", "arrival_ts", rid.alias("resume_id"),
                         F.col("_d.basic").alias("basic"), F.col("_d.resume_info").alias("resume_info"),
                         work.alias("work"), F.col("_d.education").alias("education"),
                         F.col("_d.language").alias("language"), F.col("_d.certificate").alias("certificate"),
                         F.col("_d.project").alias("project"), F.col("_d.contact").alias("contact"))


def unreadable_resumes(messages: DataFrame, topic: str = RESUME_TOPIC) -> DataFrame:
    rows = messages.where((F.col("topic") == F.lit(topic)) & F.try_parse_json(F.col("value")).isNull())
    return rows.dropDuplicates(MESSAGE_KEY).select("topic", "partition", "offset", "value",
                                                   F.lit("unreadable_json").alias("reject_reason"))


def work_entries(resumes: DataFrame) -> DataFrame:
    """One row per resume and work entry, with the entry key as ``work_id``."""
    return resumes.select("topic", "partition", "offset", "resume_id",
                          F.explode("work").alias("work_id", "job"))


def current_job(work: Column) -> Column:
    """The entry with sort_id 1 (the smallest key among several), as struct(key, value)."""
    hits = F.filter(F.map_entries(work), lambda e: F.coalesce(e["value"]["sort_id"] == 1, F.lit(False)))
    return F.try_element_at(F.array_sort(hits), F.lit(1))


def employment_status(resumes: DataFrame) -> DataFrame:
    """2 without a work section; 1 when declared 1 or the current job has an end; else 0."""
    cur = current_job(F.col("work"))
    ended = F.coalesce(~is_blank(cur["value"]["end_time"]), F.lit(False))
    declared = F.coalesce(F.col("basic.current_status") == 1, F.lit(False))
    status = F.when(F.col("work").isNull(), 2).when(declared | ended, 1).otherwise(0)
    return resumes.select("topic", "partition", "offset", "resume_id", status.alias("status"))


def promote_current_job(resumes: DataFrame) -> DataFrame:
    cur = current_job(F.col("work"))
    v = cur["value"]
    return resumes.select("topic", "partition", "offset", "resume_id", cur["key"].alias("work_id"),
                          *[v[c].alias(c) for c in ("corporation_name", "industry_name", "position_name",
                                                    "title_name", "start_time", "end_time", "corporation_id")])


_YM = r"^([0-9]{4})(?:年([0-9]{1,2})月|-([0-9]{1,2}))$"
_YEAR_ONLY = r"^([0-9]{4})年$"


def year_month(text: Column, allow_year_only: bool = False) -> Column:
    """struct(year, month) from yyyy年M月 / yyyy-M (and yyyy年 with month 0 when allowed); null otherwise."""
    y = F.regexp_extract(text, _YM, 1)
    m = F.coalesce(F.nullif(F.regexp_extract(text, _YM, 2), F.lit("")), F.regexp_extract(text, _YM, 3))
    ok = text.rlike(_YM) & (m.cast("int") >= 1) & (m.cast("int") <= 12)
    full = F.when(ok, F.struct(y.cast("int").alias("year"), m.cast("int").alias("month")))
    if not allow_year_only:
        return full
    yo = F.when(text.rlike(_YEAR_ONLY), F.struct(F.regexp_extract(text, _YEAR_ONLY, 1).cast("int").alias("year"),
                                                  F.lit(0).alias("month")))
    return F.coalesce(full, yo)


def order_work_history(resumes: DataFrame) -> DataFrame:
    """Jobs newest first by start year and month, then key; unreadable starts last by key."""
    def key(e):
        ym = year_month(e["value"]["start_time"], allow_year_only=True)
        return F.struct(ym.isNull().alias("u"), (-ym["year"]).alias("y"), (-ym["month"]).alias("m"),
                        e["key"].alias("k"), e["value"]["start_time"].alias("s"))

    ordered = F.array_sort(F.transform(F.map_entries(F.col("work")), key))
    return resumes.select("topic", "partition", "offset", "resume_id",
                          F.posexplode(ordered).alias("pos", "_e")).select(
        "topic", "partition", "offset", "resume_id", F.col("pos").cast("int").alias("pos"),
        F.col("_e.k").alias("work_id"), F.col("_e.s").alias("start_time"))


def _months(ym: Column) -> Column:
    return ym["year"] * 12 + ym["month"]


def job_tenure(resumes: DataFrame, as_of_year: int, as_of_month: int) -> DataFrame:
    """Months per job: blank start 0, blank end = as_of, start after end -1, other forms null."""
    jobs = work_entries(resumes)
    s, e = F.col("job.start_time"), F.col("job.end_time")
    sym, eym = year_month(s), year_month(e)
    end = F.when(is_blank(e), F.lit(as_of_year * 12 + as_of_month)).otherwise(_months(eym))
    start = _months(sym)
    months = (F.when(is_blank(s), 0).when(start.isNull() | end.isNull(), F.lit(None))
              .when(start > end, -1).otherwise(end - start))
    return jobs.select("topic", "partition", "offset", "resume_id", "work_id", months.cast("int").alias("tenure_months"))


def career_span(resumes: DataFrame) -> DataFrame:
    """Earliest readable start and latest readable end per resume; any blank end makes it ongoing."""
    jobs = F.map_values(F.col("work"))

    def first_day(text):
        ym = year_month(text)
        return F.make_date(ym["year"], ym["month"], F.lit(1))

    starts = F.transform(jobs, lambda j: first_day(j["start_time"]))
    ends = F.transform(jobs, lambda j: first_day(j["end_time"]))
    ongoing = F.exists(jobs, lambda j: is_blank(j["end_time"]))
    return (resumes.where(F.size("work") > 0)
            .select("topic", "partition", "offset", "resume_id", F.array_min(starts).alias("first_start"),
                    F.when(~ongoing, F.array_max(ends)).alias("last_end"), ongoing.alias("ongoing")))


TAGGER_FIELDS = {
    "cv_trade": {"position": "position_name", "company": "corporation_name", "company_desc": "corporation_desc",
                 "industry": "industry_name"},
    "cv_title": {"position": "position_name"},
    "cv_tag": {"position": "title_name", "duties": "responsibilities", "company": "corporation_name",
               "industry": "industry_name"},
}
INPUT_COLUMNS = ["position", "company", "company_desc", "industry", "duties"]


def tagger_inputs(resumes: DataFrame, taggers=("cv_trade", "cv_title", "cv_tag")) -> DataFrame:
    """Per-job input rows of each tagger; selected blanks become '' and unselected fields stay null."""
    jobs = work_entries(resumes.where(F.size("work") > 0))
    parts = []
    for t in taggers:
        spec = TAGGER_FIELDS[t]
        cols = [F.coalesce(F.col("job")[spec[c]], F.lit("")).alias(c) if c in spec else F.lit(None).cast("string")
                .alias(c) for c in INPUT_COLUMNS]
        parts.append(jobs.select("topic", "partition", "offset", F.lit(t).alias("tagger"), "work_id", "resume_id",
                                 *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TITLE_TAGS = "map<string,struct<phrase:string,level:int,id:bigint>>"


def tagger_results(replies: DataFrame) -> DataFrame:
    """One row per resume and tagger from the latest reply, with typed tag columns when ok."""
    latest = latest_per_key(replies.select("resume_id", "tagger", "reply", "replied_at"),
                            ["resume_id", "tagger"], ["replied_at", "reply"])
    r = F.col("reply")
    v = F.try_parse_json(r)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    ok = is_object & F.coalesce(F.try_variant_get(v, "$.err_no", "bigint") == 0, F.lit(False)) \
        & F.try_variant_get(v, "$.results", "variant").isNotNull()
    member = F.try_variant_get(v, "$.results", "variant")
    text = F.when(F.schema_of_variant(member) == F.lit("STRING"), F.to_json(member)) \
        .otherwise(F.get_json_object(r, "$.results"))
    results = F.when(F.col("ok"), text)
    tagger = F.col("tagger")
    return (latest.withColumn("ok", ok).select(
        "resume_id", "tagger", "ok",
        F.when(F.col("ok") & (tagger == "cv_workyear"), F.try_variant_get(member, "$", "int"))
        .alias("workyear_months"),
        F.when(tagger == "cv_title", F.from_json(results, TITLE_TAGS)).alias("title_tags"),
        F.when(tagger == "cv_quality", F.get_json_object(results, "$.score").try_cast("double")).alias("quality_score"),
        results.alias("results_json")))


def reply_outcome(reply: str | None) -> str:
    """``ok`` for a JSON object with err_no 0 and a results member, else ``empty`` or ``failed``."""
    if not reply:
        return "empty"
    try:
        body = json.loads(reply)
        good = isinstance(body, dict) and "results" in body and int(body.get("err_no", 1)) == 0
    except (TypeError, ValueError):
        good = False
    return "ok" if good else "failed"


def call_taggers(requests: DataFrame, make_service, time_limit: float = 1.0, attempts: int = 4,
                 concurrent: int = 8) -> DataFrame:
    """(resume_id, tagger, outcome, attempts, reply) of one call per row of ``requests``.

    ``make_service()`` returns ``call(request) -> reply text``, where a request holds the row's columns.  A call that takes
    too long, or gets an empty or failed reply, is made again; one that raises is not.
    """
    rows = requests.select("resume_id", "tagger", F.struct(*requests.columns).alias("_request"))
    called = apply_provider(rows, make_service, "_request", attempts, time_limit=time_limit, judge=reply_outcome,
                            concurrent=concurrent)
    return called.select("resume_id", "tagger", "outcome", "attempts", F.col("result").alias("reply"))


TRADE = "array<struct<work_id:string,company_id:bigint,first_trade_list:array<string>>>"


def merge_company_tags(resumes: DataFrame, results: DataFrame) -> DataFrame:
    """Company id (default 0) and industry ids of the trade result whose work_id equals the entry key."""
    trade = results.where((F.col("tagger") == "cv_trade") & F.col("ok")).select(
        "resume_id", F.from_json("results_json", TRADE).alias("_trade"))
    jobs = work_entries(resumes).join(trade, "resume_id", "left")
    hit = F.try_element_at(F.filter(F.col("_trade"), lambda t: t["work_id"] == F.col("work_id")), F.lit(1))
    ids = F.filter(F.transform(hit["first_trade_list"], lambda x: x.try_cast("int")), lambda x: x.isNotNull())
    return jobs.select("topic", "partition", "offset", "work_id", "resume_id",
                       F.coalesce(hit["company_id"], F.lit(0).cast("bigint")).alias("company_id"),
                       F.coalesce(ids, F.array().cast("array<int>")).alias("industry_ids"))


def merge_degree(resumes: DataFrame, results: DataFrame) -> DataFrame:
    """The education tagger's degree replaces the declared one only when ok and readable."""
    edu = results.where((F.col("tagger") == "cv_education") & F.col("ok")).select(
        "resume_id", F.get_json_object("results_json", "$.features.degree").try_cast("int").alias("_deg"))
    out = resumes.join(edu, "resume_id", "left")
    declared = F.col("basic.degree")
    return out.select("topic", "partition", "offset", "resume_id", declared.alias("declared_degree"),
                      F.coalesce(F.col("_deg"), declared).alias("degree"))


# Job title phrases and the rank id they map to; anything else ranks 1.
TITLE_RANKS = {"普通职员": 1, "经理": 2, "总监": 4, "VP": 8, "实习生": 16}
KNOWN_DEGREES = (1, 2, 3, 4, 6)
TAG_RESULTS = "map<string,struct<category:string,must:array<string>,should:array<string>>>"
EDU_UNITS = "struct<units:map<string,struct<school_id:bigint>>>"


def quality_features(resumes: DataFrame, degrees: DataFrame, results: DataFrame) -> DataFrame:
    """One quality feature row per resume from its jobs, tags, education and work years."""
    ok = results.where(F.col("ok"))

    def one(tagger, col):
        return ok.where(F.col("tagger") == tagger).select("resume_id", F.col(col).alias(f"_{tagger}"))

    tags = (one("cv_title", "title_tags").join(one("cv_tag", "results_json"), "resume_id", "full")
            .join(one("cv_education", "results_json"), "resume_id", "full")
            .join(one("cv_workyear", "workyear_months"), "resume_id", "full"))
    base = resumes.join(tags, "resume_id", "left").join(
        degrees.select(*MESSAGE_KEY, "degree"), MESSAGE_KEY, "left")

    def key(e):
        ym = year_month(e["value"]["start_time"], allow_year_only=True)
        return F.struct(ym.isNull().alias("u"), (-ym["year"]).alias("y"), (-ym["month"]).alias("m"),
                        e["key"].alias("k"), e["value"].alias("job"))

    live = F.filter(F.map_entries(F.col("work")), lambda e: F.coalesce(e["value"]["is_deleted"] != "Y", F.lit(True)))
    jobs = F.array_sort(F.transform(live, key))
    corpnames = F.array_join(F.transform(jobs, lambda j: j["job"]["corporation_name"]), ",")
    tag_map = F.from_json(F.col("_cv_tag"), TAG_RESULTS)
    func = F.transform(F.slice(jobs, 1, 2), lambda j: F.substring_index(
        F.try_element_at(F.try_element_at(tag_map, j["k"])["must"], F.lit(1)), ":", 1))
    funcids = F.array_join(F.filter(func, lambda x: x.isNotNull()), ",")
    phrases = F.filter(F.transform(jobs, lambda j: F.try_element_at(F.col("_cv_title"), j["k"])["phrase"]),
                       lambda p: ~is_blank(p))
    first_phrase = F.try_element_at(phrases, F.lit(1))
    rank = F.lit(1)
    for phrase, rid in TITLE_RANKS.items():
        rank = F.when(first_phrase == F.lit(phrase), F.lit(rid)).otherwise(rank)
    units = F.from_json(F.col("_cv_education"), EDU_UNITS)["units"]
    schools = F.filter(F.map_entries(F.col("education")), lambda e: (
        F.coalesce(e["value"]["is_deleted"] != "Y", F.lit(True))
        & (e["value"]["school_name"] == F.col("basic.school_name"))))
    school_ids = F.filter(F.transform(F.array_sort(schools), lambda e: F.coalesce(
        F.try_element_at(units, e["key"])["school_id"], F.try_element_at(units, F.lower(e["key"]))["school_id"])),
        lambda x: x.isNotNull())
    degree = F.col("degree")
    return base.select(
        "topic", "partition", "offset", "resume_id", F.coalesce(corpnames, F.lit("")).alias("corpnames"),
        F.coalesce(funcids, F.lit("")).alias("funcids"),
        rank.cast("int").alias("ranktitleid"),
        F.coalesce(F.try_element_at(school_ids, F.lit(1)), F.lit(0).cast("bigint")).alias("schoolid"),
        F.coalesce(F.floor(F.col("_cv_workyear") / 12).cast("int"), F.lit(0)).alias("workexpyears"),
        F.when(degree.isin(*KNOWN_DEGREES), degree).otherwise(0).cast("int").alias("degreeid"))


def attach_behavior(resumes: DataFrame, activity: DataFrame, store: DataFrame) -> DataFrame:
    """Seven-day delivery and update counts (0 without activity) and the stored resignation history."""
    act = activity.select("resume_id", "days7_deliver_num", "days7_update_num")
    hist = store.select(F.col("id").alias("resume_id"), F.get_json_object(
        F.get_json_object("tags", "$.cv_resign"), "$.history").alias("_history"))
    out = resumes.join(act, "resume_id", "left").join(hist, "resume_id", "left")
    return out.select("topic", "partition", "offset", "resume_id",
                      F.coalesce("days7_deliver_num", F.lit(0)).alias("times_deliver"),
                      F.coalesce("days7_update_num", F.lit(0)).alias("times_update"),
                      F.coalesce("_history", F.lit("")).alias("history"))


def attach_sources(resumes: DataFrame, sources: DataFrame, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` undeleted source rows per resume (lowest source key first) as an array column."""
    from driftline.functions.grouping import top_k_per_group
    live = sources.where(F.coalesce(F.col("is_deleted") == "N", F.lit(False)))
    order_cols = [c for c in live.columns if c != "resume_id"]
    kept = top_k_per_group(live, ["resume_id"], [F.col(c) for c in order_cols], limit, rank_col="_rank")
    packed = kept.groupBy("resume_id").agg(
        F.sort_array(F.collect_list(F.struct("_rank", *order_cols))).alias("_s"))
    packed = packed.select("resume_id", F.transform("_s", lambda s: s.dropFields("_rank")).alias("sources"))
    return resumes.join(packed, "resume_id", "left")


DECODED = StructType([StructField("document", StringType()), StructField("decode_status", StringType())])
DECODED_ROWS = 256
_HEX = re.compile(rb"(?:[0-9a-fA-F]{2})+")


def _inflate(blob):
    if blob is None:
        return "", "null"
    data = bytes(blob)
    if _HEX.fullmatch(data):
        try:
            return zlib.decompress(bytes.fromhex(data.decode("ascii"))).decode("utf-8", "replace"), "hex"
        except (zlib.error, ValueError):
            pass
    try:
        return zlib.decompress(data).decode("utf-8", "replace"), "raw"
    except zlib.error:
        return None, "failed"


@F.pandas_udf(DECODED)
def inflate_documents(blobs: pd.Series) -> pd.DataFrame:
    """Hex text then zlib, falling back to raw zlib; null gives ''."""
    out = [_inflate(b) for b in blobs]
    return pd.DataFrame(out, columns=["document", "decode_status"])


def decode_batches(batches, column: str):
    """The ``batches`` with decoded documents in place of ``column``, at most ``DECODED_ROWS`` rows at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(at, DECODED_ROWS)
            found = [_inflate(blob) for blob in part.column(column).to_pylist()]
            part = part.drop_columns([column])
            for i, field in enumerate(DECODED):
                part = part.append_column(field.name, pa.array([row[i] for row in found], pa.string()))
            yield part


def with_documents(store: DataFrame, column: str = "compress") -> DataFrame:
    """``store`` with ``document`` and ``decode_status`` in place of ``column``.

    A task's memory does not grow with the number of rows it is given.
    """
    kept = [field for field in store.schema if field.name != column]
    return store.mapInArrow(lambda batches: decode_batches(batches, column), StructType([*kept, *DECODED]))


def decode_archive(store: DataFrame, column: str = "compress") -> DataFrame:
    return with_documents(store.select("id", column), column)


@F.pandas_udf(BinaryType())
def deflate_documents(documents: pd.Series) -> pd.Series:
    """Documents as the stores keep them: zlib-compressed, as ASCII hex text."""
    return documents.map(lambda d: None if d is None else zlib.compress(d.encode()).hex().encode())


def latest_documents(messages: DataFrame, topic: str = RESUME_TOPIC) -> DataFrame:
    """(id, document, resume_updated_at, work_experience) of the newest readable message of each resume, text unchanged."""
    fields = ("struct<basic:struct<id:bigint,work_experience:int,resume_updated_at:string>,"
              "resume_info:struct<id:bigint>>")
    parsed = (messages.where((F.col("topic") == F.lit(topic)) & F.try_parse_json("value").isNotNull())
              .withColumn("_d", F.from_json("value", fields)))
    rows = parsed.select(
        F.coalesce(F.col("key").try_cast("bigint"), "_d.basic.id", "_d.resume_info.id").alias("id"),
        "arrival_ts", "partition", "offset", F.col("value").alias("document"),
        parse_utc(F.col("_d.basic.resume_updated_at")).alias("resume_updated_at"), "_d.basic.work_experience")
    newest = latest_per_key(rows.where("id IS NOT NULL"), ["id"], ["arrival_ts", "partition", "offset"])
    return newest.select("id", "document", "resume_updated_at", "work_experience")


def refresh_store(messages: DataFrame, store: DataFrame) -> DataFrame:
    """The resume store with the newest document of each resume in ``messages``; ``source`` tells where a row is from.

    Rows without a message keep their stored bytes, also those that cannot be decoded.  Tags stay as they are.
    """
    new = latest_documents(messages).select("id", F.struct("document", "resume_updated_at", "work_experience").alias("_new"))
    both = store.join(new, "id", "full")
    fed = F.col("_new").isNotNull()
    return both.select(
        "id", F.coalesce("_new.work_experience", "work_experience").alias("work_experience"),
        F.when(fed, F.col("_new.resume_updated_at")).otherwise(F.col("resume_updated_at")).alias("resume_updated_at"),
        F.when(fed, deflate_documents(F.col("_new.document"))).otherwise(F.col("compress")).alias("compress"), "tags",
        F.when(fed, "feed").otherwise("store").alias("source"))


EXPORTED_TAGS = ("cv_trade", "cv_tag", "cv_title", "cv_feature", "cv_education", "cv_degree", "cv_entity")


def undecodable(decoded: DataFrame) -> DataFrame:
    """The ids whose document could not be decoded, with a reject reason."""
    return decoded.where("decode_status = 'failed'").select("id", F.lit("undecodable_document").alias("reject_reason"))


def export_resumes(store: DataFrame) -> DataFrame:
    """Resumes with their decoded document, a formatted update time ('0' when unknown) and seven tags."""
    tags = F.col("tags")
    return with_documents(store.select("id", "compress", "resume_updated_at", "work_experience", "tags")).select(
        F.col("id").alias("resume_id"), F.col("document").alias("resume_data"),
        F.coalesce(utc_text(F.col("resume_updated_at")), F.lit("0")).alias("resume_updated_at"), "work_experience",
        *[F.get_json_object(tags, f"$.{t}").alias(t) for t in EXPORTED_TAGS])


# Result types of the eleven taggers, read from their stored replies.
TAG_TYPES = {
    "cv_trade": ("array<struct<work_id:string,company_id:bigint,company_name:string,"
                 "company_info:struct<company_type:array<string>,internal_name:string,internal_id:bigint,"
                 "region:array<string>,keyword:array<string>>,corp_cluster:string,first_trade_list:array<string>,"
                 "norm_parent_corp_id:bigint,second_trade_list:array<string>,norm_corp_id:bigint>>"),
    "cv_title": TITLE_TAGS,
    "cv_tag": TAG_RESULTS,
    "cv_entity": ("map<string,struct<must:array<string>,category:array<string>,"
                  "title:struct<major:array<string>,skill:array<string>>,"
                  "desc:struct<major:array<string>,skill:array<string>>,version:double>>"),
    "cv_education": ("struct<features:struct<degree:string>,units:map<string,struct<major:string,school_id:bigint,"
                     "major_explain:string,school:string,degree:int,major_id:bigint,school_explain:string>>>"),
    "cv_feature": ("struct<work:array<struct<work_id:string,start_time:string,end_time:string,vector:array<string>,"
                   "title:map<string,string>,title_entity:array<string>,desc_entity:array<string>,"
                   "desc:map<string,string>>>>"),
    "cv_workyear": "int",
    "cv_quality": "struct<totalcount:int,score:double,score_detail:string>",
    "cv_language": "struct<cvs:array<struct<id:bigint,language:array<struct<level:string,name:string,detail:string>>>>>",
    "cv_resign": ("map<string,struct<resign_features:map<string,struct<name:string,weight:decimal(38,20)>>,"
                  "resign_intention:string,history:string>>"),
    "cv_certificate": "map<string,string>",
}


def resume_tags(results: DataFrame) -> DataFrame:
    """One row per resume with a typed column for each tagger's latest ok result (null when none)."""
    ok = results.where(F.col("ok"))
    packed = ok.groupBy("resume_id").agg(*[
        F.max(F.when(F.col("tagger") == t, F.col("results_json"))).alias(t) for t in TAG_TYPES])
    return packed.select("resume_id", *[F.from_json(F.col(t), typ, {"allowUnquotedFieldNames": "true"}).alias(t)
                                        if typ != "int" else F.col(t).try_cast("int").alias(t)
                                        for t, typ in TAG_TYPES.items()])


def tagger_requests(resumes: DataFrame, behavior: DataFrame, quality: DataFrame) -> DataFrame:
    """The request body each of the eleven taggers is sent for a resume, as JSON text.

    Per-entry inputs are lists in entry-key order with '' for blank fields;
    resumes lacking the section a tagger reads get no request for it.
    """
    key = ["topic", "partition", "offset", "resume_id"]

    def blank(c):
        return F.coalesce(c, F.lit(""))

    def entries(col, fields):
        return F.transform(F.array_sort(F.map_entries(F.col(col))), lambda e: F.struct(
            e["key"].alias("id"), *[blank(e["value"][src]).alias(dst) for dst, src in fields]))

    works_of = {
        "cv_trade": [("position", "position_name"), ("company", "corporation_name"),
                     ("company_desc", "corporation_desc"), ("industry", "industry_name")],
        "cv_title": [("position", "position_name")],
        "cv_tag": [("title", "title_name"), ("duties", "responsibilities"), ("company", "corporation_name"),
                   ("industry", "industry_name")],
    }
    base = resumes.join(behavior.select(*key, "times_deliver", "times_update", "history"), key, "left") \
        .join(quality.drop("resume_id").withColumn("_scored", F.lit(True)), ["topic", "partition", "offset"], "left")
    has_work = F.coalesce(F.size("work") > 0, F.lit(False))
    bodies = {t: (has_work, F.to_json(F.struct(entries("work", f).alias("works")))) for t, f in works_of.items()}
    bodies["cv_entity"] = (has_work, F.to_json(F.struct(
        entries("work", [("title", "position_name"), ("duties", "responsibilities")]).alias("works"),
        F.coalesce(entries("project", [("name", "name"), ("text", "describe")]), F.array()).alias("projects"))))
    bodies["cv_education"] = (F.coalesce(F.size("education") > 0, F.lit(False)), F.to_json(F.struct(
        blank(F.col("basic.degree").cast("string")).alias("degree"),
        entries("education", [("school", "school_name"), ("major", "discipline_name"),
                              ("degree", "degree")]).alias("units"))))
    whole = F.to_json(F.struct("basic", "work", "education", "language", "certificate", "project", "contact"))
    bodies["cv_feature"] = (F.lit(True), whole)
    bodies["cv_workyear"] = (F.lit(True), F.to_json(F.struct("work", "education")))
    bodies["cv_quality"] = (F.col("_scored").isNotNull(), F.to_json(F.struct(
        "corpnames", "funcids", "ranktitleid", "schoolid", "workexpyears", "degreeid")))
    bodies["cv_language"] = (F.coalesce(F.size("language") > 0, F.lit(False)), F.to_json(F.struct(
        entries("language", [("certificate", "certificate"), ("name", "name"), ("level", "level")])
        .alias("languages"))))
    bodies["cv_resign"] = (F.lit(True), F.to_json(F.struct(
        F.struct("basic", "work", "education").alias("resume"),
        F.struct(F.coalesce("times_deliver", F.lit(0)).alias("times_deliver"),
                 F.coalesce("times_update", F.lit(0)).alias("times_update"),
                 F.coalesce("history", F.lit("")).alias("history")).alias("behavior"))))
    bodies["cv_certificate"] = (F.coalesce(F.size("certificate") > 0, F.lit(False)), F.to_json(F.struct(
        entries("certificate", [("name", "name"), ("description", "description")]).alias("certificates"))))
    reqs = F.array(*[F.when(cond, F.struct(F.lit(t).alias("tagger"), body.alias("request")))
                     for t, (cond, body) in bodies.items()])
    return base.select(*key, F.explode(F.filter(reqs, lambda r: r.isNotNull())).alias("_r")).select(
        *key, "_r.tagger", "_r.request")
