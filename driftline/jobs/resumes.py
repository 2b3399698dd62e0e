"""Resume jobs over the resume feed, stored resumes, tagger replies and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import resume_history
from driftline.operators import resumes as rs
from driftline.session import new_work_dir
from driftline.sinks import tables as sinks
from driftline.sources.tables import MESSAGE_KEY, read_messages, read_table, table_path

AS_OF_YEAR, AS_OF_MONTH = 2025, 3


def _ingest(spark, root):
    return rs.ingest_resumes(read_messages(spark, table_path(root, "feed_messages")))


def _results(spark, root):
    return rs.tagger_results(read_table(spark, root, "tagger_replies"))


def decode_resume_archive(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The documents of all stored resumes; those that cannot be decoded are appended to the ``rejects`` table."""
    decoded = sinks.append_rows(rs.decode_archive(read_table(spark, root, "resume_store")),
                                new_work_dir(spark, "decoded_resumes"))
    sinks.append_rows(rs.undecodable(decoded), rejects or new_work_dir(spark, "resume_rejects"))
    return decoded


def export_resumes(spark: SparkSession, root: str) -> DataFrame:
    return rs.export_resumes(read_table(spark, root, "resume_store"))


def attach_behavior(spark: SparkSession, root: str) -> DataFrame:
    return rs.attach_behavior(_ingest(spark, root), read_table(spark, root, "resume_activity"),
                              read_table(spark, root, "resume_store"))


def attach_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered resume with up to 1,000 of its undeleted source records."""
    resumes = _ingest(spark, root).select("topic", "partition", "offset", "resume_id")
    return rs.attach_sources(resumes, read_table(spark, root, "resume_sources"))


def employment_status(spark: SparkSession, root: str) -> DataFrame:
    return rs.employment_status(_ingest(spark, root))


def promote_current_job(spark: SparkSession, root: str) -> DataFrame:
    return rs.promote_current_job(_ingest(spark, root))


def order_work_history(spark: SparkSession, root: str) -> DataFrame:
    return rs.order_work_history(_ingest(spark, root))


def job_tenure(spark: SparkSession, root: str) -> DataFrame:
    return rs.job_tenure(_ingest(spark, root), AS_OF_YEAR, AS_OF_MONTH)


def career_span(spark: SparkSession, root: str) -> DataFrame:
    return rs.career_span(_ingest(spark, root))


def tagger_inputs(spark: SparkSession, root: str) -> DataFrame:
    return rs.tagger_inputs(_ingest(spark, root))


def tagger_results(spark: SparkSession, root: str) -> DataFrame:
    return _results(spark, root)


def merge_company_tags(spark: SparkSession, root: str) -> DataFrame:
    return rs.merge_company_tags(_ingest(spark, root), _results(spark, root))


def merge_degree(spark: SparkSession, root: str) -> DataFrame:
    return rs.merge_degree(_ingest(spark, root), _results(spark, root))


def quality_features(spark: SparkSession, root: str) -> DataFrame:
    res = _results(spark, root)
    ing = _ingest(spark, root)
    return rs.quality_features(ing, rs.merge_degree(ing, res), res)


def resume_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Incoming resumes with behaviour, stored tagger results, degree, company tags, quality and status.

    The feed is parsed once and written; the parts are joined by message, so resumes without an id keep theirs.
    """
    ing = sinks.append_rows(_ingest(spark, root), new_work_dir(spark, "incoming_resumes"))
    res = sinks.append_rows(_results(spark, root), new_work_dir(spark, "tagger_results"))
    behavior = rs.attach_behavior(ing, read_table(spark, root, "resume_activity"),
                                  read_table(spark, root, "resume_store"))
    degree = rs.merge_degree(ing, res)
    company = (rs.merge_company_tags(ing, res).groupBy(*MESSAGE_KEY)
               .agg(F.map_from_entries(F.collect_list(F.struct("work_id", F.struct("company_id", "industry_ids"))))
                    .alias("company_tags")))
    tags = (res.where("ok").groupBy("resume_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("tagger", "results_json"))).alias("tags")))
    out = ing.select(*MESSAGE_KEY, "resume_id", "arrival_ts")
    for part in (behavior, degree, rs.quality_features(ing, degree, res), rs.employment_status(ing), company):
        out = out.join(part.drop("resume_id"), MESSAGE_KEY, "left")
    return out.join(tags, "resume_id", "left").select(
        *MESSAGE_KEY, "resume_id", "arrival_ts", "times_deliver", "times_update", "history", "declared_degree", "degree",
        "status", "corpnames", "funcids", "ranktitleid", "schoolid", "workexpyears", "degreeid", "company_tags", "tags")


def refresh_resume_store(spark: SparkSession, root: str, store: DataFrame | None = None,
                         target: str | None = None) -> DataFrame:
    """The resume store brought up to date from the feed, written as a new snapshot in ``target``.

    Returns its documents.  ``store`` is the store to start from, by default the table of stored resumes.
    """
    store = read_table(spark, root, "resume_store") if store is None else store
    target = target or new_work_dir(spark, "resume_store")
    version = sinks.latest_version(spark, target)
    fresh = rs.refresh_store(read_messages(spark, table_path(root, "feed_messages")), store)
    written = spark.read.parquet(sinks.write_snapshot(fresh, target, 0 if version is None else version + 1))
    return rs.with_documents(written).select("id", "document", "source", "resume_updated_at", "tags")


def resume_change_history(spark: SparkSession, root: str) -> DataFrame:
    """What each resume message added, removed or edited, entry by entry, starting from the stored document."""
    stored = rs.decode_archive(read_table(spark, root, "resume_store"))
    return resume_history.change_history(read_messages(spark, table_path(root, "feed_messages")), stored)


def resume_archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored resumes whose compressed document cannot be decoded, with the reason, for review."""
    return rs.undecodable(rs.decode_archive(read_table(spark, root, "resume_store")))


def resume_tags(spark: SparkSession, root: str) -> DataFrame:
    """Typed results of all eleven taggers per resume, from their latest ok replies."""
    return rs.resume_tags(_results(spark, root))


def tagger_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request each tagger is sent for each incoming resume, in tagger order."""
    ing = _ingest(spark, root)
    res = _results(spark, root)
    behavior = rs.attach_behavior(ing, read_table(spark, root, "resume_activity"), read_table(spark, root, "resume_store"))
    quality = rs.quality_features(ing, rs.merge_degree(ing, res), res)
    return rs.tagger_requests(ing, behavior, quality)


# SQL statements (DuckDB dialect) of what some of these jobs return, used to cross-check them.

_INGESTED = """
    SELECT topic, "partition", "offset", CAST(value AS JSON) AS j,
        coalesce(TRY_CAST(key AS BIGINT), TRY_CAST(json_extract(value, '$.basic.id') AS BIGINT),
                 TRY_CAST(json_extract(value, '$.resume_info.id') AS BIGINT)) AS resume_id
    FROM (SELECT DISTINCT topic, "partition", "offset", key, value FROM feed_messages WHERE topic = 'resume_hub')
    WHERE json_valid(value)
"""

ATTACH_BEHAVIOR_SQL = f"""
WITH r AS ({_INGESTED})
SELECT r.topic, r."partition", r."offset", r.resume_id, coalesce(a.days7_deliver_num, 0) AS times_deliver,
    coalesce(a.days7_update_num, 0) AS times_update,
    coalesce(CASE WHEN json_valid(json_extract_string(s.tags, '$.cv_resign'))
                  THEN json_extract_string(json_extract_string(s.tags, '$.cv_resign'), '$.history') END, '')
        AS history
FROM r LEFT JOIN resume_activity a ON a.resume_id = r.resume_id LEFT JOIN resume_store s ON s.id = r.resume_id
"""

EMPLOYMENT_STATUS_SQL = f"""
WITH r AS ({_INGESTED}), w AS (
    SELECT *, json_extract(j, '$.work') AS work, json_type(j, '$.work') AS wt,
        coalesce(TRY_CAST(json_extract(j, '$.basic.current_status') AS INTEGER) = 1, false) AS declared
    FROM r
), jobs AS (
    SELECT *, CASE WHEN wt = 'OBJECT' THEN list_transform(list_sort(json_keys(work)),
                                                          lambda k: [k, json_extract(work, '$."' || k || '"')])
                   WHEN wt = 'ARRAY' THEN list_sort(list_transform(generate_series(0, CAST(json_array_length(work) AS BIGINT) - 1),
                                                   lambda i: [CAST(i AS VARCHAR), json_extract(work, '$[' || i || ']')]))
              END AS entries
    FROM w
), cur AS (
    SELECT *, list_filter(entries, lambda e: TRY_CAST(json_extract(e[2], '$.sort_id') AS INTEGER) = 1)[1] AS c
    FROM jobs
)
SELECT topic, "partition", "offset", resume_id,
    CAST(CASE WHEN wt IS NULL OR wt = 'NULL' THEN 2
              WHEN declared OR NOT regexp_matches(coalesce(json_extract_string(c[2], '$.end_time'), ''), '^\\s*$')
              THEN 1 ELSE 0 END AS INTEGER) AS status
FROM cur
"""

_ENTRIES = f"""
    SELECT topic, "partition", "offset", resume_id, j, wt, e[1] AS work_id, e[2] AS job
    FROM (
        SELECT *, unnest(CASE
            WHEN wt = 'OBJECT' THEN list_transform(list_sort(json_keys(work)),
                                                   lambda k: [k, json_extract(work, '$."' || k || '"')])
            WHEN wt = 'ARRAY' THEN list_sort(list_transform(
                generate_series(0, CAST(json_array_length(work) AS BIGINT) - 1),
                lambda i: [CAST(i AS VARCHAR), json_extract(work, '$[' || i || ']')]))
        END) AS e
        FROM (SELECT *, json_extract(j, '$.work') AS work, json_type(j, '$.work') AS wt FROM ({_INGESTED}))
    )
"""

_YM = "'^([0-9]{4})(?:年([0-9]{1,2})月|-([0-9]{1,2}))$'"


def _months_sql(text: str) -> str:
    """Months since year 0 of a yyyy年M月 / yyyy-M text, null for any other form."""
    month = f"TRY_CAST(coalesce(nullif(regexp_extract({text}, {_YM}, 2), ''), regexp_extract({text}, {_YM}, 3)) AS INT)"
    return (f"CASE WHEN regexp_matches({text}, {_YM}) AND {month} BETWEEN 1 AND 12 "
            f"THEN TRY_CAST(regexp_extract({text}, {_YM}, 1) AS INT) * 12 + {month} END")


def _blank_sql(text: str) -> str:
    return f"({text} IS NULL OR regexp_matches({text}, '^\\s*$'))"


JOB_TENURE_SQL = f"""
WITH e AS ({_ENTRIES}), t AS (
    SELECT *, json_extract_string(job, '$.start_time') AS s, json_extract_string(job, '$.end_time') AS en FROM e
)
SELECT topic, "partition", "offset", resume_id, work_id,
    CAST(CASE WHEN {_blank_sql('s')} THEN 0
              WHEN {_months_sql('s')} IS NULL THEN NULL
              WHEN NOT {_blank_sql('en')} AND {_months_sql('en')} IS NULL THEN NULL
              WHEN {_months_sql('s')} > CASE WHEN {_blank_sql('en')} THEN 2025 * 12 + 3 ELSE {_months_sql('en')} END
                  THEN -1
              ELSE CASE WHEN {_blank_sql('en')} THEN 2025 * 12 + 3 ELSE {_months_sql('en')} END - {_months_sql('s')}
         END AS INTEGER) AS tenure_months
FROM t
"""

CAREER_SPAN_SQL = f"""
WITH e AS ({_ENTRIES}), t AS (
    SELECT *, json_extract_string(job, '$.start_time') AS s, json_extract_string(job, '$.end_time') AS en FROM e
)
SELECT topic, "partition", "offset", resume_id,
    min(make_date(CAST({_months_sql('s')} // 12 AS BIGINT) - CASE WHEN {_months_sql('s')} % 12 = 0 THEN 1 ELSE 0 END,
                  CAST(CASE WHEN {_months_sql('s')} % 12 = 0 THEN 12 ELSE {_months_sql('s')} % 12 END AS BIGINT), 1))
        AS first_start,
    CASE WHEN bool_or({_blank_sql('en')}) THEN NULL ELSE
    max(make_date(CAST({_months_sql('en')} // 12 AS BIGINT) - CASE WHEN {_months_sql('en')} % 12 = 0 THEN 1 ELSE 0 END,
                  CAST(CASE WHEN {_months_sql('en')} % 12 = 0 THEN 12 ELSE {_months_sql('en')} % 12 END AS BIGINT), 1))
    END AS last_end,
    bool_or({_blank_sql('en')}) AS ongoing
FROM t GROUP BY ALL
"""

PROMOTE_CURRENT_JOB_SQL = f"""
WITH r AS ({_INGESTED}), e AS ({_ENTRIES}), cur AS (
    SELECT topic, "partition", "offset", min(work_id) AS work_id FROM e
    WHERE TRY_CAST(json_extract(job, '$.sort_id') AS INTEGER) = 1 GROUP BY ALL
)
SELECT r.topic, r."partition", r."offset", r.resume_id, cur.work_id,
    json_extract_string(e.job, '$.corporation_name') AS corporation_name,
    json_extract_string(e.job, '$.industry_name') AS industry_name,
    json_extract_string(e.job, '$.position_name') AS position_name,
    json_extract_string(e.job, '$.title_name') AS title_name,
    json_extract_string(e.job, '$.start_time') AS start_time, json_extract_string(e.job, '$.end_time') AS end_time,
    TRY_CAST(json_extract(e.job, '$.corporation_id') AS INTEGER) AS corporation_id
FROM r LEFT JOIN cur USING (topic, "partition", "offset")
    LEFT JOIN e ON e.topic = cur.topic AND e."partition" = cur."partition" AND e."offset" = cur."offset"
        AND e.work_id = cur.work_id
"""

ORDER_WORK_HISTORY_SQL = f"""
WITH e AS ({_ENTRIES}), k AS (
    SELECT *, json_extract_string(job, '$.start_time') AS s FROM e
), y AS (
    SELECT *,
        CASE WHEN {_months_sql('s')} IS NOT NULL THEN TRY_CAST(regexp_extract(s, {_YM}, 1) AS INT)
             WHEN regexp_matches(s, '^([0-9]{{4}})年$') THEN TRY_CAST(regexp_extract(s, '^([0-9]{{4}})年$', 1) AS INT)
        END AS yy,
        CASE WHEN {_months_sql('s')} IS NOT NULL
             THEN TRY_CAST(coalesce(nullif(regexp_extract(s, {_YM}, 2), ''), regexp_extract(s, {_YM}, 3)) AS INT)
             WHEN regexp_matches(s, '^([0-9]{{4}})年$') THEN 0 END AS mm
    FROM k
)
SELECT topic, "partition", "offset", resume_id,
    CAST(row_number() OVER (PARTITION BY topic, "partition", "offset"
                            ORDER BY yy IS NULL, yy DESC, mm DESC, work_id) - 1 AS INTEGER) AS pos,
    work_id, s AS start_time
FROM y
"""

TAGGER_INPUTS_SQL = f"""
WITH e AS ({_ENTRIES}), f AS (
    SELECT *, json_extract_string(job, '$.position_name') AS pn, json_extract_string(job, '$.corporation_name') AS cn,
        json_extract_string(job, '$.corporation_desc') AS cd, json_extract_string(job, '$.industry_name') AS ind,
        json_extract_string(job, '$.title_name') AS tn, json_extract_string(job, '$.responsibilities') AS resp
    FROM e
)
SELECT topic, "partition", "offset", 'cv_trade' AS tagger, work_id, resume_id, coalesce(pn, '') AS position,
    coalesce(cn, '') AS company, coalesce(cd, '') AS company_desc, coalesce(ind, '') AS industry,
    CAST(NULL AS VARCHAR) AS duties
FROM f
UNION ALL
SELECT topic, "partition", "offset", 'cv_title', work_id, resume_id, coalesce(pn, ''), NULL, NULL, NULL, NULL FROM f
UNION ALL
SELECT topic, "partition", "offset", 'cv_tag', work_id, resume_id, coalesce(tn, ''), coalesce(cn, ''), NULL,
    coalesce(ind, ''), coalesce(resp, '')
FROM f
"""

MERGE_DEGREE_SQL = f"""
WITH r AS ({_INGESTED}), rep AS (
    SELECT resume_id, arg_max(reply, (replied_at, reply)) AS reply
    FROM (SELECT DISTINCT * FROM tagger_replies WHERE tagger = 'cv_education') GROUP BY resume_id
), ok AS (
    SELECT resume_id, TRY_CAST(json_extract_string(reply, '$.results.features.degree') AS INTEGER) AS deg
    FROM rep
    WHERE json_valid(reply) AND json_type(reply) = 'OBJECT' AND TRY_CAST(json_extract(reply, '$.err_no') AS BIGINT) = 0
      AND json_extract(reply, '$.results') IS NOT NULL
)
SELECT r.topic, r."partition", r."offset", r.resume_id,
    TRY_CAST(json_extract(r.j, '$.basic.degree') AS INTEGER) AS declared_degree,
    coalesce(ok.deg, TRY_CAST(json_extract(r.j, '$.basic.degree') AS INTEGER)) AS degree
FROM r LEFT JOIN ok ON ok.resume_id = r.resume_id
"""

MERGE_COMPANY_TAGS_SQL = f"""
WITH e AS ({_ENTRIES}), rep AS (
    SELECT resume_id, arg_max(reply, (replied_at, reply)) AS reply
    FROM (SELECT DISTINCT * FROM tagger_replies WHERE tagger = 'cv_trade') GROUP BY resume_id
), trade AS (
    SELECT resume_id, json_extract(reply, '$.results[*]') AS items FROM rep
    WHERE json_valid(reply) AND json_type(reply) = 'OBJECT' AND TRY_CAST(json_extract(reply, '$.err_no') AS BIGINT) = 0
      AND json_extract(reply, '$.results') IS NOT NULL
), hits AS (
    SELECT e.topic, e."partition", e."offset", e.work_id, e.resume_id,
        list_filter(t.items, lambda x: json_extract_string(x, '$.work_id') = e.work_id)[1] AS hit
    FROM e LEFT JOIN trade t ON t.resume_id = e.resume_id
)
SELECT topic, "partition", "offset", work_id, resume_id,
    coalesce(TRY_CAST(json_extract(hit, '$.company_id') AS BIGINT), 0) AS company_id,
    coalesce(list_filter(list_transform(json_extract_string(hit, '$.first_trade_list[*]'),
                                        lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL),
             CAST([] AS INTEGER[])) AS industry_ids
FROM hits
"""

_OK_REPLIES = """
    SELECT resume_id, tagger, reply FROM (
        SELECT resume_id, tagger, arg_max(reply, (replied_at, reply)) AS reply
        FROM (SELECT DISTINCT * FROM tagger_replies) GROUP BY resume_id, tagger)
    WHERE json_valid(reply) AND json_type(reply) = 'OBJECT' AND TRY_CAST(json_extract(reply, '$.err_no') AS BIGINT) = 0
      AND json_extract(reply, '$.results') IS NOT NULL
"""

QUALITY_FEATURES_SQL = f"""
WITH r AS ({_INGESTED}), ok AS ({_OK_REPLIES}), deg AS ({MERGE_DEGREE_SQL}),
e AS ({_ENTRIES}), live AS (
    SELECT e.*, json_extract_string(job, '$.start_time') AS s FROM e
    WHERE json_extract_string(job, '$.is_deleted') IS DISTINCT FROM 'Y'
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY
        CASE WHEN {_months_sql('s')} IS NOT NULL OR regexp_matches(s, '^([0-9]{{4}})年$') THEN 0 ELSE 1 END,
        CASE WHEN {_months_sql('s')} IS NOT NULL THEN TRY_CAST(regexp_extract(s, {_YM}, 1) AS INT)
             ELSE TRY_CAST(regexp_extract(s, '^([0-9]{{4}})年$', 1) AS INT) END DESC,
        CASE WHEN {_months_sql('s')} IS NOT NULL
             THEN TRY_CAST(coalesce(nullif(regexp_extract(s, {_YM}, 2), ''), regexp_extract(s, {_YM}, 3)) AS INT)
             ELSE 0 END DESC,
        work_id) AS ord
    FROM live
), tagged AS (
    SELECT o.*,
        json_extract_string(t.reply, '$.results."' || o.work_id || '".phrase') AS phrase,
        split_part(json_extract_string(g.reply, '$.results."' || o.work_id || '".must[0]'), ':', 1) AS func
    FROM ordered o
    LEFT JOIN ok t ON t.resume_id = o.resume_id AND t.tagger = 'cv_title'
    LEFT JOIN ok g ON g.resume_id = o.resume_id AND g.tagger = 'cv_tag'
), per_job AS (
    SELECT topic, "partition", "offset",
        string_agg(json_extract_string(job, '$.corporation_name'), ',' ORDER BY ord) AS corpnames,
        string_agg(func, ',' ORDER BY ord) FILTER (WHERE ord <= 2) AS funcids,
        arg_min(phrase, ord) FILTER (WHERE phrase IS NOT NULL AND NOT regexp_matches(phrase, '^\\s*$')) AS phrase
    FROM tagged GROUP BY ALL
), edu AS (
    SELECT topic, "partition", "offset", resume_id, e[1] AS edu_id, e[2] AS entry, j
    FROM (
        SELECT *, unnest(CASE WHEN json_type(j, '$.education') = 'OBJECT'
            THEN list_transform(list_sort(json_keys(json_extract(j, '$.education'))),
                                lambda k: [k, json_extract(j, '$.education."' || k || '"')]) END) AS e
        FROM r)
), school AS (
    SELECT edu.topic, edu."partition", edu."offset",
        arg_min(coalesce(TRY_CAST(json_extract(u.reply, '$.results.units."' || edu.edu_id || '".school_id') AS BIGINT),
                         TRY_CAST(json_extract(u.reply, '$.results.units."' || lower(edu.edu_id) || '".school_id')
                                  AS BIGINT)), edu.edu_id)
            FILTER (WHERE coalesce(TRY_CAST(json_extract(u.reply, '$.results.units."' || edu.edu_id || '".school_id')
                                            AS BIGINT),
                                   TRY_CAST(json_extract(u.reply, '$.results.units."' || lower(edu.edu_id)
                                                         || '".school_id') AS BIGINT)) IS NOT NULL) AS schoolid
    FROM edu JOIN ok u ON u.resume_id = edu.resume_id AND u.tagger = 'cv_education'
    WHERE json_extract_string(edu.entry, '$.is_deleted') IS DISTINCT FROM 'Y'
      AND json_extract_string(edu.entry, '$.school_name') = json_extract_string(edu.j, '$.basic.school_name')
    GROUP BY ALL
)
SELECT r.topic, r."partition", r."offset", r.resume_id, coalesce(p.corpnames, '') AS corpnames,
    coalesce(p.funcids, '') AS funcids,
    CAST(CASE p.phrase WHEN '普通职员' THEN 1 WHEN '经理' THEN 2 WHEN '总监' THEN 4 WHEN 'VP' THEN 8
                       WHEN '实习生' THEN 16 ELSE 1 END AS INTEGER) AS ranktitleid,
    coalesce(sc.schoolid, 0) AS schoolid,
    coalesce(CAST(floor(TRY_CAST(json_extract(w.reply, '$.results') AS INTEGER) / 12) AS INTEGER), 0) AS workexpyears,
    CAST(CASE WHEN d.degree IN (1, 2, 3, 4, 6) THEN d.degree ELSE 0 END AS INTEGER) AS degreeid
FROM r LEFT JOIN per_job p USING (topic, "partition", "offset") LEFT JOIN school sc USING (topic, "partition", "offset")
    LEFT JOIN ok w ON w.resume_id = r.resume_id AND w.tagger = 'cv_workyear'
    LEFT JOIN deg d USING (topic, "partition", "offset")
"""
