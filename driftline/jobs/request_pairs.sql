-- The parsed fields of each monitored request line as (k, v) rows, written independently of the Spark parser
-- (DuckDB dialect): guard, envelope, key-value parsing with last-token-wins, empty values dropped.
WITH msg AS (
    SELECT DISTINCT service, value, topic, "partition", "offset", arrival_ts
    FROM log_messages
    WHERE service IN ('cv_title', 'cv_education', 'cv_entity', 'cv_workyear', 'edps', 'es_servers', 'uniq_server',
                      'mainpage_recommendation', 'search_digest', 'user_act', 'jd_feature', 'crop_tag', 'jd_bi',
                      'position', 'gsystem', 'icdc', 'relation', 'tag_predict', 'tag_predict_for_edps',
                      'resume_parse', 'tob')
), guarded AS (
    SELECT *,
        CASE
            WHEN service IN ('cv_title', 'cv_education', 'cv_entity', 'cv_workyear', 'edps', 'es_servers',
                             'uniq_server', 'mainpage_recommendation', 'search_digest', 'user_act', 'jd_feature',
                             'crop_tag', 'resume_parse')
                THEN coalesce(contains(value, 't=') AND contains(value, '&f='), false)
            WHEN service = 'icdc' THEN coalesce(regexp_matches(value, '\S'), false)
            ELSE true
        END AS ok
    FROM msg
), payloads AS (
    SELECT *,
        CASE
            WHEN service IN ('cv_title', 'cv_education', 'cv_entity', 'cv_workyear', 'edps', 'es_servers',
                             'uniq_server', 'mainpage_recommendation', 'search_digest', 'user_act')
                THEN CASE WHEN len(string_split(value, chr(9))) >= 5 THEN string_split(value, chr(9))[5] END
            WHEN service IN ('jd_feature', 'crop_tag', 'position')
                THEN CASE WHEN strpos(value, 't=') > 0 THEN substr(value, strpos(value, 't=')) END
            WHEN service = 'jd_bi'
                THEN CASE WHEN strpos(value, 'f=') > 0 THEN substr(value, strpos(value, 'f=')) END
            ELSE value
        END AS payload
    FROM guarded WHERE ok
), tokens AS (
    SELECT service, topic, "partition", "offset", arrival_ts, value,
        list_filter(list_transform(string_split(payload, '&'),
                                   lambda x: string_split(regexp_replace(x, '=+$', ''), '=')),
                    lambda p: len(p) <= 2 AND p[1] <> '') AS toks
    FROM payloads WHERE payload IS NOT NULL
), pairs AS (
    SELECT service, topic, "partition", "offset", arrival_ts, value,
        unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS idx
    FROM tokens WHERE len(toks) > 0
), last_pairs AS (
    SELECT service, topic, "partition", "offset", arrival_ts, value, tok[1] AS k,
        arg_max(coalesce(tok[2], ''), idx) AS v
    FROM pairs GROUP BY ALL
)
SELECT service, topic, "partition", "offset", arrival_ts, value, k, v FROM last_pairs WHERE v <> ''
