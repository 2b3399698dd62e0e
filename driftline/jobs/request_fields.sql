-- Typed requests with their extra fields from the parsed (k, v) rows of the CTE ``pairs``:
-- defaults, aliases and the per-service failure and slow rules (DuckDB dialect).
fields AS (
    SELECT service, topic, "partition", "offset", arrival_ts, value,
        max(v) FILTER (WHERE k = 't') AS t, max(v) FILTER (WHERE k = 'f') AS f,
        max(v) FILTER (WHERE k = 'w') AS w, max(v) FILTER (WHERE k = 'c') AS c,
        max(v) FILTER (WHERE k = 'm') AS m, max(v) FILTER (WHERE k = 's') AS s,
        max(v) FILTER (WHERE k = 'r') AS r, max(v) FILTER (WHERE k = 'logid') AS logid,
        max(v) FILTER (WHERE k = 'hostname') AS hostname, max(v) FILTER (WHERE k = 'err_no') AS err_no,
        max(v) FILTER (WHERE k = 'err_msg') AS err_msg, max(v) FILTER (WHERE k = 'product_name') AS product_name,
        max(v) FILTER (WHERE k = 'worker_name') AS worker_name
    FROM pairs GROUP BY ALL
), typed AS (
    SELECT service, topic, "partition", "offset", arrival_ts, value, f AS raw_caller, worker_name,
        CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
             THEN try_strptime(t || '+0000', '%Y-%m-%d %H:%M:%S%z') END AS event_ts,
        coalesce(CASE WHEN service IN ('gsystem', 'tob') THEN split_part(f, '_', 1) ELSE f END, 'f') AS caller,
        CASE WHEN w IS NULL OR w = 'null' THEN 'w' ELSE w END AS worker,
        c AS controller, m AS method, s AS status,
        CASE WHEN s IS NULL THEN service <> 'crop_tag'
             ELSE s = CASE WHEN service = 'crop_tag' THEN '1' ELSE '0' END END AS failed,
        CASE WHEN TRY_CAST(r AS DOUBLE) IS NULL OR isnan(TRY_CAST(r AS DOUBLE)) THEN 0.0
             ELSE TRY_CAST(r AS DOUBLE) END * CASE WHEN service = 'jd_feature' THEN 1000.0 ELSE 1.0 END AS latency_ms,
        CASE WHEN service = 'tob' THEN coalesce(logid, nullif(split_part(f, '_', 2), '')) ELSE logid END AS log_id,
        hostname AS host, err_no, err_msg, product_name
    FROM fields
)
SELECT service, topic, "partition", "offset", arrival_ts, event_ts, CAST(timezone('UTC', event_ts) AS DATE) AS day, caller, worker,
    controller, method, status, failed, latency_ms,
    coalesce(latency_ms >= CASE
        WHEN service = 'cv_title' THEN 100
        WHEN service IN ('cv_education', 'cv_workyear') THEN 500
        WHEN service IN ('cv_entity', 'es_servers', 'mainpage_recommendation', 'search_digest', 'user_act',
                         'jd_feature', 'crop_tag') THEN 1000
        WHEN service IN ('uniq_server', 'gsystem', 'icdc') THEN 5000
        WHEN service = 'edps' THEN 10000
        WHEN service = 'relation' THEN CASE WHEN product_name = 'recommend' THEN 2000 ELSE 500 END
    END, false) AS slow,
    log_id, host, err_no, err_msg, product_name, worker_name, raw_caller, value
FROM typed
