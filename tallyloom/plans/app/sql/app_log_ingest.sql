-- Load the raw JSON log into feed and message tables, without bad lines or retries.
WITH objects AS (
    SELECT line_id,
           CASE WHEN json_valid(raw_line)
               AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc
    FROM app_log
), fields AS (
    SELECT line_id, doc,
           [CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS BIGINT) END
            FOR text IN [doc ->> 'event_id', doc ->> 'user_id', doc ->> 'target_id']] AS ids,
           doc ->> 'kind' AS kind,
           CASE WHEN regexp_full_match(doc ->> 'ts',
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(doc ->> 'ts' AS TIMESTAMP) END AS ts,
           CASE WHEN json_type(doc, '$.client.os') = 'VARCHAR' THEN doc ->> '$.client.os'
                ELSE 'unknown' END AS os
    FROM objects
), checked AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN list_count(ids) < 3 THEN 'bad_id'
                   WHEN coalesce(kind, '') NOT IN ('view', 'like', 'message') THEN 'bad_kind'
                   WHEN ts IS NULL THEN 'bad_ts' END AS fault
    FROM fields
), loaded AS (
    SELECT line_id, ids[1] AS event_id, kind, ids[2] AS user_id, ids[3] AS target_id, ts, os
    FROM checked
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY ids[1] ORDER BY line_id) = 1
)
SELECT line_id, coalesce(fault, if(event_id IS NULL, 'repeat', 'loaded')) AS status,
       loaded.* EXCLUDE (line_id)
FROM checked LEFT JOIN loaded USING (line_id)
