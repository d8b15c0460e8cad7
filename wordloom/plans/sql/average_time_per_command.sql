WITH trimmed AS (
    SELECT line_no, log_name, line, regexp_replace(line, '^[\x00-\x20]+', '') AS t
    FROM editor_log
),
upper_lines AS (
    SELECT *, upper(t) AS u FROM trimmed
),
raw_events AS (
    SELECT line_no, log_name,
           starts_with(u, '<COMMAND') AS is_command,
           starts_with(t, '<Command') AS is_command_exact,
           CASE WHEN strpos(u, ' TIMESTAMP=') > 0 AND strpos(u, 'TIMESTAMP="') > 0
                THEN regexp_extract(u, '(?s).*TIMESTAMP="([^"]*)', 1) END AS ts_text,
           CASE WHEN strpos(u, 'TIMESTAMP2="') > 0
                THEN regexp_extract(u, '(?s).*TIMESTAMP2="([^"]*)', 1) END AS ts2_text,
           CASE WHEN strpos(line, ' _type="') > 0
                THEN regexp_extract(line, '(?s).* _type="([^"]*)', 1) END AS type,
           CASE WHEN strpos(line, 'commandID="') > 0
                THEN regexp_extract(line, '(?s).*commandID="([^"]*)', 1) END AS command_id,
           strpos(u, 'TIMESTAMP2') > 0 AS mentions_ts2,
           strpos(u, ' TIMESTAMP=') > 0 AS has_ts
    FROM upper_lines
),
events AS (
    SELECT line_no, log_name, is_command, is_command_exact,
           CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(ts2_text, '[+-]?[0-9]+') THEN TRY_CAST(ts2_text AS BIGINT) END AS ts2,
           type, command_id, mentions_ts2, has_ts
    FROM raw_events
)
SELECT log_name, last_ts, commands,
       CASE WHEN commands > 0 THEN last_ts::DOUBLE / commands END AS avg_time
FROM (
    SELECT log_name,
           arg_max(ts, line_no) FILTER (WHERE ts IS NOT NULL) AS last_ts,
           (count(*) FILTER (WHERE is_command))::BIGINT AS commands
    FROM events GROUP BY log_name
)
