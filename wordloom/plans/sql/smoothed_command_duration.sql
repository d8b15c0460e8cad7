WITH RECURSIVE trimmed AS (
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
),
durs AS (
    SELECT line_no, log_name, type, ts2 - ts AS duration
    FROM events
    WHERE is_command AND mentions_ts2 AND ts IS NOT NULL AND ts2 IS NOT NULL
),
numbered AS (
    SELECT log_name, duration::DOUBLE AS d,
           row_number() OVER (PARTITION BY log_name ORDER BY line_no) AS k
    FROM durs
),
fold AS (
    SELECT log_name, k, d AS acc FROM numbered WHERE k = 1
    UNION ALL
    SELECT n.log_name, n.k, (f.acc + n.d) / 2 AS acc
    FROM fold f JOIN numbered n ON n.log_name = f.log_name AND n.k = f.k + 1
),
last_fold AS (
    SELECT log_name, max(k)::BIGINT AS durations, arg_max(acc, k) AS smoothed FROM fold GROUP BY log_name
),
logs AS (
    SELECT DISTINCT log_name FROM editor_log
)
SELECT l.log_name, coalesce(f.durations, 0)::BIGINT AS durations, f.smoothed
FROM logs l LEFT JOIN last_fold f ON l.log_name = f.log_name
