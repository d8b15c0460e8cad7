WITH trimmed AS (
    SELECT line_no, log_name, upper(regexp_replace(line, '^[\x00-\x20]+', '')) AS u FROM editor_log
),
stamped AS (
    SELECT line_no, log_name,
           CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts
    FROM (
        SELECT line_no, log_name,
               CASE WHEN strpos(u, ' TIMESTAMP=') > 0 AND strpos(u, 'TIMESTAMP="') > 0
                    THEN regexp_extract(u, '(?s).*TIMESTAMP="([^"]*)', 1) END AS ts_text
        FROM trimmed WHERE starts_with(u, '<COMMAND')
    )
),
pairs AS (
    SELECT log_name,
           lag(line_no) OVER (PARTITION BY log_name ORDER BY line_no) AS from_line,
           line_no AS to_line,
           ts - lag(ts) OVER (PARTITION BY log_name ORDER BY line_no) AS gap_ms
    FROM stamped WHERE ts IS NOT NULL
)
SELECT log_name, from_line, to_line, gap_ms FROM pairs WHERE from_line IS NOT NULL AND gap_ms >= 600000
