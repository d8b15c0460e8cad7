WITH trimmed AS (
    SELECT line_no, log_name, line, regexp_replace(line, '^[\x00-\x20]+', '') AS t FROM editor_log
),
exact AS (
    SELECT line_no, log_name,
           CASE WHEN strpos(line, ' _type="') > 0 THEN regexp_extract(line, '(?s).* _type="([^"]*)', 1) END AS type,
           CASE WHEN strpos(line, 'commandID="') > 0 THEN regexp_extract(line, '(?s).*commandID="([^"]*)', 1) END AS command_id
    FROM trimmed WHERE starts_with(t, '<Command')
),
keyed AS (
    SELECT line_no, log_name,
           CASE WHEN type = 'EclipseCommand'
                THEN CASE WHEN command_id IS NOT NULL THEN 'EclipseCommand:' || command_id END
                ELSE type END AS key
    FROM exact
),
pairs AS (
    SELECT lag(key) OVER w AS from_key, key AS to_key, lag(line_no) OVER w AS prev_line
    FROM keyed
    WINDOW w AS (PARTITION BY log_name ORDER BY line_no)
)
SELECT from_key, to_key, count(*)::BIGINT AS count FROM pairs WHERE prev_line IS NOT NULL GROUP BY from_key, to_key
