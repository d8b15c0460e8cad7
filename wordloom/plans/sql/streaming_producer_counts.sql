WITH msgs AS (
    SELECT msg_id, session_id, seq, producer, producer || ':' || line AS message FROM session_lines
),
cuts AS (
    SELECT session_id, min(seq) FILTER (WHERE strpos(message, '.bye') > 0) AS cut_seq FROM msgs GROUP BY session_id
),
kept AS (
    SELECT m.msg_id, m.session_id, m.seq, m.producer, m.message
    FROM msgs m JOIN cuts c ON m.session_id = c.session_id
    WHERE c.cut_seq IS NULL OR m.seq < c.cut_seq
)
SELECT producer, count(*)::BIGINT AS delivered FROM kept GROUP BY producer
