WITH msgs AS (
    SELECT msg_id, session_id, seq, producer, producer || ':' || line AS message, arrived_at FROM session_lines
),
cuts AS (
    SELECT session_id, min(seq) FILTER (WHERE strpos(message, '.bye') > 0) AS cut_seq FROM msgs GROUP BY session_id
),
kept AS (
    SELECT m.* FROM msgs m JOIN cuts c ON m.session_id = c.session_id
    WHERE c.cut_seq IS NULL OR m.seq < c.cut_seq
)
SELECT row_number() OVER (ORDER BY arrived_at, session_id, seq, msg_id)::BIGINT AS position,
       arrived_at, msg_id, session_id, seq, producer, message
FROM kept
