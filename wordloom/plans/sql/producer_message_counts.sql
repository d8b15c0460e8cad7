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
),
summary AS (
    SELECT m.session_id, min(m.producer) AS producer, count(*)::BIGINT AS sent,
           (count(*) FILTER (WHERE c.cut_seq IS NULL OR m.seq < c.cut_seq))::BIGINT AS delivered,
           min(c.cut_seq) AS cut_seq
    FROM msgs m JOIN cuts c ON m.session_id = c.session_id
    GROUP BY m.session_id
)
SELECT producer, count(*)::BIGINT AS sessions, count(cut_seq)::BIGINT AS cut_sessions,
       sum(delivered)::BIGINT AS delivered
FROM summary GROUP BY producer
