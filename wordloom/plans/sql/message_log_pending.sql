-- Lines of the feed that wait for an earlier line of their session.
WITH messages AS (
    SELECT *, producer || ':' || line AS message FROM feed_lines
), numbered AS (
    -- The lines of a session that have come, each with the place it would have without gaps.
    SELECT session_id, seq, row_number() OVER (PARTITION BY session_id ORDER BY seq) - 1 AS place
    FROM (SELECT DISTINCT session_id, seq FROM messages)
), waits AS (
    SELECT session_id, coalesce(min(place) FILTER (seq <> place), count(*)) AS waiting_for
    FROM numbered GROUP BY session_id
), cuts AS (
    SELECT session_id, min(seq) FILTER (contains(message, '.bye')) AS cut, bool_or("last") AS ended, max(seq) AS newest
    FROM messages GROUP BY session_id
)
SELECT msg_id, session_id, seq, producer, message, arrived_at, waiting_for
FROM messages JOIN waits USING (session_id) JOIN cuts USING (session_id)
WHERE seq > waiting_for AND (cut IS NULL OR seq < cut)
