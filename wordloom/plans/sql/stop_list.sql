WITH stop AS (
    SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL
)
SELECT term FROM stop
