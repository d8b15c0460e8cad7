WITH movies_fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM movie_tsv
),
movies AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS key, f[3] AS title
    FROM movies_fields
    WHERE len(f) >= 3
      AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
SELECT line_no, key, title FROM movies
