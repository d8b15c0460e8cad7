WITH cast_rows_fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM character_tsv
),
cast_rows AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS key, f[9] AS name
    FROM cast_rows_fields
    WHERE len(f) >= 9
      AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
SELECT name, count(DISTINCT key)::BIGINT AS movies, count(*)::BIGINT AS cast_rows
FROM cast_rows WHERE name <> '' GROUP BY name
