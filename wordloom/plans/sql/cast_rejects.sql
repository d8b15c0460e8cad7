WITH fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM character_tsv
)
SELECT line_no,
       CASE WHEN len(f) < 9 THEN 'short_row' ELSE 'bad_key' END AS reason
FROM fields
WHERE len(f) < 9
   OR NOT regexp_full_match(f[1], '[+-]?[0-9]+')
   OR TRY_CAST(f[1] AS BIGINT) IS NULL
