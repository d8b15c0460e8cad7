WITH movies_fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM movie_tsv
),
movies AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS key, f[3] AS title
    FROM movies_fields
    WHERE len(f) >= 3
      AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
cast_rows_fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM character_tsv
),
cast_rows AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS key, f[9] AS name
    FROM cast_rows_fields
    WHERE len(f) >= 9
      AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
titles AS (
    SELECT key, list_sort(list(title)) AS titles FROM movies GROUP BY key
),
names AS (
    SELECT key, list_sort(list(name)) AS names FROM cast_rows GROUP BY key
),
joined AS (
    SELECT coalesce(t.key, n.key) AS key,
           coalesce(t.titles, []::VARCHAR[]) AS titles,
           coalesce(n.names, []::VARCHAR[]) AS names
    FROM titles t FULL OUTER JOIN names n ON t.key = n.key
),
rendered AS (
    SELECT key, names, array_to_string(titles, '') || array_to_string(list_transform(names, lambda x: ',' || x), '') AS line FROM joined
),
items AS (
    SELECT key, unnest(names) AS item, 1 AS sign FROM rendered
    UNION ALL
    SELECT key, unnest(string_split(line, ',')[2:]) AS item, -1 AS sign FROM rendered
),
diff AS (
    SELECT key, item, sum(sign) AS d FROM items GROUP BY key, item
)
SELECT key, item, CASE WHEN d > 0 THEN 'joined' ELSE 'rendered' END AS side, abs(d)::BIGINT AS copies
FROM diff WHERE d <> 0
