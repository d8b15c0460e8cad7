WITH docs AS (
    SELECT line_no, doc_id, text
    FROM (
        SELECT line_no,
               regexp_extract(line, '^[ \t\n\r\f]*([^ \t\n\r\f]+)', 1) AS doc_id,
               regexp_extract(line, '(?s)^[ \t\n\r\f]*[^ \t\n\r\f]+[ \t\n\r\f]?(.*)$', 1) AS text
        FROM plot_lines
        WHERE line IS NOT NULL
    )
    WHERE doc_id <> ''
),
terms AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(replace(translate(text, ',-.', '   '), 'İ', 'i' || chr(775))), '[^ \t\n\r\f]+')) AS term
    FROM docs
),
tdc AS (
    SELECT term, doc_id, count(*)::BIGINT AS tf FROM terms GROUP BY term, doc_id
),
df AS (
    SELECT term, count(*)::BIGINT AS documents, sum(tf)::BIGINT AS count FROM tdc GROUP BY term
),
n AS (
    SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM docs
),
movies_fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM movie_tsv
),
movies AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS key, f[3] AS title, f[9] AS genres
    FROM movies_fields
    WHERE len(f) >= 3
      AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
scored AS (
    SELECT t.doc_id, count(*) AS matched, sum(t.tf * ln(n.n / d.documents)) AS score
    FROM tdc t JOIN df d ON t.term = d.term, n
    WHERE t.term IN ('well', 'known', 'café')
    GROUP BY t.doc_id
),
keyed AS (
    SELECT *, CASE WHEN regexp_full_match(doc_id, '[+-]?[0-9]+') THEN TRY_CAST(doc_id AS BIGINT) END AS key FROM scored
)
SELECT doc_id, matched, score, coalesce(list_sort(list(title) FILTER (WHERE title IS NOT NULL)), []::VARCHAR[]) AS titles
FROM keyed LEFT JOIN movies USING (key)
GROUP BY doc_id, matched, score
