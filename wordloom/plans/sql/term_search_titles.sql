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
term_rows AS (
    SELECT line_no, doc_id,
           regexp_extract_all(lower(replace(translate(text, ',-.', '   '), 'İ', 'i' || chr(775))), '[^ \t\n\r\f]+') AS toks
    FROM docs
),
terms AS (
    SELECT line_no, doc_id, unnest(range(len(toks)))::BIGINT AS position, unnest(toks) AS term
    FROM term_rows
),
tdc AS (
    SELECT term, doc_id, count(*)::BIGINT AS tf FROM terms GROUP BY term, doc_id
),
movies_fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM movie_tsv
),
movies AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS key, f[3] AS title
    FROM movies_fields
    WHERE len(f) >= 3
      AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
hits AS (
    SELECT doc_id, tf,
           CASE WHEN regexp_full_match(doc_id, '[+-]?[0-9]+') THEN TRY_CAST(doc_id AS BIGINT) END AS key
    FROM tdc WHERE term = 'his'
)
SELECT h.doc_id, h.tf, coalesce(list_sort(list(m.title) FILTER (WHERE m.title IS NOT NULL)), []::VARCHAR[]) AS titles
FROM hits h LEFT JOIN movies m ON h.key = m.key
GROUP BY h.doc_id, h.tf
