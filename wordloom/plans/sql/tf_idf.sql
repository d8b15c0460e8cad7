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
)
SELECT t.term, t.doc_id, t.tf, d.documents, d.count, t.tf * ln(n.n / d.documents) AS tf_idf
FROM tdc t JOIN df d ON t.term = d.term, n
