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
)
SELECT doc_id, sum(tf)::BIGINT AS total_tf
FROM tdc WHERE term IN ('the', 'his', 'her')
GROUP BY doc_id HAVING count(*) = 3
