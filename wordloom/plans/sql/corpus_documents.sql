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
)
SELECT line_no, doc_id, text FROM docs
