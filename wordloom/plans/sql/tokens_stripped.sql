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
st_rows AS (
    SELECT line_no, regexp_extract_all(lower(replace(translate(text, '-,."', ' '), 'İ', 'i' || chr(775))), '[^ \t\n\r\f]+') AS toks FROM docs
)
SELECT line_no, unnest(range(len(toks)))::BIGINT AS position, unnest(toks) AS token FROM st_rows
