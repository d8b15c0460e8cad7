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
wf AS (
    SELECT term, count(*)::BIGINT AS count FROM terms GROUP BY term
),
ranked AS (
    SELECT row_number() OVER (ORDER BY count DESC, term ASC)::BIGINT AS position, term, count FROM wf
)
SELECT position, term, count FROM ranked WHERE position = (SELECT least(8, max(position)) FROM ranked)
