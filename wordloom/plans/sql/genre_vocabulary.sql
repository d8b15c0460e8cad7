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
entries AS (
    SELECT key, unnest(map_values(genres::JSON::MAP(VARCHAR, JSON))) AS genre
    FROM (SELECT key, CASE WHEN json_valid(genres) THEN genres END AS genres FROM movies)
    WHERE json_type(genres) = 'OBJECT'
),
genres AS (
    SELECT DISTINCT key, genre ->> '$' AS genre FROM entries WHERE json_type(genre) = 'VARCHAR'
),
doc_genres AS (
    SELECT doc_id, genre FROM (SELECT DISTINCT doc_id, CASE WHEN regexp_full_match(doc_id, '[+-]?[0-9]+') THEN TRY_CAST(doc_id AS BIGINT) END AS key FROM docs) JOIN genres USING (key)
),
used AS (
    SELECT genre, term, sum(tf)::BIGINT AS tf, count(*) AS documents
    FROM tdc JOIN doc_genres USING (doc_id) GROUP BY genre, term
),
sizes AS (
    SELECT genre, sum(tf) AS size FROM used GROUP BY genre
)
SELECT genre, term, u.tf, u.documents, (u.tf / s.size) / (d.count / (SELECT sum(count) FROM df)) AS lift
FROM used u JOIN sizes s USING (genre) JOIN df d USING (term)
