WITH raw_rows AS (
    SELECT line_no,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS words
    FROM plot_lines
),
raw_words AS (
    SELECT line_no, unnest(range(len(words)))::BIGINT AS position, unnest(words) AS word FROM raw_rows
)
SELECT word, count(*)::BIGINT AS count FROM raw_words GROUP BY word
