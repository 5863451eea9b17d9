-- Per string column of books, the values that a text format would alter or need to quote.
SELECT column_name,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (regexp_matches(value, '^[ \t]|[ \t]$')) AS n_padded,
       count(*) FILTER (contains(value, '|')) AS n_pipe,
       count(*) FILTER (regexp_matches(value, '[\r\n]')) AS n_line_break,
       count(*) FILTER (regexp_matches(value, '[",]')) AS n_quote_or_comma,
       count(DISTINCT value) AS n_distinct,
       CAST(max(length(value)) AS INT) AS max_chars
FROM (SELECT id, cat, name, author, series_t, genre_s FROM books)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, cat, name, author, series_t, genre_s))
GROUP BY column_name
