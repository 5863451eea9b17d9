-- Each text file's line terminators, and whether a line-by-line copy changes its bytes.
WITH unmarked AS (
    SELECT file_id, content, regexp_replace(content, '^\x{FEFF}', '') AS body FROM text_files
), split AS (
    SELECT *, regexp_extract_all(body, '\r\n|\r|\n') AS endings,
           string_split_regex(body, '\r\n|\r|\n') AS pieces
    FROM unmarked
), lined AS (
    SELECT *, CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END AS lines FROM split
)
SELECT file_id,
       len(lines) AS n_lines,
       len([e FOR e IN endings IF e = chr(10)]) AS n_lf,
       len([e FOR e IN endings IF length(e) = 2]) AS n_crlf,
       len([e FOR e IN endings IF e = chr(13)]) AS n_cr,
       body <> content AS has_bom,
       pieces[-1] <> '' AS open_last_line,
       list_max([length(piece) FOR piece IN pieces]) AS longest_line,
       coalesce(array_to_string([line || chr(10) FOR line IN lines], ''), '') <> content
           AS changed_by_copy
FROM lined
