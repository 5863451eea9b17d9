-- The first 20 documents by id, as text cut to 20 characters.
WITH cells AS (
    SELECT CAST(row_number() OVER (ORDER BY doc_id) AS INT) AS row_no,
           coalesce(CAST(COLUMNS(*) AS VARCHAR), 'null')
    FROM (SELECT * FROM documents ORDER BY doc_id LIMIT 20)
)
SELECT row_no,
       CASE WHEN length(COLUMNS(* EXCLUDE row_no)) > 20
            THEN left(COLUMNS(* EXCLUDE row_no), 17) || '...'
            ELSE COLUMNS(* EXCLUDE row_no) END
FROM cells
