-- The file or pattern that each request's read path means.
WITH asked AS (
    SELECT request_id, rtrim(read_path, '/') AS p,
           CASE WHEN lower(file_type) IN ('csv', 'json', 'parquet', 'avro', 'orc')
                    THEN '.' || lower(file_type)
                WHEN lower(file_type) = 'text' THEN '.txt'
                WHEN lower(file_type) = 'custom' THEN '' END AS e
    FROM transfer_requests
), judged AS (
    SELECT *,
           CASE WHEN p IS NULL OR e IS NULL THEN 'invalid'
                WHEN contains(p, '*') THEN 'pattern'
                WHEN EXISTS (SELECT 1 FROM file_listing WHERE starts_with(path, p || '/'))
                    THEN 'folder'
                WHEN e <> '' AND p || e IN (SELECT path FROM file_listing) THEN 'completed'
                WHEN p IN (SELECT path FROM file_listing)
                    THEN CASE WHEN ends_with(p, e) THEN 'file' ELSE 'wrong_extension' END
                ELSE 'missing' END AS kind
    FROM asked
)
SELECT request_id, kind,
       CASE kind WHEN 'pattern' THEN CASE WHEN ends_with(p, '*') THEN p || e ELSE p END
                 WHEN 'folder' THEN p || '/*' || e
                 WHEN 'completed' THEN p || e
                 WHEN 'file' THEN p END AS resolved
FROM judged
