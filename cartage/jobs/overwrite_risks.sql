-- What each request would replace, judged alone against the listing.
WITH asked AS (
    SELECT request_id, rtrim(write_path, '/') AS w,
           rtrim(regexp_replace(read_path, '(?s)[^/]*\*.*', ''), '/') AS r
    FROM transfer_requests
    WHERE read_path IS NOT NULL AND write_path IS NOT NULL
)
SELECT request_id,
       CASE WHEN bool_or(path = w) THEN 'destination_is_file'
            WHEN starts_with(r || '/', w || '/') THEN 'destroys_source'
            WHEN count(path) > 0 THEN 'replaces_data'
            ELSE 'new' END AS verdict,
       count(path) AS files_at_risk,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes_at_risk
FROM asked LEFT JOIN file_listing ON starts_with(path || '/', w || '/')
GROUP BY request_id, r, w
