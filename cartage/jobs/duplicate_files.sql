-- Non-empty files that share a checksum and a size.
SELECT etag, size_bytes,
       count(*) AS n_copies,
       count(*) FILTER (starts_with(path, 's3a://')) AS n_in_store,
       first(path ORDER BY modified_at, path) AS original_path,
       size_bytes * (count(*) - 1) AS spare_bytes
FROM file_listing
WHERE etag IS NOT NULL AND size_bytes > 0
GROUP BY etag, size_bytes
HAVING count(*) > 1
