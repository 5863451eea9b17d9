-- What to upload so that s3a://REST mirrors /data/REST.
WITH here AS (
    SELECT path[7:] AS object_path, * FROM file_listing WHERE starts_with(path, '/data/')
), there AS (
    SELECT path[7:] AS object_path, * FROM file_listing WHERE starts_with(path, 's3a://')
), compared AS (
    SELECT object_path, here.size_bytes,
           CASE WHEN there.path IS NULL THEN 'upload'
                WHEN here.path IS NULL THEN 'store_only'
                WHEN here.size_bytes <> there.size_bytes OR here.etag <> there.etag THEN 'replace'
                WHEN (here.etag IS NULL OR there.etag IS NULL)
                     AND here.modified_at > there.modified_at THEN 'replace'
                ELSE 'keep' END AS action
    FROM here FULL JOIN there USING (object_path)
)
SELECT object_path, action,
       CASE WHEN action IN ('upload', 'replace') THEN size_bytes ELSE 0 END AS upload_bytes
FROM compared
