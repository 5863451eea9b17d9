-- Files and bytes under every folder and bucket, at any depth.
WITH split AS (
    SELECT *, string_split(path, '/') AS names FROM file_listing
), placed AS (
    SELECT *, unnest(range(if(starts_with(path, 's3a://'), 3, 1), len(names))) AS n
    FROM split
)
SELECT array_to_string(names[1:n], '/') AS folder,
       count(*) AS n_files,
       count(*) FILTER (n = len(names) - 1) AS n_direct,
       count(*) FILTER (size_bytes < 1048576) AS n_small,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       max(modified_at) AS last_modified
FROM placed
WHERE array_to_string(names[1:n], '/') <> ''
GROUP BY 1
