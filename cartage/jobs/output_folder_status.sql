-- Whether each folder of part files has its success marker, and any uncommitted files.
WITH parts AS (
    SELECT size_bytes, string_split(path, '/')[:-2] AS folders
    FROM file_listing
    WHERE starts_with(string_split(path, '/')[-1], 'part-')
), cut AS (
    SELECT size_bytes, list_contains(folders, '_temporary') AS is_temporary,
           folders[:coalesce(list_position(folders, '_temporary') - 1, len(folders))] AS folders
    FROM parts
), totals AS (
    SELECT regexp_replace(array_to_string(folders, '/'), '(/[^/]*=[^/]*)+$', '') AS folder,
           count(*) FILTER (NOT is_temporary) AS n_committed,
           count(*) FILTER (is_temporary) AS n_temporary,
           CAST(coalesce(sum(size_bytes) FILTER (NOT is_temporary), 0) AS BIGINT) AS committed_bytes
    FROM cut
    GROUP BY 1
)
SELECT folder,
       CASE WHEN folder || '/_SUCCESS' NOT IN (SELECT path FROM file_listing) THEN 'unfinished'
            WHEN n_temporary > 0 THEN 'leftovers'
            ELSE 'complete' END AS status,
       n_committed, n_temporary, committed_bytes
FROM totals
