-- Every listed file's format by extension, judged for a JSON transfer.
WITH detected AS (
    SELECT path, size_bytes,
           CASE WHEN ends_with(path, '.csv') THEN 'csv'
                WHEN ends_with(path, '.json') THEN 'json'
                WHEN ends_with(path, '.parquet') THEN 'parquet'
                WHEN ends_with(path, '.txt') THEN 'text'
                WHEN ends_with(path, '.avro') THEN 'avro'
                WHEN ends_with(path, '.orc') THEN 'orc' END AS detected_format
    FROM file_listing
)
SELECT path, size_bytes, detected_format,
       CASE WHEN detected_format = 'json' THEN 'match'
            WHEN detected_format IS NULL THEN 'unknown'
            ELSE 'other_format' END AS verdict,
       left(string_split(path, '/')[-1], 1) IN ('_', '.') AS hidden
FROM detected
