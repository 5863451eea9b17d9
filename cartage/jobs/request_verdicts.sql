-- Each request's arguments and buckets, checked.
WITH counted AS (
    SELECT *,
           coalesce(starts_with(write_path, 's3a://'), false) AS to_store,
           [lower(f) FOR f IN flags IF lower(f) IN ('true', 'false')] AS layouts,
           len([f FOR f IN flags IF f = 'CreateBucket']) AS creates
    FROM transfer_requests
), parsed AS (
    SELECT *,
           len(layouts) <= 1 AND creates <= CAST(to_store AS INT)
               AND len(layouts) + creates = len(flags) AS valid
    FROM counted
)
SELECT request_id,
       CASE WHEN file_type IS NULL OR read_path IS NULL OR write_path IS NULL
                THEN 'missing_argument'
            WHEN lower(file_type) NOT IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
                THEN 'unknown_format'
            WHEN len(flags) > 1 + CAST(to_store AS INT) THEN 'too_many_arguments'
            WHEN starts_with(read_path, 's3a://')
                 AND string_split(read_path, '/')[3] NOT IN (SELECT bucket FROM store_buckets)
                THEN 'no_source_bucket'
            WHEN to_store AND NOT (valid AND creates = 1)
                 AND string_split(write_path, '/')[3] NOT IN (SELECT bucket FROM store_buckets)
                THEN 'no_destination_bucket'
            ELSE 'ok' END AS verdict,
       NOT (valid AND list_contains(layouts, 'false')) AS multiline,
       valid AND creates = 1 AS create_bucket,
       NOT valid AS flags_ignored
FROM parsed
