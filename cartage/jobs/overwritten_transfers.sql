-- The first later request that writes to each request's destination or a folder above it.
WITH writes AS (
    SELECT request_id, submitted_at, rtrim(write_path, '/') AS destination,
           row_number() OVER (ORDER BY submitted_at, request_id) AS turn
    FROM transfer_requests
    WHERE write_path IS NOT NULL
)
SELECT own.request_id, own.destination,
       arg_min(later.request_id, later.turn) AS wiped_by,
       (epoch_us(min(later.submitted_at)) - epoch_us(own.submitted_at)) // 1000000 AS seconds_kept
FROM writes AS own
LEFT JOIN writes AS later
       ON later.turn > own.turn AND starts_with(own.destination || '/', later.destination || '/')
GROUP BY own.request_id, own.destination, own.submitted_at
