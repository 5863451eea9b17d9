-- One row per non-null user of each roster, after a trip through CSV.
SELECT roster_id, exported_at, CAST(place - 1 AS INT) AS pos, entry.user_id AS user_id,
       nullif(entry.first_name, '') AS first_name,
       nullif(entry.last_name, '') AS last_name,
       nullif(entry.phone_number, '') AS phone_number,
       nullif(entry.email_address, '') AS email_address
FROM (SELECT *, unnest(users) AS entry, generate_subscripts(users, 1) AS place FROM rosters)
WHERE entry IS NOT NULL
