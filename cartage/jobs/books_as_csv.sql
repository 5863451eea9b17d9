-- books after a trip through CSV, which cannot tell an empty string from null.
SELECT * EXCLUDE (cover_hash)
         REPLACE (nullif(id, '') AS id, nullif(cat, '') AS cat, nullif(name, '') AS name,
                  nullif(author, '') AS author, nullif(series_t, '') AS series_t,
                  nullif(genre_s, '') AS genre_s)
FROM books
