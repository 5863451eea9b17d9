-- What any lossless copy of books holds.
SELECT * EXCLUDE (cover_hash), hex(cover_hash) AS cover_hex FROM books
