-- The lines of a text file that holds each book's name followed by LF.
SELECT unnest(string_split_regex(coalesce(name, '') || chr(10), '\r\n|\r|\n')[:-2]) AS value
FROM books
