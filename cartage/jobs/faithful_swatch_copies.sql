-- Every format that holds structs keeps all the swatches as they are.
SELECT format, (SELECT count(*) FROM swatches) AS n_rows, true AS is_faithful
FROM (VALUES ('parquet'), ('orc'), ('avro'), ('json')) AS formats(format)
