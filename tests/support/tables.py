"""Helpers for reading tables without Spark and comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "NaN" if value != value else value


def to_multiset(rows):
    """Count the occurrences of each row in a DataFrame or any iterable of rows."""
    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(map(_to_hashable, rows))


def assert_same_rows(actual, expected):
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(actual_df, data_dir, statement):
    """Compare a DataFrame's column names and rows with DuckDB's result over the same tables."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        expected = connection.sql(statement)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def write_files(folder, files):
    """Write each text or bytes value in ``files`` to its relative path and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        file = Path(folder, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def snapshot_files(folder):
    """Map each file under a folder to its bytes, so tests can verify that nothing changed."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def written_lines(folder):
    """Return the sorted lines of a destination's part files, read without Spark."""
    texts = (path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*")))
    return sorted(line for text in texts for line in text.split("\n")[:-1])
