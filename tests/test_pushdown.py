"""Test predicate pushdown and column pruning for CSV and schema-validated JSON."""

import re

import pytest
from pyspark.sql.functions import col

from cartage import CORRUPT_RECORD, read
from tests.support.tables import assert_same_rows, write_files

SCHEMA = "id int, author string, note string, day date"
# The author value appears as plain text, quoted or escaped, and in another field.
FILES = {
    "a.csv": "\n".join(
        [
            "1,Ann,x,2025-01-01",
            '2,"An"n,,2024-01-01',
            "3,Bob,Ann,",
            *['4,Bob,"y",2025-01-01'] * 97,
        ]
    ),
    "a.json": "\n".join(
        [
            '{"id":1,"author":"Ann","note":"x","day":"2025-01-01"}',
            r'{"id":2,"author":"Ann","day":"2024-01-01"}',
            '{"id":3,"author":"Bob","note":"Ann"}',
            *['{"id":4,"author":"Bob","note":"y","day":"2025-01-01"}'] * 97,
        ]
    ),
}
FORMATS = pytest.mark.parametrize("file_format", ["csv", "json"])


def count_decoded_records(df):
    """Return the row count of the executed plan's deepest Generate node, which decodes fields."""
    node = df._jdf.queryExecution().executedPlan()
    count = None
    while node.children().nonEmpty():
        if node.nodeName() == "Generate":
            count = node.metrics().apply("numOutputRows").value()
        node = node.children().head()
    return count


@FORMATS
def test_decodes_only_candidate_records_and_required_fields(
    spark, tmp_path, file_format
):
    options = {
        "schema": SCHEMA,
        "multiline": False,
        "columns": ["id"],
        "where": "author = 'Ann'",
    }
    df = read(spark, file_format, write_files(tmp_path, FILES), **options)
    assert sorted(df.collect()) == [(1,), (2,)]
    assert count_decoded_records(df) == 3
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    if file_format == "csv":
        assert set(re.findall(r"_fields#\d+\[(\d)\]", plan)) == {"0", "1"}
    else:
        assert "author" in plan and "note" not in plan and "day" not in plan


@FORMATS
def test_pushdown_matches_filtering_after_full_read(spark, tmp_path, file_format):
    folder = write_files(tmp_path, FILES)
    options = {"schema": SCHEMA, "path_column": "file"}
    full_df = read(spark, file_format, folder, **options)
    for columns, predicate in [
        (["note"], "AUTHOR = 'Ann' AND day > DATE '2024-06-01'"),
        (["id"], "author = 'Ann' OR note = 'y'"),
        (["id", CORRUPT_RECORD], ~col("author").startswith("A")),
        (["file"], "lower(author) = 'ann' AND id = '01'"),
        (["id"], col("file").contains("a.")),
    ]:
        pushdown_df = read(
            spark, file_format, folder, columns=columns, where=predicate, **options
        )
        expected = full_df.filter(predicate).select(columns).collect()
        assert expected
        assert_same_rows(pushdown_df, expected)
