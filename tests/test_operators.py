"""Test operators on small synthetic tables and check the physical plans used to read data."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from cartage import (
    BACKSLASH,
    SPREADSHEET,
    Refused,
    differences,
    fingerprint,
    mirror,
    preview,
    read,
    schema_table,
    write,
)
from cartage.formats import FORMATS
from cartage.operators.accounting import audit_json_files
from cartage.operators.compaction import compact_lines
from cartage.operators.loading import load_csv_exports
from cartage.operators.merging import merge_into
from cartage.operators.sampling import sample_by_key
from tests.support.tables import (
    assert_same_rows,
    snapshot_files,
    write_files,
    written_lines,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("file_format", FORMATS)
def test_read_plan_has_no_shuffle_or_python_udfs(spark, tmp_path, file_format):
    write(spark.sql("SELECT 'a' AS text"), file_format, str(tmp_path / "in"))
    df = read(spark, file_format, str(tmp_path / "in"))
    assert not any(
        node in get_executed_plan(df) for node in ("Exchange", "Python", "Arrow")
    )
    assert get_executed_plan(preview(df)).startswith("CollectLimit")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "avro", "json"])
def test_read_applies_column_pruning_and_predicate_pushdown(
    spark, tmp_path, file_format
):
    source_df = spark.sql("VALUES (1, 'x', 'y'), (2, 'z', 'y') AS t(a, b, c)")
    folder = tmp_path / "in"
    write(source_df, file_format, str(folder))
    options = {
        "schema": source_df.schema,
        "trusted": True,
        "columns": ["b"],
        "where": "a > 1",
    }
    df = read(spark, file_format, str(folder), **options)
    assert "GreaterThan(a,1)" in get_executed_plan(
        df
    ) and "struct<a:int,b:string>" in get_executed_plan(df)
    assert_same_rows(df, [("z",)])


def test_parquet_schemas_are_merged_by_column_name(spark, tmp_path):
    for columns in ("1 AS a, 2 AS b", "3 AS c, 4 AS a"):
        write(
            spark.sql(f"SELECT {columns}"),
            "parquet",
            str(tmp_path / "in"),
            mode="append",
        )
    merged_df = read(spark, "parquet", str(tmp_path / "in"), columns=["a", "b", "c"])
    assert_same_rows(merged_df, [(1, 2, None), (4, None, 3)])


def test_schema_table_lists_nested_field_paths(spark):
    schema = spark.sql(
        "SELECT array(struct(1 AS n)) AS list, map('k', 1.5D) AS pairs"
    ).schema
    types_by_path = {"list": "array", "list[]": "struct", "list[].n": "int"}
    types_by_path |= {"pairs": "map", "pairs{}": "double"}
    assert_same_rows(
        schema_table(spark, schema).drop("nullable"), types_by_path.items()
    )


def test_audit_reports_every_json_file(spark, tmp_path):
    files = {
        "a.json": "",
        "b.json": "{}\nbad\n[{},{}]",
        "c.json": "{\n}",
        "d.json": "{\n",
    }
    files |= {"e": "{}", "sub/f.json": "{}"}
    file_stats = [
        ("empty", 0, 0),
        ("lines", 3, 1),
        ("document", 1, 0),
        ("document", 0, 1),
    ]
    expected = [(path, *stats) for path, stats in zip(files, file_stats)]
    assert_same_rows(audit_json_files(spark, write_files(tmp_path, files)), expected)


def test_csv_exports_of_both_dialects_load_into_one_table(spark, tmp_path):
    sources = {
        write_files(tmp_path / "plain", {"a.csv": '"q\\"",1\nq,one\n'}): BACKSLASH,
        write_files(
            tmp_path / "sheets", {"b.csv": 'name,n\r\n"\\""",2\r\n'}
        ): SPREADSHEET,
    }
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "quarantine")
    load_csv_exports(spark, sources, "name string, n int", table, quarantine)
    assert_same_rows(
        read(spark, "orc", table), [('q"', 1, "a.csv"), ('\\"', 2, "b.csv")]
    )
    rejected_df = read(
        spark, "parquet", quarantine, columns=["source_file", "corrupt_record"]
    )
    assert_same_rows(rejected_df, [("a.csv", "q,one")])


def test_compaction_splits_large_partition_of_identical_lines(spark, tmp_path):
    files = {f"sender=big/{n}.txt": "same line\n" * 400 for n in range(10)}
    files |= {"sender=small/a": "x\n\n", "sender=small/b": "y"}
    source = write_files(tmp_path / "in", files)
    report = compact_lines(
        spark, source, str(tmp_path / "out"), "sender", target_bytes=10_000
    )
    assert_same_rows(report, [("big", 10, 4000, 40_000, 4), ("small", 2, 3, 5, 1)])
    assert written_lines(tmp_path / "out" / "sender=small") == ["", "x", "y"]
    sizes = [
        path.stat().st_size for path in (tmp_path / "out" / "sender=big").glob("part-*")
    ]
    assert sizes == pytest.approx([10_000] * 4, rel=0.15)


def test_compaction_uses_uncompressed_size(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"day=1/a.gz": gzip.compress(b"same line\n" * 3000)}
    )
    report = compact_lines(
        spark, source, str(tmp_path / "out"), "day", target_bytes=10_000
    )
    assert_same_rows(report, [("1", 1, 3000, 30_000, 3)])
    with pytest.raises(Refused, match="no_input_files"):
        compact_lines(spark, source, str(tmp_path / "out"), "sender")


def test_merge_replaces_all_rows_for_key_and_is_idempotent(
    spark, tmp_path, no_broadcasts
):
    table = str(tmp_path / "table")
    target_sql = "VALUES ('a', 1), ('a', 2), ('b', 3), ('b', 3), (NULL, 4) AS t(id, n)"
    write(spark.sql(target_sql), "parquet", table)
    versions = [("a", None, 2), ("a", 5, None), ("a", 6, 1), ("c", 7, 1), (None, 8, 9)]
    changes_df = spark.createDataFrame(versions, "id string, n int, at int")
    expected = [
        ("b", 3, "kept"),
        ("b", 3, "kept"),
        (None, 4, "kept"),
        ("a", None, "updated"),
    ]
    for action in ("inserted", "updated"):
        merge_into(table, changes_df, "id", ["at"], action_column="action")
        assert_same_rows(read(spark, "parquet", table), [*expected, ("c", 7, action)])


def test_merge_preserves_existing_action_column(spark, tmp_path):
    table = str(tmp_path / "table")
    write(
        spark.sql("VALUES (1, 'buy'), (2, 'sell') AS t(id, action)"), "parquet", table
    )
    changes_df = spark.sql("VALUES (2, 'hold', 0) AS t(id, action, at)")
    with pytest.raises(Refused, match="column_clash"):
        merge_into(table, changes_df, "id", ["at"], action_column="action")
    merge_into(table, changes_df, "id", ["at"])
    assert_same_rows(read(spark, "parquet", table), [(1, "buy"), (2, "hold")])


def test_equal_tables_have_same_fingerprint_and_no_differences(spark):
    rows = [("a", None), (None, "a"), ("", ""), ("x", "y"), ("x", "y")]

    def make_df(values):
        return spark.createDataFrame(values, "left string, right string")

    source_df = make_df(rows)
    reordered_df = make_df(rows[::-1]).repartition(3)
    assert fingerprint(source_df).first() == fingerprint(reordered_df).first()
    assert differences(source_df, reordered_df).isEmpty()

    modified_df = make_df([("a", None), *rows[:1], *rows[2:]])
    assert fingerprint(source_df).first() != fingerprint(modified_df).first()
    assert_same_rows(
        differences(source_df, modified_df), [("a", None, 1, 2), (None, "a", 1, 0)]
    )
    assert tuple(fingerprint(source_df.limit(0)).first()) == (0, "0")


def test_sample_is_independent_of_partitioning_and_grows_with_fraction(spark):
    def sample_ids(df, fraction):
        return {row.id for row in sample_by_key(df, "id", fraction, seed=7).collect()}

    ids_df = spark.range(20_000)
    assert (
        sample_ids(ids_df, 0.05)
        == sample_ids(ids_df.orderBy(desc("id")).coalesce(1), 0.05)
        < sample_ids(ids_df, 0.1)
    )
    assert len(sample_ids(ids_df, 0.05)) == pytest.approx(1000, abs=100)


def test_mirror_copies_only_changed_files_and_deletes_nothing(spark, tmp_path):
    files = {"same": b"1", "longer": b"22", "newer": b"3", "_new/.file": b""}
    source = write_files(tmp_path / "source", files)
    destination = write_files(
        tmp_path / "copy", {"same": "1", "longer": "2", "newer": "x", "extra": "4"}
    )
    os.utime(Path(destination, "newer"), (0, 0))
    actions = dict(
        mirror(spark, source, destination).select("path", "action").collect()
    )
    assert actions == {
        "same": "keep",
        "longer": "replace",
        "newer": "replace",
        "_new/.file": "upload",
        "extra": "store_only",
    }
    assert snapshot_files(destination) == files | {"extra": b"4"}
    assert mirror(spark, source, destination).filter("md5 IS NOT NULL").isEmpty()
    with pytest.raises(Refused, match="mirror_overlaps"):
        mirror(spark, source, f"{source}/inside")
