"""Tests for the writer: round trips, save modes, rejected rows, and backups."""

import csv
import hashlib
import json
import os
from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartage import (
    CORRUPT_RECORD,
    Refused,
    WriteFailed,
    back_up,
    mirror,
    read,
    transfer,
    write,
)
from cartage.session import FAST_PARSING_CONF
from tests.support.tables import (
    assert_same_rows,
    snapshot_files,
    write_files,
    written_lines,
)

TYPED_ARROW_SCHEMA = pa.schema(
    [
        ("text", pa.string()),
        ("whole", pa.int64()),
        ("number", pa.float64()),
        ("flag", pa.bool_()),
        ("cost", pa.decimal128(9, 2)),
        ("day", pa.date32()),
        ("time", pa.timestamp("us")),
    ]
)
TYPED_DDL = (
    "text string, whole bigint, number double, flag boolean, cost decimal(9,2), day date, "
    "time timestamp_ntz"
)
TIMES = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))


def typed_rows(alphabet):
    column_strategies = [
        st.text(alphabet, min_size=1, max_size=8),
        st.integers(-(2**63), 2**63 - 1),
        st.floats(),
        st.booleans(),
        st.decimals(-9_999_999, 9_999_999, places=2),
        TIMES.map(datetime.date),
        TIMES,
    ]
    return st.lists(
        st.tuples(*(st.none() | strategy for strategy in column_strategies)),
        min_size=40,
        max_size=40,
    )


@pytest.mark.parametrize(
    "file_format", ["csv", "json", "parquet", "orc", "avro", "custom"]
)
@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_typed_rows_round_trip(spark, tmp_path_factory, file_format, data):
    alphabet = ' ,"\\\t#aé📘' + ("" if file_format == "custom" else "|\r\n")
    rows = data.draw(typed_rows(alphabet))
    folder = str(tmp_path_factory.mktemp("trip") / "out")
    df = spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=TYPED_ARROW_SCHEMA), TYPED_DDL
    )
    assert write(df, file_format, folder).rows_written == len(rows)
    actual_df = read(
        spark, file_format, folder, schema=TYPED_DDL, non_finite=True, trusted=True
    )
    assert_same_rows(actual_df.drop(CORRUPT_RECORD), rows)


def test_untrusted_json_enforces_strict_types(spark, tmp_path):
    row = (
        "é",
        -1,
        1e300,
        True,
        Decimal("-1.50"),
        date(1900, 1, 1),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    )
    nan_row = (None, None, float("nan"), *[None] * 4)
    table = pa.table(list(zip(row, nan_row)), schema=TYPED_ARROW_SCHEMA)
    write(spark.createDataFrame(table, TYPED_DDL), "json", str(tmp_path / "out"))
    actual_df = read(spark, "json", str(tmp_path / "out"), schema=TYPED_DDL)
    assert_same_rows(actual_df, [(*row, None), (*[None] * 7, '{"number":"NaN"}')])


def test_output_is_readable_without_spark(spark, tmp_path):
    rows = [(1, ' say "a,b"\n'), (2, None)]
    df = spark.createDataFrame(rows, "id bigint, text string").coalesce(1)
    for file_format in ("csv", "json", "parquet", "orc", "avro"):
        write(df, file_format, str(tmp_path / file_format))
    with next((tmp_path / "csv").glob("*.csv")).open(newline="") as file:
        assert list(csv.reader(file, escapechar="\\")) == [["1", rows[0][1]], ["2", ""]]
    json_records = list(map(json.loads, written_lines(tmp_path / "json")))
    assert json_records == [{"id": 1, "text": rows[0][1]}, {"id": 2}]
    for file_format in ("parquet", "orc"):
        assert_same_rows(
            ds.dataset(tmp_path / file_format, format=file_format)
            .to_table()
            .to_pylist(),
            rows,
        )
    assert next((tmp_path / "avro").glob("*.avro")).read_bytes().startswith(b"Obj\x01")


def test_single_column_csv_preserves_empty_rows(spark, tmp_path):
    write(spark.sql("VALUES ('a'), (NULL), (' ')"), "csv", str(tmp_path / "out"))
    for multiline in (True, False):
        actual_df = read(
            spark, "csv", str(tmp_path / "out"), multiline=multiline
        ).select("_c0")
        assert_same_rows(actual_df, [("a",), (None,), (" ",)])


def test_delimited_format_round_trips_nulls_arrays_and_binary(spark, tmp_path):
    df = spark.sql(
        "SELECT string(NULL) AS a, array(1, NULL) AS b, X'00FF' AS c, 7.0D AS d"
    )
    write(df, "custom", str(tmp_path / "out"))
    assert written_lines(tmp_path / "out") == ["|[1,null]|00FF|7.0"]
    actual_df = read(spark, "custom", str(tmp_path / "out"), schema=df.schema)
    assert_same_rows(actual_df, [(None, [1, None], b"\x00\xff", 7.0, None)])


def test_rows_with_delimiters_or_newlines_are_rejected_only_in_strict_mode(
    spark, tmp_path
):
    df = spark.sql(r"VALUES (1, 'fine'), (2, 'a|b'), (3, 'a\nb')")
    report = write(
        df, "custom", str(tmp_path / "out"), rejects_to=str(tmp_path / "aside")
    )
    assert (report.rows_written, report.rows_rejected) == (1, 2)
    assert written_lines(tmp_path / "out") == ["1|fine"]
    assert_same_rows(
        read(spark, "parquet", str(tmp_path / "aside")), [(2, "a|b"), (3, "a\nb")]
    )

    write(
        df,
        "custom",
        str(tmp_path / "out"),
        strict=False,
        rejects_to=str(tmp_path / "aside"),
    )
    assert written_lines(tmp_path / "out") == ["1|fine", "2|a|b", "3|a", "b"]
    assert read(spark, "parquet", str(tmp_path / "aside")).isEmpty()


@pytest.mark.parametrize(
    ("file_format", "columns"),
    [("text", "1"), ("text", "'a', 'b'"), ("csv", "X'00'"), ("csv", "array(1)")],
)
def test_rejects_columns_unsupported_by_format(spark, tmp_path, file_format, columns):
    with pytest.raises(Refused, match="unsupported_columns"):
        write(spark.sql(f"SELECT {columns}"), file_format, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("file_format", ["custom", "text"])
def test_save_modes(spark, tmp_path, file_format):
    def save(line, mode):
        return write(
            spark.sql(f"SELECT '{line}'"), file_format, str(tmp_path / "out"), mode=mode
        )

    assert save("first", "error_if_exists").outcome == "written"
    with pytest.raises(Refused, match="destination_exists"):
        save("refused", "error_if_exists")
    assert save("skipped", "ignore").outcome == "skipped"
    save("second", "append")
    assert written_lines(tmp_path / "out") == ["first", "second"]
    save("only", "overwrite")
    assert written_lines(tmp_path / "out") == ["only"]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    folder = str(tmp_path / "out")
    options = {"partition_by": ["day"]}
    write(
        spark.sql("VALUES ('a', 1), ('b', 2) AS t(line, day)"),
        "text",
        folder,
        **options,
    )
    before = snapshot_files(f"{folder}/day=1")
    replacement_df = spark.sql("VALUES ('c', 2) AS t(line, day)")
    write(replacement_df, "text", folder, mode="overwrite_partitions", **options)
    assert snapshot_files(f"{folder}/day=1") == before
    assert written_lines(f"{folder}/day=2") == ["c"]


def test_overwriting_source_requires_staged_write(spark, tmp_path):
    folder = write_files(tmp_path / "out", {"a b.txt": "line"})
    with pytest.raises(Refused, match="destroys_source"):
        write(read(spark, "text", folder), "text", folder, staged=False)
    write(read(spark, "text", folder).selectExpr("upper(value)"), "text", folder)
    assert written_lines(folder) == ["LINE"]


@pytest.mark.parametrize(
    ("folder", "is_refused"),
    [
        ("in", True),
        ("in/a b", True),
        ("in/a b/c", True),
        ("in/a", False),
        ("in/a b/d", False),
    ],
)
def test_detects_source_overlap_at_any_depth(spark, tmp_path, folder, is_refused):
    write_files(
        tmp_path / "in",
        {"a b/c/1.txt": "x", "a/old": "x", "a b/d/old": "x", "z/y/2.txt": "x"},
    )
    df = read(spark, "text", f"{tmp_path}/in/*/*/*")
    with (
        pytest.raises(Refused, match="destroys_source") if is_refused else nullcontext()
    ):
        write(df, "text", str(tmp_path / folder), staged=False)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_stored_corrupt_record_column_is_treated_as_data(spark, tmp_path, file_format):
    source = write_files(tmp_path / "raw", {"a.json": '{"n":1}\nnoise\nmore noise'})
    read(spark, "json", source).write.parquet(str(tmp_path / "in"))
    report = transfer(
        spark,
        "parquet",
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        write_format=file_format,
    )
    assert (report.result.rows_written, report.result.rows_rejected) == (3, 0)
    assert_same_rows(
        read(spark, file_format, str(tmp_path / "out")),
        [(1, None), (None, "noise"), (None, "more noise")],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_rereads_only_files_with_rejected_rows(spark, tmp_path, multiline):
    source = write_files(
        tmp_path / "in", {"clean.csv": "1\n2\n", "dirty.csv": "3\nx\n"}
    )
    df = read(
        spark, "csv", source, schema="n int", multiline=multiline, with_origin=True
    )

    def delete_clean_file(n_rows, n_rejected):
        Path(source, "clean.csv").unlink()

    write(df, "csv", str(tmp_path / "out"), confirm=delete_clean_file)
    assert written_lines(tmp_path / "out") == ['"1"', '"2"', '"3"']
    part_files = (tmp_path / "out" / "_rejected").glob("*.parquet")
    rejected = ds.dataset(list(map(str, part_files))).to_table()
    assert_same_rows(
        rejected.to_pylist(), [(None, "x", ("dirty.csv", "bad_value", 1, 1))]
    )


def test_first_line_preserves_leading_bom(spark, tmp_path):
    lines = [("\ufeffa",), ("\ufeffb",)]
    write(
        spark.createDataFrame(lines, "line string").coalesce(1),
        "text",
        str(tmp_path / "out"),
    )
    assert_same_rows(read(spark, "text", str(tmp_path / "out")), lines)


def test_keep_replaced_last_limits_retained_versions(spark, tmp_path):
    for version in "abcd":
        report = write(
            spark.sql(f"SELECT '{version}'"),
            "text",
            str(tmp_path / "out"),
            keep_replaced="last",
        )
    assert written_lines(tmp_path / "out") == ["d"]
    assert written_lines(report.displaced.removeprefix("file:")) == ["c"]
    assert sorted(map(written_lines, (tmp_path / ".out.replaced").iterdir())) == [
        ["b"],
        ["c"],
    ]


def test_last_replaced_version_can_be_restored_after_failed_write(spark, tmp_path):
    destination = str(tmp_path / "out")
    options = {"keep_replaced": "last"}
    _, older_path, last_path = (
        write(spark.sql(f"SELECT '{line}'"), "text", destination, **options).displaced
        for line in "abc"
    )
    before = snapshot_files(tmp_path)
    with pytest.raises(Refused, match="destroys_source"):
        transfer(spark, "text", older_path, destination, **options)
    assert snapshot_files(tmp_path) == before
    for _ in range(2):
        with pytest.raises(WriteFailed):
            write(
                spark.sql("SELECT string(raise_error('stop'))"),
                "text",
                destination,
                **options,
            )
    replaced_path = transfer(
        spark, "text", last_path, destination, **options
    ).result.displaced
    assert written_lines(destination) == ["b"]
    assert written_lines(replaced_path.removeprefix("file:")) == ["c"]


def test_next_write_recovers_from_crash_between_renames(spark, tmp_path):
    write_files(tmp_path / ".out.replaced" / "swapping", {"part-0.txt": "old\n"})
    with pytest.raises(WriteFailed):
        write(
            spark.sql("SELECT string(raise_error('stop'))"),
            "text",
            str(tmp_path / "out"),
        )
    assert written_lines(tmp_path / "out") == ["old"]


def test_read_and_write_leave_tuning_conf_unchanged(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": "a,b"})
    transfer(spark, "csv", source, str(tmp_path / "out"))
    read(spark, "custom", source, schema="a int, b int").collect()
    assert all(spark.conf.get(key, None) is None for key in FAST_PARSING_CONF)


def test_checksum_mirror_detects_change_missed_by_size_and_mtime(spark, tmp_path):
    source = write_files(tmp_path / "in", {"changed": "new", "same": "abc"})
    destination = write_files(tmp_path / "out", {"changed": "old", "same": "abc"})
    os.utime(f"{source}/changed", (0, 0))
    actions_df = mirror(spark, source, destination, by_checksum=True).select(
        "path", "action"
    )
    assert_same_rows(actions_df, [("changed", "replace"), ("same", "keep")])
    assert snapshot_files(destination) == snapshot_files(source)


EXISTING_FILES = {
    "a.gz": b"not gzip\r\n",
    "_SUCCESS": b"",
    ".hidden": b"\xff",
    "x/y z/f": b"\0" * 999,
}


def test_backup_copies_existing_files_byte_for_byte(spark, tmp_path):
    folder = write_files(tmp_path / "out", EXISTING_FILES)
    report = write(
        spark.sql("SELECT 'new'"), "custom", folder, backup_to=str(tmp_path / "backup")
    )
    assert snapshot_files(tmp_path / "backup") == EXISTING_FILES
    expected_manifest = [
        (path, len(content), hashlib.md5(content).hexdigest())
        for path, content in EXISTING_FILES.items()
    ]
    assert_same_rows(report.manifest, expected_manifest)
    assert written_lines(folder) == ["new"]


def test_backup_of_missing_folder_is_empty(spark, tmp_path):
    assert back_up(spark, str(tmp_path / "absent"), str(tmp_path / "backup")).isEmpty()


@pytest.mark.parametrize("backup", ["out/inside", ".", "taken", "taken/file/below"])
def test_invalid_backup_path_prevents_overwrite(spark, tmp_path, backup):
    folder = write_files(tmp_path / "out", EXISTING_FILES)
    write_files(tmp_path / "taken", {"file": "an earlier backup"})
    before = snapshot_files(tmp_path)
    with pytest.raises(Refused):
        write(
            spark.sql("SELECT 'new'"),
            "text",
            folder,
            backup_to=str(Path(tmp_path, backup)),
        )
    assert snapshot_files(tmp_path) == before
