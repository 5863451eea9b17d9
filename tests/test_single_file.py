"""Tests for exporting a single sorted CSV file, verified with Python's csv module."""

import csv

import pytest
from pyarrow import fs as arrow_fs
from pyspark.sql.functions import raise_error

from cartage import Refused, WriteFailed, export_file
from cartage.session import settings
from cartage.sinks import single_file
from cartage.sinks.single_file import write_sorted_file
from tests.support.awkward import TEXTS
from tests.support.tables import snapshot_files, write_files


def read_csv_records(path):
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize("can_seek", [True, False])
def test_merges_sorted_partitions_into_single_file(
    spark, tmp_path, monkeypatch, can_seek
):
    if not can_seek:
        remote_fs = arrow_fs.SubTreeFileSystem("/", arrow_fs.LocalFileSystem())
        monkeypatch.setattr(
            single_file,
            "task_filesystem",
            lambda location: (remote_fs, location.path_in_filesystem),
        )
    rows = [(n % 3, text) for n, text in enumerate(TEXTS * 7)]
    df = spark.createDataFrame(rows, "n int, `a,b` string")
    path = tmp_path / "new" / "all.csv"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert write_sorted_file(df, str(path), ["a,b"]).rows_written == len(rows)
    sorted_rows = sorted((text or "", n) for n, text in rows)
    assert read_csv_records(path) == [
        ["n", "a,b"],
        *([str(n), text] for text, n in sorted_rows),
    ]
    assert list(snapshot_files(tmp_path)) == ["new/all.csv"]


def test_previous_export_is_replaced_only_on_success(spark, tmp_path):
    path = tmp_path / "all.csv"
    write_sorted_file(spark.range(0), str(path), ["id"])
    with pytest.raises(WriteFailed):
        write_sorted_file(
            spark.range(2).filter(raise_error("stop").isNull()), str(path), ["id"]
        )
    assert snapshot_files(tmp_path) == {"all.csv": b"id\n"}
    assert write_sorted_file(spark.range(2), str(path), ["id"]).displaced
    assert read_csv_records(path) == [["id"], ["0"], ["1"]]


def test_rejected_or_failed_export_leaves_files_unchanged(spark, store, tmp_path):
    source = write_files(tmp_path / "in", {"a b.csv": "a,b\nc,d\nshort"})
    before = snapshot_files(tmp_path)
    for read_path, write_path, expected_error in [
        (
            f"{store.missing_bucket('absent')}/in",
            tmp_path / "all.csv",
            "no_source_bucket",
        ),
        (source, tmp_path / "in", "destination_is_folder"),
        (source, tmp_path / "in" / "a b.csv", "destroys_source"),
        (source, tmp_path / "all.csv", "unreadable record: short"),
    ]:
        with pytest.raises((Refused, WriteFailed), match=expected_error):
            export_file(spark, "csv", read_path, str(write_path), ["_c0"], ["_c0"])
    assert snapshot_files(tmp_path) == before
