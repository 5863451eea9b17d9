"""Tests that versioned destinations lose no version on failure or rollback and use no renames."""

import pytest

from cartage import (
    Refused,
    WriteFailed,
    history,
    read,
    restore,
    roll_back,
    transfer,
    write,
)
from cartage.command import main
from cartage.sources.storage import Location
from cartage.sources.version_log import VersionLog
from tests.support.tables import assert_same_rows, snapshot_files, write_files


@pytest.fixture
def dataset(store, monkeypatch):
    monkeypatch.delattr(Location, "rename_to")
    return f"{store.new_bucket('lake')}/lines"


def write_line(spark, dataset, line_expr, **options):
    return write(spark.sql(f"SELECT string({line_expr})"), "text", dataset, **options)


def read_lines(spark, path):
    return [row[0] for row in read(spark, "text", path).collect()]


def test_rollback_reverts_one_step_and_restore_selects_any_version(
    spark, dataset, tmp_path
):
    reports = [write_line(spark, dataset, n, versioned=n == 1) for n in (1, 2, 3)]
    assert [report.version for report in reports] == [1, 2, 3]
    assert read_lines(spark, reports[2].displaced) == ["2"]
    written_files = snapshot_files(tmp_path)

    assert [roll_back(spark, dataset).version for _ in range(2)] == [2, 1]
    assert read_lines(spark, dataset) == read_lines(spark, f"{dataset}/*") == ["1"]
    before = snapshot_files(tmp_path)
    with pytest.raises(Refused, match="no_earlier_version"):
        roll_back(spark, dataset)
    for version in (0, 4, 9):
        with pytest.raises(Refused, match="unknown_version"):
            restore(spark, dataset, version)
    with pytest.raises(Refused, match="unsupported_mode"):
        write_line(spark, dataset, 4, mode="append")
    assert snapshot_files(tmp_path) == before

    restore(spark, dataset, 3)
    assert read_lines(spark, dataset) == ["3"]
    assert roll_back(spark, dataset).version == 1
    assert snapshot_files(tmp_path).items() >= written_files.items()
    actions = ["write"] * 3 + ["rollback", "rollback", "restore", "rollback"]
    assert_same_rows(
        history(spark, dataset).select("number", "action", "version", "is_current"),
        [
            (n, a, v, v == 1)
            for n, (a, v) in enumerate(zip(actions, [1, 2, 3, 2, 1, 3, 1]), 1)
        ],
    )


def test_failed_write_creates_no_version_and_uncommitted_data_is_hidden(
    spark, dataset, tmp_path
):
    write_line(spark, dataset, 1, versioned=True)
    before = snapshot_files(tmp_path)
    visible_lines = []
    with pytest.raises(WriteFailed):
        write_line(spark, dataset, "raise_error('stop')")
    assert snapshot_files(tmp_path) == before
    report = write_line(
        spark,
        dataset,
        2,
        confirm=lambda *_: visible_lines.extend(read_lines(spark, dataset)),
    )
    assert (visible_lines, report.version, read_lines(spark, dataset)) == (
        ["1"],
        2,
        ["2"],
    )


def test_partially_written_commit_is_ignored(spark, dataset):
    write_line(spark, dataset, 1, versioned=True)
    log = VersionLog(Location(spark, dataset))
    (log.folder / "0000000002.json").create_note('{"number": 2, "act')
    assert read_lines(spark, dataset) == ["1"]
    assert write_line(spark, dataset, 3).version == 3
    assert roll_back(spark, dataset).version == 1


def test_finds_latest_commit_for_any_log_length(spark, tmp_path):
    log = VersionLog(Location(spark, str(tmp_path)))
    assert [log.append("write", "any").number for _ in range(18)] == list(range(1, 19))


def test_cli_adopts_existing_files_as_first_version(spark, tmp_path, capsys):
    source = write_files(tmp_path / "in", {"a.csv": "new,row\nnew,row\nshort"})
    destination = write_files(tmp_path / "out", {"a.csv": "old,row"})
    assert main(["rollback", destination]) == main(["restore", destination]) == 2
    assert main(["csv", source, destination, "--versioned"]) == 0
    commands = {"old": ["rollback", destination], "new": ["restore", destination, "2"]}
    for expected_value, command in commands.items():
        assert main(command) == 0
        assert {row[0] for row in read(spark, "csv", destination).collect()} == {
            expected_value
        }
    assert main(["history", destination]) == 0
    assert "adopt" in capsys.readouterr().out
    assert (
        transfer(spark, "csv", destination, str(tmp_path / "copy")).result.rows_written
        == 2
    )


def test_rejects_rollback_to_expired_version(spark, tmp_path):
    log = VersionLog(Location(spark, str(tmp_path)))
    log.append("write", "_versions/data/expired")
    write_line(spark, str(tmp_path), 2)
    with pytest.raises(Refused, match="version_expired"):
        roll_back(spark, str(tmp_path))
