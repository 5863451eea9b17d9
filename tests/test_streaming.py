"""Tests that streaming jobs are idempotent when uncommitted micro-batches are replayed."""

import os

import pytest

from cartage import Refused, WriteFailed
from cartage.jobs.tables import BOOK_SCHEMA, BOOK_KEYS, load
from cartage.sinks.versions import DoubleBufferedTable
from cartage.streaming import decoding, feeds
from cartage.streaming.batches import read_batches, read_deliveries
from cartage.streaming.new_files import copy_new_files, read_copied_lines
from tests.support import awkward, expected, grammar
from tests.support.tables import assert_same_rows, read_rows, write_files


def delete_last_commit(checkpoint):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_replays(spark, awkward_dir, tmp_path):
    """Provide a runner that streams a table in two batches, replays each, and returns its rows."""

    def run(table_name, start_job):
        rows = read_rows(awkward_dir, table_name)
        checkpoint = tmp_path / "checkpoint"
        schema = load(spark, awkward_dir, table_name).schema
        for batch_index in (0, 1):
            (tmp_path / "inbox" / str(batch_index)).mkdir(parents=True)
            batch = {table_name: [tuple(row.values()) for row in rows[batch_index::2]]}
            awkward.write_tables(tmp_path / "inbox" / str(batch_index), batch)
            stream_df = read_deliveries(spark, str(tmp_path / "inbox"), schema)
            start_job(stream_df, str(checkpoint)).awaitTermination()
            delete_last_commit(checkpoint)
        start_job(stream_df, str(checkpoint)).awaitTermination()
        return rows

    return run


def test_each_line_is_uploaded_or_quarantined_once(
    spark, store, tmp_path, run_with_replays
):
    records_path = f"{store.new_bucket('intake')}/books"
    quarantine_path = str(tmp_path / "quarantine")
    input_rows = run_with_replays(
        "book_lines",
        lambda df, checkpoint: feeds.upload_records(
            df, BOOK_SCHEMA, records_path, quarantine_path, checkpoint, BOOK_KEYS
        ),
    )
    outcomes = list(expected.feed_fates(input_rows))
    uploaded_df = read_batches(
        spark, "json", records_path, f"line_id bigint, {BOOK_SCHEMA.toDDL()}"
    )
    assert_same_rows(
        uploaded_df,
        [(n, *values) for n, status, *values in outcomes if status == "loaded"],
    )
    quarantined_df = read_batches(
        spark, "parquet", quarantine_path, "line_id bigint, status string"
    )
    assert_same_rows(
        quarantined_df,
        [row[:2] for row in outcomes if row[1] not in ("loaded", "blank")],
    )


@pytest.mark.parametrize("share", [0, 100], ids=["rewritten", "added_beside"])
def test_upsert_keeps_latest_record_in_any_arrival_order(
    spark, tmp_path, run_with_replays, share
):
    table_path = str(tmp_path / "catalog")
    input_rows = run_with_replays(
        "book_lines",
        lambda df, checkpoint: feeds.maintain_latest(
            df,
            BOOK_SCHEMA,
            "id",
            table_path,
            checkpoint,
            BOOK_KEYS,
            rewrite_share=share,
        ),
    )
    assert_same_rows(
        feeds.read_latest(spark, table_path, "id"),
        expected.latest_books(input_rows).values(),
    )


def test_failed_rewrite_preserves_current_version(spark, tmp_path):
    table = DoubleBufferedTable(spark, str(tmp_path / "table"))
    for number in (1, 2):
        table.replace(spark.sql(f"SELECT {number} AS n"))
    with pytest.raises(WriteFailed):
        table.replace(table.read().selectExpr("int(raise_error('stopped')) AS n"))
    assert_same_rows(table.read(), [(2,)])
    table.replace(table.read().selectExpr("n + 1 AS n"))
    assert_same_rows(table.read(), [(3,)])


def test_hourly_counts_include_late_data_and_ignore_replays(
    spark, tmp_path, run_with_replays
):
    counts_path = str(tmp_path / "counts")
    input_rows = run_with_replays(
        "book_lines",
        lambda df, checkpoint: feeds.write_ingest_counts(df, counts_path, checkpoint),
    )
    assert_same_rows(
        feeds.read_ingest_counts(spark, counts_path),
        expected.hourly_ingest_counts(input_rows),
    )


def test_decoded_lines_match_load_stats(spark, tmp_path, run_with_replays):
    table_path, quarantine_path, stats_path = (
        str(tmp_path / name) for name in ("table", "bad", "account")
    )
    input_rows = run_with_replays(
        "custom_lines",
        lambda df, checkpoint: decoding.decode_into_table(
            df, BOOK_SCHEMA, table_path, quarantine_path, stats_path, checkpoint
        ),
    )
    assert_same_rows(
        decoding.read_load_stats(spark, stats_path), expected.load_stats(input_rows)
    )
    decoded = [grammar.parse_book_fields(row["line"].split("|")) for row in input_rows]
    loaded_rows = [values for error, values in decoded if error is None]
    assert_same_rows(
        read_batches(spark, "parquet", table_path, BOOK_SCHEMA), loaded_rows
    )
    quarantined_rows = [
        (row["line"],) for row, (error, _) in zip(input_rows, decoded) if error
    ]
    assert_same_rows(
        read_batches(spark, "parquet", quarantine_path, "line string"), quarantined_rows
    )


def test_new_files_are_copied_once_with_line_numbers(spark, tmp_path, tiny_splits):
    source = tmp_path / "in"
    destination = str(tmp_path / "out")
    checkpoint = tmp_path / "ledger"
    write_files(source, {"long.txt": "".join(f"line {n}\r\n" for n in range(1, 101))})
    copy_new_files(spark, str(source), destination, str(checkpoint), 1)
    delete_last_commit(checkpoint)
    copy_new_files(spark, str(source), destination, str(checkpoint), 1)
    write_files(source, {"old/dated back": "\nlate"})
    os.utime(source / "old" / "dated back", (0, 0))
    write_files(source, {"_x": "a", ".x": "b", "_temporary/x": "c"})
    for run_no in (2, 3):
        hidden = copy_new_files(
            spark, str(source), destination, str(checkpoint), run_no
        )
        assert_same_rows(hidden.select("path"), [("_x",), (".x",), ("_temporary/x",)])
    first_run_rows = [("long.txt", n, f"line {n}", 1) for n in range(1, 101)]
    second_run_rows = [("old/dated back", 1, "", 2), ("old/dated back", 2, "late", 2)]
    assert_same_rows(
        read_copied_lines(spark, destination), first_run_rows + second_run_rows
    )

    for run_no in (4, 5):
        copy_new_files(
            spark, str(source), destination, str(checkpoint), run_no, copy_hidden=True
        )
        write_files(source, {"_y": "\ufeffd\r\n\re"})
    hidden = [("_x", 1, "a", 4), (".x", 1, "b", 4), ("_temporary/x", 1, "c", 4)]
    hidden += [("_y", n, line, 5) for n, line in enumerate(["d", "", "e"], 1)]
    assert_same_rows(
        read_copied_lines(spark, destination), first_run_rows + second_run_rows + hidden
    )


def test_copy_rejects_destination_inside_source(spark, tmp_path):
    with pytest.raises(Refused, match="destination_in_source"):
        copy_new_files(
            spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ledger"), 1
        )
