"""Test the CSV reader against the reference parser on random and deliberately malformed input."""

import gzip
import random
import statistics
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, spark_partition_id

from cartage import (
    BACKSLASH,
    CORRUPT_RECORD,
    SPREADSHEET,
    read,
    rejected_records,
    transfer,
)
from cartage.command import main
from cartage.errors import WriteFailed
from cartage.operators import transfer as transfers
from cartage.session import settings
from cartage.sinks import csv_ranges
from cartage.sources import selection
from cartage.sources.csv_files import headerless_schema
from tests.support import grammar
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    write_files,
    written_lines,
)

CSV_FRAGMENTS = [
    "a",
    "é ",
    ",",
    ",",
    '"',
    ',"',
    '",',
    '""',
    "\\",
    '\\"',
    "\n",
    "\n",
    "\r\n",
    "\r",
]
DIALECTS = pytest.mark.parametrize(
    "dialect", [BACKSLASH, SPREADSHEET], ids=["backslash", "sheet"]
)


def random_texts(count, max_fragments, fragments=CSV_FRAGMENTS):
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@DIALECTS
def test_records_and_fields_match_reference_parser(spark, dialect):
    texts = random_texts(3000, 14)
    records_df = spark.createDataFrame(enumerate(texts), "n int, text string").select(
        "n", posexplode(dialect.split_records(col("text"))).alias("place", "record")
    )
    record = col("record")
    parsed_cols = (
        dialect.split_fields(record),
        dialect.width(record),
        dialect.spans_lines(record),
    )
    expected_rows = [
        (n, position, fields, len(fields), is_multiline)
        for n, text in enumerate(texts)
        for position, (fields, is_multiline) in enumerate(
            grammar.parse_csv_records(text, dialect is SPREADSHEET)
        )
    ]
    assert_same_rows(records_df.select("n", "place", *parsed_cols), expected_rows)


@pytest.fixture
def in_splits(spark, monkeypatch):
    """Treat files over 20 bytes as too large for memory, and read them in small input splits."""
    monkeypatch.setattr(selection, "WHOLE_TEXT_BYTES", 20)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        yield


def read_numbered(spark, tmp_path, texts, dialect, header):
    """Write the texts as CSV files and read them back; return the DataFrame and expected rows."""
    files = {f"{n}.csv": text for n, text in enumerate(texts)}
    options = {
        "dialect": dialect,
        "header": header,
        "path_column": "path",
        "number_column": "no",
    }
    df = read(
        spark,
        "csv",
        write_files(tmp_path, files),
        schema=headerless_schema(3),
        **options,
    )
    doublequote = dialect is SPREADSHEET
    expected_rows = [
        (
            *(field or None for field in [*fields, "", ""][:3]),
            path,
            record_number,
            len(fields) == 3,
        )
        for path, text in files.items()
        for record_number, (fields, _) in enumerate(
            grammar.parse_csv_records(text, doublequote)[header:], 1
        )
    ]
    return (
        df.select("_c0", "_c1", "_c2", "path", "no", col(CORRUPT_RECORD).isNull()),
        expected_rows,
    )


@DIALECTS
@pytest.mark.parametrize("header", [False, True])
def test_reads_records_across_split_boundaries(
    spark, tmp_path, in_splits, dialect, header
):
    long_field = 'a,"' + "one field\r\n\n" * 30 + '",c\nd,e,f'
    texts = [
        *random_texts(25, 150),
        long_field,
        'a,"open\r\n' * 9,
        "\ufeffa,b,c\n" * 9 + "\r",
    ]
    assert_same_rows(*read_numbered(spark, tmp_path, texts, dialect, header))


def test_large_file_is_split_across_tasks_without_shuffling_records(
    spark, tmp_path, in_splits
):
    texts = random_texts(4, 150, ["a", ",", ',"x,y",', ',"x\n",', "\n", "\r\n", "\r"])
    texts += [f"﻿{text}\n" for text in texts]
    actual_df, expected_rows = read_numbered(spark, tmp_path, texts, BACKSLASH, False)
    assert_same_rows(actual_df, expected_rows)
    partition_counts_df = (
        actual_df.select("path", spark_partition_id())
        .distinct()
        .groupBy("path")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] > 2
    plan = actual_df._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in plan.partition("MapInArrow")[0]


def test_invalid_utf8_decoding_is_independent_of_size_threshold(
    spark, tmp_path, monkeypatch
):
    folder = write_files(tmp_path, {"a.csv": b'caf\xe9,"x\n\xff"\n' * 9})
    whole_file_rows = read(spark, "csv", folder).collect()
    monkeypatch.setattr(selection, "WHOLE_TEXT_BYTES", 20)
    assert (
        read(spark, "csv", folder).collect() == whole_file_rows
        and len(whole_file_rows) == 9
    )


def test_copy_preserves_field_values(spark, tmp_path):
    texts = [*random_texts(150, 30), "﻿﻿a,b", 'a,"open\\', "a,b\r", '"kept","as is"\n']
    source = write_files(
        tmp_path / "in", {f"{n}.csv": text for n, text in enumerate(texts)}
    )
    destination = tmp_path / "out"
    options = {"schema": headerless_schema(2)}
    transfer(spark, "csv", source, str(destination), read_options=options)
    records = [
        record for text in texts for record in grammar.parse_csv_records_with_text(text)
    ]
    parts = (part.read_bytes().decode() for part in destination.glob("*.csv"))
    copied = [fields for part in parts for fields, _ in grammar.parse_csv_records(part)]
    assert_same_rows(copied, [fields for fields, *_ in records if len(fields) == 2])
    assert '"kept","as is"' in written_lines(destination)
    assert_same_rows(
        rejected_records(spark, f"{destination}/_rejected").select(
            "record", "n_fields"
        ),
        [(text, len(fields)) for fields, _, text in records if len(fields) != 2],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


def read_copied_records(destination):
    parts = (part.read_bytes().decode() for part in destination.glob("*.csv"))
    return [
        record for part in parts for record in grammar.parse_csv_records_with_text(part)
    ]


@pytest.fixture(params=["folder", "store"])
def target(request, store, tmp_path):
    """Return a destination URI and the local folder that backs it."""
    if request.param == "folder":
        return str(tmp_path / "out"), tmp_path / "out"
    uri = f"{store.new_bucket('intake')}/out"
    return uri, tmp_path / "store" / uri.removeprefix("s3a://")


@pytest.mark.parametrize("width", [1, 2, None])
def test_large_files_are_copied_by_range(spark, tmp_path, in_splits, target, width):
    edge_cases = ["\ufeff\ufeffa,b\n" * 9, "a,b\n" * 9 + 'a,"open\\', "a,b\r\r\n" * 9]
    edge_cases += [" \n" * 20, "a,b\nc"]
    texts, (uri, folder) = [*random_texts(40, 150), *edge_cases], target
    source = write_files(
        tmp_path / "in", {f"{n}.csv": text for n, text in enumerate(texts)}
    )
    records = [
        record for text in texts for record in grammar.parse_csv_records_with_text(text)
    ]
    options = {"schema": width and headerless_schema(width)}
    width = width or max(statistics.multimode(len(fields) for fields, *_ in records))
    valid_rows = [fields for fields, *_ in records if len(fields) == width]

    write_files(folder, {"old.csv": "old\n"})
    report = transfer(spark, "csv", source, uri, read_options=options)
    assert_same_rows([fields for fields, *_ in read_copied_records(folder)], valid_rows)
    assert_same_rows(
        rejected_records(spark, f"{uri}/_rejected").select(
            "record", "n_fields", "expected_fields"
        ),
        [
            (text, len(fields), width)
            for fields, _, text in records
            if len(fields) != width
        ],
    )
    counts = (
        report.result.rows_written,
        report.result.rows_rejected,
        len(report.preview),
    )
    assert counts == (len(valid_rows), len(records) - len(valid_rows), 20)
    assert (folder / "_SUCCESS").exists() and not list(folder.glob(".draft-*"))


def test_copied_text_is_independent_of_size_threshold(spark, tmp_path, monkeypatch):
    files = {f"{n}.csv": text for n, text in enumerate(random_texts(300, 30))}
    files["packed.csv.gz"] = gzip.compress(b'a,"x\n\\"y"\nshort\n' * 200)
    source = write_files(tmp_path / "in", files)
    copies = []
    options = {
        "name_filter": "*.csv*",
        "read_options": {"schema": headerless_schema(2)},
    }
    for limit in (selection.WHOLE_TEXT_BYTES, 4):
        monkeypatch.setattr(selection, "WHOLE_TEXT_BYTES", limit)
        transfer(spark, "csv", source, str(tmp_path / f"out-{limit}"), **options)
        copies.append(
            sorted(text for *_, text in read_copied_records(tmp_path / f"out-{limit}"))
        )
    assert copies[0] == copies[1] and len(copies[0]) > 300


def test_range_copy_is_idempotent_on_task_retry(
    spark, tmp_path, in_splits, target, monkeypatch
):
    store_part, (uri, folder) = csv_ranges._store_part, target

    def store_then_fail(n_failures, *args):
        store_part(*args)
        if TaskContext.get().attemptNumber() < n_failures:
            raise OSError("a made-up loss of the executor")

    lines = [f'{n},"x\ny"' for n in range(40)]
    source = write_files(tmp_path / "in", {"a.csv": "\n".join([*lines, "short"])})
    monkeypatch.setattr(csv_ranges, "_store_part", partial(store_then_fail, 1))
    result = transfer(spark, "csv", source, uri).result
    assert (result.rows_written, result.rows_rejected) == (40, 1)
    assert sorted(text for *_, text in read_copied_records(folder)) == sorted(lines)

    monkeypatch.setattr(csv_ranges, "_store_part", partial(store_then_fail, 99))
    with pytest.raises(WriteFailed):
        transfer(spark, "csv", source, f"{uri}-failed")
    assert not (folder.with_name("out-failed") / "_SUCCESS").exists()


def test_object_store_copy_preserves_values_and_keeps_plain_records_verbatim(
    spark, store, tmp_path
):
    plain_records = ['"needlessly","quoted"', " #padded\t,\x00\\ ", ",", '"",é'] * 50
    files = {
        f"{n}.csv": "\n".join([*plain_records, text])
        for n, text in enumerate(random_texts(60, 30))
    }
    source = write_files(tmp_path / "in", files)
    uri = f"{store.new_bucket('intake')}/out"
    result = transfer(spark, "csv", source, uri).result
    records = [
        record
        for text in files.values()
        for record in grammar.parse_csv_records_with_text(text)
    ]
    folder = tmp_path / "store" / uri.removeprefix("s3a://")
    copied = read_copied_records(folder)
    expected_rejects = [(r[2],) for r in records if len(r[0]) != 2]
    assert_same_rows([r[0] for r in copied], [r[0] for r in records if len(r[0]) == 2])
    assert sum(text in plain_records for *_, text in copied) >= len(
        plain_records
    ) * len(files)
    assert_same_rows(
        rejected_records(spark, f"{uri}/_rejected").select("record"), expected_rejects
    )
    assert (result.rows_written, result.rows_rejected) == (
        len(copied),
        len(expected_rejects),
    )
    assert (folder / "_SUCCESS").exists()


def test_commits_only_output_with_final_column_count(
    spark, store, tmp_path, monkeypatch
):
    commit_calls, commit = [], transfers.commit

    def commit_spy(*args, **options):
        commit_calls.append(options)
        return commit(*args, **options)

    monkeypatch.setattr(transfers, "commit", commit_spy)
    monkeypatch.delattr(transfers, "write")
    source = write_files(tmp_path / "in", {"a.csv": "a,b\n" * 300 + "c,d,e\n" * 10_000})
    result = transfer(spark, "csv", source, f"{store.new_bucket('intake')}/out").result
    assert (commit_calls, result.rows_written, result.rows_rejected) == (
        [{}],
        10_000,
        300,
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": 'a,"' + 'x\\"\n' * 200_000 + '"\n'})
    assert read(spark, "csv", folder).select("_c1").first()[0] == 'x"\n' * 200_000


def test_infers_most_common_column_count_rather_than_first(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "title\na, b \nc,\nd,e,f\n"})
    expected_rows = [
        ("title", None, "title"),
        ("a", " b ", None),
        ("c", None, None),
        ("d", "e", "d,e,f"),
    ]
    assert_same_rows(read(spark, "csv", folder), expected_rows)


@pytest.mark.parametrize(
    "texts", [['a,b,"open', 'a,b,"open\n'], ["a,b,c\r", "a,b,c\r\n"]]
)
def test_compressed_file_eof_handling_is_independent_of_size_threshold(
    spark, tmp_path, monkeypatch, texts
):
    files = {
        f"{n}.csv.gz": gzip.compress(f"x,y,z\n{text}".encode())
        for n, text in enumerate(texts)
    }
    folder = write_files(tmp_path, files)
    options = {"name_filter": "*.gz", "columns": ["_c2"]}
    whole_file_rows = to_multiset(read(spark, "csv", folder, **options))
    monkeypatch.setattr(selection, "WHOLE_TEXT_BYTES", 1)
    assert (
        to_multiset(read(spark, "csv", folder, **options)) == whole_file_rows
        and len(whole_file_rows) == 3
    )


@pytest.mark.parametrize("order", [1, -1])
def test_column_count_is_inferred_from_all_records(spark, tmp_path, order):
    text = "".join(["a,b\n" * 6_000, "c,d,e\n" * 10_000][::order])
    source = write_files(tmp_path / "in", {"a.csv": text})
    rejects_path = str(tmp_path / "aside")
    result = transfer(
        spark, "csv", source, str(tmp_path / "out"), rejects_to=rejects_path
    ).result
    assert (result.rows_written, result.rows_rejected, result.displaced) == (
        10_000,
        6_000,
        None,
    )
    assert to_multiset(rejected_records(spark, rejects_path)) == {
        ("a.csv", "a,b", 2, 3, "too_few_fields"): 6_000
    }


def test_tie_uses_larger_column_count_unless_set_by_cli(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": "a\nb,c\n"})
    destination = str(tmp_path / "out")
    for flags, expected_lines in (([], ["b,c"]), (["--columns", "1"], ['"a"'])):
        assert main(["csv", source, destination, *flags]) == 0
        assert written_lines(destination) == expected_lines


def test_detects_headers_by_column_names(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "ID,inStock\n1,TRUE\n", "b.csv": "2,maybe\n"}
    )
    df = read(spark, "csv", folder, schema="id int, in_stock boolean", header="names")
    assert_same_rows(df, [(1, True, None), (2, None, "2,maybe")])
