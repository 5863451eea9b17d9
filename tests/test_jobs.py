"""Test every built-in job against a SQL or Python reference, on typical and edge-case tables."""

from collections import Counter, defaultdict

import pytest

from cartage.jobs import audits, exports, storage
from cartage.jobs.tables import load_sql_statement
from tests.support import expected, grammar
from tests.support.tables import assert_matches_sql, assert_same_rows, read_rows

SQL_REFERENCE_CASES = [
    (storage.input_file_formats, "input_file_formats"),
    (storage.folder_usage, "folder_usage"),
    (storage.duplicate_files, "duplicate_files"),
    (storage.output_folder_status, "output_folder_status"),
    (storage.mirror_plan, "mirror_plan"),
    (audits.document_preview, "document_preview"),
    (audits.line_endings, "line_endings"),
    (audits.string_profile, "string_profile"),
    (exports.stored_books, "unchanged_books"),
    (exports.books_as_orc, "unchanged_books"),
    (exports.books_as_avro, "unchanged_books"),
    (exports.books_through_formats, "unchanged_books"),
    (exports.swatches_as_parquet, "unchanged_swatches"),
    (exports.checked_swatch_copies, "faithful_swatch_copies"),
    (exports.books_as_csv, "books_as_csv"),
    (exports.titles_as_text, "titles_as_text"),
    (exports.roster_users_as_csv, "roster_users_as_csv"),
]

PYTHON_REFERENCE_CASES = [
    (audits.json_schema, expected.json_schema, ["json_files"]),
    (audits.multiline_losses, expected.multiline_losses, ["json_files"]),
    (audits.csv_widths, expected.csv_widths, ["csv_files"]),
    (audits.schema_drift, expected.schema_drift, ["book_lines"]),
    (exports.book_feed_as_table, expected.feed_fates, ["book_lines"]),
]


def get_job_names(cases):
    return [case[0].__name__ for case in cases]


@pytest.mark.parametrize(
    ("job", "statement"), SQL_REFERENCE_CASES, ids=get_job_names(SQL_REFERENCE_CASES)
)
def test_job_matches_sql_reference(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, load_sql_statement(statement))


@pytest.mark.parametrize(
    ("job", "answer", "tables"),
    PYTHON_REFERENCE_CASES,
    ids=get_job_names(PYTHON_REFERENCE_CASES),
)
def test_job_matches_python_reference(spark, data_dir, job, answer, tables):
    assert_same_rows(
        job(spark, data_dir), answer(*(read_rows(data_dir, name) for name in tables))
    )


def test_swatches_are_encoded_field_by_field(spark, data_dir):
    rows = read_rows(data_dir, "swatches")
    expected_rows = [(row["swatch_id"], *expected.delimited_line(row)) for row in rows]
    assert_same_rows(audits.encode_swatches(spark, data_dir), expected_rows)


def test_delimited_export_rejects_books_that_do_not_round_trip(
    spark, data_dir, tmp_path
):
    lines = list(map(expected.delimited_line, read_rows(data_dir, "books")))
    written_df = exports.export_books_delimited(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(written_df, [(line,) for line, is_safe in lines if is_safe])
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "_rejected" / "*.parquet"))
    assert rejected_df.count() == sum(not is_safe for _, is_safe in lines)


def test_json_export_omits_null_fields(spark, data_dir):
    expected_rows = [
        (grammar.to_compact_json(row),) for row in read_rows(data_dir, "swatches")
    ]
    assert_same_rows(exports.export_swatches_json(spark, data_dir), expected_rows)


def test_size_percentiles_are_within_rank_tolerance(spark, data_dir):
    sizes = defaultdict(list)
    for row in read_rows(data_dir, "file_listing"):
        is_object_store = row["path"].startswith("s3a://")
        location = "/".join(row["path"].split("/")[:3]) if is_object_store else "local"
        sizes[location].append(row["size_bytes"])
    actual_rows = storage.file_size_percentiles(spark, data_dir).collect()
    assert {row.place: row.n_files for row in actual_rows} == {
        k: len(v) for k, v in sizes.items()
    }
    for location, n_files, *estimates in actual_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sizes[location]
            assert (
                sum(size < estimate for size in sizes[location])
                <= quantile * n_files + 1
            )
            assert (
                sum(size <= estimate for size in sizes[location])
                >= quantile * n_files - 1
            )


def test_cardinality_estimates_are_within_three_percent(spark, data_dir):
    values = defaultdict(list)
    for row, record in expected.parse_json_objects(read_rows(data_dir, "book_lines")):
        for field in ("id", "name", "author"):
            if isinstance(record.get(field), str):
                values[row["sender"], field].append(record[field])
                values[None, field].append(record[field])
    estimates = audits.estimate_key_cardinality(spark, data_dir).collect()
    assert {row[:2]: row.n_values for row in estimates} == {
        k: len(v) for k, v in values.items()
    }
    for row in estimates:
        assert row.approx_distinct == pytest.approx(len(set(values[row[:2]])), rel=0.03)


def reference_fill_rates(data_dir):
    records = [
        record
        for _, record in expected.parse_json_objects(read_rows(data_dir, "book_lines"))
    ]
    non_null_counts = Counter(
        key for record in records for key, value in record.items() if value is not None
    )
    return {key: count / len(records) for key, count in non_null_counts.items()}


def test_small_feed_fill_rates_are_exact(spark, data_dir):
    fill_rates = dict(audits.profile_feed_keys(spark, data_dir).collect())
    assert fill_rates == pytest.approx(reference_fill_rates(data_dir))


def test_large_feed_sample_estimates_fill_rates_for_all_keys(spark, sample_dir):
    large_dir = sample_dir.replace("sf0.01", "sf0.1")
    fill_rates = dict(audits.profile_feed_keys(spark, large_dir).collect())
    assert fill_rates == pytest.approx(reference_fill_rates(large_dir), abs=0.015)


def test_detects_formats_of_files_without_known_extensions(spark, sample_dir):
    """Files without a known extension are held out, so the model is never trained on them."""
    holdout_files = {
        (table, row["file_id"]): row["content"]
        for table in ("json_files", "csv_files", "text_files")
        for row in read_rows(sample_dir, table)
        if not row["path"].endswith((".json", ".csv", ".txt"))
    }
    predictions = audits.detect_content_formats(spark, sample_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(holdout_files)
    assert all(0 <= row.confidence <= 1 for row in predictions)
    evaluated = [
        row for row in predictions if not grammar.is_blank(holdout_files[row[:2]])
    ]
    correct = [
        row for row in evaluated if row.source_table == f"{row.predicted_format}_files"
    ]
    assert len(correct) >= 0.95 * len(evaluated)
    assert_same_rows(audits.detect_content_formats(spark, sample_dir), predictions)


def test_exported_sample_is_a_deterministic_subset(spark, sample_dir):
    rows = {
        row["line_id"]: tuple(row.values())
        for row in read_rows(sample_dir, "custom_lines")
    }
    sample = exports.export_sample(spark, sample_dir).collect()
    assert all(rows[row.line_id] == tuple(row) for row in sample)
    assert len(sample) == pytest.approx(0.05 * len(rows), abs=len(rows) ** 0.5)
    assert_same_rows(exports.export_sample(spark, sample_dir), sample)
