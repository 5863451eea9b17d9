"""Audit jobs that profile datasets and report what a transfer could alter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartage.functions.columns import union_all
from cartage.jobs.tables import SPREADSHEET_FOLDER, load
from cartage.operators import detection, feeds, file_audits, inspection, profiling
from cartage.session import repartition_if_small


def _files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(
        load(spark, data_dir, table_name).select("file_id", "path", "content")
    )


def json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field paths and types from all records in the JSON files."""
    return inspection.describe_json(_files(spark, data_dir, "json_files"))


def document_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of ``documents`` ordered by ID, with long values truncated."""
    return inspection.preview(load(spark, data_dir, "documents"), order_by=["doc_id"])


def multiline_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records Spark would lose from each JSON file with the wrong multiline option."""
    return file_audits.audit_multiline_loss(_files(spark, data_dir, "json_files"))


def csv_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent field counts and multiline records for each CSV file."""
    is_spreadsheet = col("path").startswith(SPREADSHEET_FOLDER)
    return file_audits.audit_csv_widths(
        _files(spark, data_dir, "csv_files"), is_spreadsheet
    )


def line_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line endings and BOMs that a line-by-line transfer would change in each text file."""
    return file_audits.line_endings(_files(spark, data_dir, "text_files"))


def detect_content_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely format from content for files whose extension does not identify it."""
    file_dfs = (
        load(spark, data_dir, table_name).select(
            lit(table_name).alias("source_table"), "file_id", "path", "content"
        )
        for table_name in ("json_files", "csv_files", "text_files")
    )
    return detection.detect_formats(union_all(file_dfs))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each sender used each key and type, to explain changes in the inferred schema."""
    return feeds.detect_schema_drift(load(spark, data_dir, "book_lines"))


def estimate_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IDs, names and authors as a cheap check before and after a transfer."""
    return feeds.estimate_field_cardinality(
        load(spark, data_dir, "book_lines"), ["id", "name", "author"]
    )


def profile_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fill rate of each top-level key without parsing the entire feed."""
    return feeds.estimate_fill_rates(load(spark, data_dir, "book_lines"))


def string_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of ``books`` for values a text format would alter or quote."""
    return profiling.profile_strings(load(spark, data_dir, "books"))


def encode_swatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each swatch as a pipe-delimited line and flag whether it is round-trip safe."""
    return profiling.encode_rows(load(spark, data_dir, "swatches"), "swatch_id")
