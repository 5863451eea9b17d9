"""Pre-transfer audits that detect how a naive copy would alter each file.

Each audit takes a DataFrame of whole files, with ``file_id`` and ``content``, and returns one row
per file. Rows are processed independently, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    get,
    greatest,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    try_parse_json,
    when,
)

from cartage.functions import json
from cartage.functions.columns import with_cached_column
from cartage.functions.csv import BACKSLASH, SPREADSHEET, Dialect
from cartage.functions.text import (
    BYTE_ORDER_MARK,
    LINE_BREAK,
    count_occurrences,
    strip_bom,
)
from cartage.session import prepare_for_json


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition)).cast("bigint")


def line_endings(files: DataFrame) -> DataFrame:
    """Count line terminators by type and flag files whose bytes a line-by-line copy would change.

    Such a copy ends every line with LF and drops any byte-order mark.
    """
    text, content = col("text"), col("content")
    n_crlf = count_occurrences(text, "\r\n")
    max_line_length = array_max(transform(split(text, LINE_BREAK), length))
    stats = files.withColumn("text", strip_bom(content)).select(
        "file_id",
        (count_occurrences(text, "\n") - n_crlf).alias("n_lf"),
        n_crlf.alias("n_crlf"),
        (count_occurrences(text, "\r") - n_crlf).alias("n_cr"),
        content.startswith(BYTE_ORDER_MARK).alias("has_bom"),
        ((text != "") & ~text.endswith("\n") & ~text.endswith("\r")).alias(
            "open_last_line"
        ),
        max_line_length.cast("bigint").alias("longest_line"),
    )
    n_cr_or_crlf = col("n_crlf") + col("n_cr")
    n_lines = col("n_lf") + n_cr_or_crlf + col("open_last_line").cast("int")
    is_changed = col("has_bom") | col("open_last_line") | (n_cr_or_crlf > 0)
    return stats.select(
        "file_id",
        n_lines.alias("n_lines"),
        *stats.columns[1:],
        is_changed.alias("changed_by_copy")
    )


def audit_csv_widths(files: DataFrame, is_spreadsheet: Column) -> DataFrame:
    """Count the CSV records that a reader would pad, truncate or split.

    The expected field count comes from each file's first record. ``is_spreadsheet`` selects the
    files that escape quotes by doubling them rather than with a backslash.
    """

    def get_record_shapes(dialect: Dialect) -> Column:
        return transform(
            dialect.split_records(strip_bom(col("content"))),
            lambda record: struct(
                dialect.width(record).alias("width"),
                dialect.spans_lines(record).alias("spans"),
            ),
        )

    shapes = when(is_spreadsheet, get_record_shapes(SPREADSHEET)).otherwise(
        get_record_shapes(BACKSLASH)
    )
    widths = col("widths")
    first_width = col("first_width")
    extra_field_counts = transform(
        widths, lambda width: greatest(width - first_width, lit(0))
    )
    return (
        with_cached_column(files, "records", shapes)
        .withColumns({"widths": col("records.width"), "spans": col("records.spans")})
        .withColumn("first_width", get("records", 0)["width"])
        .select(
            "file_id",
            size(widths).cast("bigint").alias("n_records"),
            first_width,
            _count_matching(widths, lambda width: width < first_width).alias("n_short"),
            _count_matching(widths, lambda width: width > first_width).alias("n_long"),
            _array_sum(extra_field_counts).alias("fields_lost"),
            _count_matching(col("spans"), lambda is_multiline: is_multiline).alias(
                "n_spanning"
            ),
        )
    )


def audit_multiline_loss(files: DataFrame) -> DataFrame:
    """Count the records Spark's built-in JSON reader finds with and without ``multiLine``.

    With it enabled, Spark reads a file's first value and silently ignores the rest. With it
    disabled, Spark reads each line that is a complete value. ``lost_by_default`` is the number of
    records lost by enabling it.
    """
    prepare_for_json(files.sparkSession)
    text = strip_bom(col("content"))

    def count_records(values: Column) -> Column:
        record_arrays = transform(values, json.records)
        return _array_sum(transform(array_compact(record_arrays), size))

    # Skip the partial lines of pretty-printed documents to avoid a parser exception per line.
    bracketed_pattern = r"(?s)\A[ \t]*+[{\[].*[}\]][ \t]*\z"
    lines = F.filter(
        split(text, LINE_BREAK), lambda line: line.rlike(bracketed_pattern)
    )
    counts = struct(
        count_records(array(try_parse_json(text))).alias("whole"),
        count_records(transform(lines, json.parse)).alias("by_line"),
    )
    by_file = col("counts.whole")
    by_line = col("counts.by_line")
    flag = (
        when(by_file > by_line, "true")
        .when(by_file < by_line, "false")
        .otherwise("either")
    )
    return with_cached_column(files, "counts", counts).select(
        "file_id",
        by_file.alias("n_multiline_true"),
        by_line.alias("n_multiline_false"),
        flag.alias("better_flag"),
        greatest(by_line - by_file, lit(0)).alias("lost_by_default"),
    )
