"""Line and whitespace helpers. Only LF, CRLF and a bare CR are treated as line terminators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    replace,
    substr,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
LINE_BREAK = r"\r\n|\r|\n"
BLANKS = " \t\r\n"

# Previews truncate values longer than this many characters.
CELL_WIDTH = 20


def strip_bom(text: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def strip_leading_whitespace(text: Column) -> Column:
    return ltrim(text, lit(BLANKS))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only spaces, tabs and line breaks."""
    return strip_leading_whitespace(text) == ""


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def first_non_blank_line(text: Column) -> Column:
    """Return the first non-blank line without leading whitespace, or an empty string if none."""
    return regexp_extract(text, r"[^ \t\r\n][^\r\n]*", 0)


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring`` in ``text``."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("bigint")


def truncate_for_preview(value: Column) -> Column:
    """Truncate a value's text to the preview width, plus one character to detect overflow."""
    return F.substring(value.cast("string"), 1, CELL_WIDTH + 1)
