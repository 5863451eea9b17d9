"""Helpers for the custom format: pipe-delimited fields with no header, quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, split
from pyspark.sql.types import StructType

from cartage.functions.columns import named
from cartage.functions.fields import to_field
from cartage.functions.text import has_line_break, count_occurrences

DELIMITER = "|"


def encode(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as a pipe-delimited line.

    Nulls are written as empty fields to preserve column positions.
    """
    fields = [
        coalesce(to_field(named(field.name), field.dataType), lit(""))
        for field in schema
    ]
    return concat_ws(DELIMITER, *fields)


def is_round_trip_safe(line: Column, num_fields: int) -> Column:
    """Check whether an encoded line reads back as one record with ``num_fields`` fields."""
    return (count_occurrences(line, DELIMITER) == num_fields - 1) & ~has_line_break(
        line
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, including empty and trailing fields."""
    return split(line, "\\" + DELIMITER)
