"""Parse delimited records into typed rows, for both CSV and the custom format."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, when
from pyspark.sql.types import StringType, StructType

from cartage.formats import CORRUPT_RECORD
from cartage.functions import delimited
from cartage.functions.columns import all_of, named, with_cached_column
from cartage.functions.fields import from_field

# Column holding the reason a record does not match its schema; null for valid records.
PARSE_ERROR = "_fault"
WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

FIELDS = "_fields"


def _plain_field(position: int) -> Column:
    return expr(f"nullif(get({FIELDS}, {position}), '')")


def cast_fields(
    records: DataFrame,
    text_column: str,
    schema: StructType,
    allow_non_finite: bool = False,
    get_field: Callable[[int], Column] = _plain_field,
) -> DataFrame:
    """Cast the ``FIELDS`` array to the columns of ``schema``, by position.

    ``get_field`` returns a field's text, or null if it is empty. Each column decodes its own
    field, so unused columns are pruned and columns not used by a filter are decoded after it.

    Missing, empty and unparsable fields become null, and extra fields are dropped. A record with
    the wrong field count or an unparsable value gets a ``PARSE_ERROR`` and keeps its raw text in
    ``CORRUPT_RECORD``. The other columns of ``records`` are preserved.
    """
    values, checks = [], []
    for position, field in enumerate(schema):
        value = text = get_field(position)
        if not isinstance(field.dataType, StringType):
            value = from_field(text, field.dataType, allow_non_finite)
            checks.append(value.isNotNull() | text.isNull())
        values.append(value.alias(field.name))
    error = when(size(FIELDS) != len(schema), WRONG_WIDTH).when(
        ~all_of(checks), BAD_VALUE
    )
    other_columns = [
        named(name) for name in records.columns if name not in (text_column, FIELDS)
    ]
    return records.select(
        *values,
        *other_columns,
        col(text_column).alias(CORRUPT_RECORD),
        error.alias(PARSE_ERROR),
    ).withColumn(
        CORRUPT_RECORD, when(col(PARSE_ERROR).isNotNull(), col(CORRUPT_RECORD))
    )


def decode_lines(
    lines: DataFrame,
    text_column: str,
    schema: StructType,
    allow_non_finite: bool = False,
) -> DataFrame:
    """Split pipe-delimited lines into fields and cast them with :func:`cast_fields`."""
    split_df = with_cached_column(
        lines, FIELDS, delimited.split_fields(col(text_column))
    )
    return cast_fields(split_df, text_column, schema, allow_non_finite)
