"""Convert between typed values and the text fields of CSV and pipe-delimited records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    from_json,
    length,
    regexp_replace,
    to_json,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
)

from cartage.formats import MICROSECOND_TIMESTAMP_OPTIONS
from cartage.functions.columns import is_nested

# Field validation patterns. Spark's casts alone would also accept "yes", "1d" or "2024".
_BOOLEAN = "(?i:true|false)"
_INTEGER = "[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NON_FINITE = "NaN|-?Infinity"
_DATE = "[+-]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}"
_HEXADECIMAL = "(?:[0-9A-Fa-f]{2})++"


def to_field(value: Column, data_type: DataType) -> Column:
    """Serialize a value as text: JSON if nested, uppercase hex if binary. Nulls are preserved."""
    if is_nested(data_type):
        return to_json(value, MICROSECOND_TIMESTAMP_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, DoubleType):
        return _format_shortest_double(value)
    return value.cast("string")


def _format_shortest_double(number: Column) -> Column:
    """Format a double, dropping excess digits as long as the value still round-trips.

    Java before version 19 prints some doubles with extra digits: 2.0E23 as 1.9999999999999998E23.
    """
    text = number.cast("string")

    def format_scientific(precision: int) -> Column:
        rounded = format_string(f"%.{precision}E", number)
        return regexp_replace(rounded, r"(\.[0-9]+?)0*E\+?(-?)0*([0-9])", "$1E$2$3")

    candidates = [
        when(s.cast("double") == number, s)
        for s in map(format_scientific, (14, 15, 16))
    ]
    may_have_excess_digits = (length(text) > 18) & text.contains("E")
    return when(may_have_excess_digits, coalesce(*candidates, text)).otherwise(text)


def from_field(
    text: Column, data_type: DataType, allow_non_finite: bool = False
) -> Column:
    """Parse a text field as ``data_type``, returning null if it is empty or malformed.

    This is the inverse of :func:`to_field`. Strings are left unchanged; other types ignore
    surrounding spaces. ``NaN`` and ``Infinity`` parse as numbers only with ``allow_non_finite``.
    """
    if isinstance(data_type, StringType):
        return when(text != "", text)
    if is_nested(data_type):
        return from_json(text, data_type)
    if isinstance(data_type, BinaryType):
        return when(_matches_pattern(text, _HEXADECIMAL), unhex(trim(text)))
    value = trim(text).try_cast(data_type)
    pattern = _pattern_for_type(data_type, allow_non_finite)
    return when(
        text != "" if pattern is None else _matches_pattern(text, pattern), value
    )


def _pattern_for_type(data_type: DataType, allow_non_finite: bool) -> str | None:
    if isinstance(data_type, BooleanType):
        return _BOOLEAN
    if isinstance(data_type, IntegralType):
        return _INTEGER
    if allow_non_finite and isinstance(data_type, (DoubleType, FloatType)):
        return f"{_NUMBER}|{_NON_FINITE}"
    if isinstance(data_type, FractionalType):
        return _NUMBER
    return _DATE if isinstance(data_type, DateType) else None


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *(?:{pattern}) *\z")
