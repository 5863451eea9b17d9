"""Column expression helpers for operators that use only built-in Spark SQL functions."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    from_json,
    lit,
    regexp_extract_all,
    transform,
    translate,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines an expression at every reference, and a copy inside a lambda is evaluated
    once per element. Binding the expression to a lambda variable prevents this.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map from a single literal; ``lit`` would create one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate ``segments``, following each with the insertion at the same index, if any."""
    return array_join(
        zip_with(segments, insertions, lambda x, y: concat_ws("", x, y)), ""
    )


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
