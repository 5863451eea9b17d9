"""Helpers for building column expressions."""

import operator
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing for dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with input columns or JSON keys."""
    return f"_{prefix}_{uuid.uuid4().hex[:16]}"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix ``name`` with underscores until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name = f"_{name}"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_cached_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced.

    When Catalyst pushes a filter below a projection, it inlines the projected expression at every
    reference, which would parse a line once per field. Wrapping the value in a generator
    (``explode``) blocks that predicate pushdown.
    """
    return df.withColumn(name, explode(array(value)))


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing DDL such as ``"id string, price double"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType, VariantType))
