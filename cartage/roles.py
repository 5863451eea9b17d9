"""Roles that distinguish reader-generated columns from a record's data columns.

Readers declare roles in column metadata, so a stored column that only shares the name is still
treated as data. This is common with ``_corrupt_record`` in tables that Spark loaded from JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from cartage.functions.columns import temp_column_name
from cartage.session import CASE_SENSITIVE_CONF, settings

# The raw text of a record that could not be parsed.
CORRUPT = "corrupt"
# A struct of the record's ``path`` and the fields of :func:`detail`.
ORIGIN = "origin"

# The ``reason`` for a valid JSON record with values that the caller's schema does not cover.
OTHER_KEYS = "other_keys"

# Passes :func:`detail` from a format's reader to :func:`cartage.sources.reader.read_files`.
DETAIL = temp_column_name("detail")

_METADATA_KEY = "cartage.role"


def set_role(df: DataFrame, name: str, role: str | None) -> DataFrame:
    """Set a column's role, or clear it if ``role`` is ``None``."""
    with settings(df.sparkSession, CASE_SENSITIVE_CONF):
        return df.withMetadata(name, {} if role is None else {_METADATA_KEY: role})


def find_column_by_role(df: DataFrame, role: str) -> str | None:
    return next(
        (
            field.name
            for field in df.schema
            if field.metadata.get(_METADATA_KEY) == role
        ),
        None,
    )


def clear_roles(df: DataFrame) -> DataFrame:
    for name in filter(
        None, (find_column_by_role(df, role) for role in (CORRUPT, ORIGIN))
    ):
        df = set_role(df, name, None)
    return df


def detail(
    reason: Column | None = None,
    n_fields: Column | None = None,
    expected_fields: int | None = None,
) -> Column:
    """Build a struct of a record's mismatch reason and its actual and expected field counts, if any."""
    return struct(
        lit(reason).cast("string").alias("reason"),
        lit(n_fields).cast("int").alias("n_fields"),
        lit(expected_fields).cast("int").alias("expected_fields"),
    )
