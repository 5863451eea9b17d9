"""Parse JSON text into records and convert them to typed rows.

A single object produces one record, and an array of objects produces one record per element. Any
other text is corrupt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, to_json, when
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from cartage.functions import json
from cartage.functions.columns import named, with_cached_column
from cartage.session import prepare_for_json
from cartage.sources.records import PARSE_ERROR

# Column holding the record as a variant; null for corrupt text.
RECORD = "_record"

# ``PARSE_ERROR`` values for JSON.
NOT_AN_OBJECT = "not_an_object"
WRONG_TYPE = "wrong_type"


def split_records(
    df: DataFrame,
    text_column: str,
    split_arrays: bool = True,
    skip: Column | None = None,
) -> DataFrame:
    """Return one row per record, parsed into ``RECORD``, and one row per corrupt text.

    ``text_column`` keeps the original text, or the array element's JSON, for reporting rejects.
    If ``split_arrays`` is false, arrays are also corrupt. Rows matching ``skip`` are not parsed.
    """
    prepare_for_json(df.sparkSession)
    text = named(text_column)
    parsed = col("_parsed")
    records = col("_found")
    is_object = json.starts_with_object(text)
    should_parse = lit(True) if skip is None else ~skip
    if not split_arrays:
        return json.with_parsed_json(df, RECORD, when(should_parse & is_object, text))
    null_placeholder = array(lit(None).cast(VariantType()))
    return (
        json.with_parsed_json(df, "_parsed", when(should_parse, text))
        .withColumn(
            "_found", when(is_object, array(parsed)).otherwise(json.records(parsed))
        )
        # Drop an array's raw text before exploding to avoid copying it to every element.
        .withColumn(text_column, when(is_object | records.isNull(), text))
        .withColumn(RECORD, explode(coalesce(records, null_placeholder)))
        .withColumn(text_column, coalesce(text, to_json(RECORD)))
        .drop("_parsed", "_found")
    )


def parse_typed_records(
    df: DataFrame,
    text_column: str,
    expected_fields: Sequence[StructField],
    inferred_fields: Sequence[StructField] = (),
    split_arrays: bool = False,
) -> tuple[DataFrame, list[Column]]:
    """Return the :func:`split_records` rows with ``PARSE_ERROR``, and a typed column per field.

    A record with a type mismatch in ``expected_fields`` is flagged like corrupt text, and all its
    values are null. The ``inferred_fields`` are known to match and are not validated.

    Spark's native parser reads each object first. The text is reparsed as a variant only if that
    fails or the result is ambiguous, such as a string that looks like a number.
    """
    fields = [*expected_fields, *inferred_fields]
    parser_types = [
        f.dataType if _has_plain_type(f) else VariantType() for f in expected_fields
    ]
    parser_types += [get_parser_type(f.dataType) for f in inferred_fields]
    named_schema = StructType(
        [StructField(f.name, dtype) for f, dtype in zip(fields, parser_types)]
    )
    # Use positional field names, since Spark conflates keys that differ only in case.
    positional_schema = StructType(
        [StructField(f"_{i}", dtype) for i, dtype in enumerate(parser_types)]
    )
    schema_with_error = StructType([*positional_schema]).add("error", StringType())

    decoded = json.decode(named(text_column), named_schema).cast(schema_with_error)
    is_unambiguous = col("_decoded.error").isNull()
    for name, field, parser_type in zip(
        positional_schema.names, expected_fields, parser_types
    ):
        if isinstance(parser_type, StringType):
            is_unambiguous &= json.is_unambiguous_string(col(f"_decoded.{name}"))
        elif isinstance(parser_type, VariantType):
            is_unambiguous &= json.conforms_to_type(
                col(f"_decoded.{name}"), field.dataType
            )
    decoded_df = df.withColumn("_decoded", decoded).withColumn(
        "_is_sure", is_unambiguous
    )
    records_df = split_records(
        decoded_df, text_column, split_arrays, skip=col("_is_sure")
    )

    record = col(RECORD)
    parse_error = (
        when(col("_is_sure"), None)
        .when(record.isNull(), NOT_AN_OBJECT)
        .when(
            ~json.conforms_to_type(record, StructType([*expected_fields])), WRONG_TYPE
        )
    )
    fallback = (
        record.try_cast(named_schema)
        .cast(positional_schema)
        .withField("error", lit(None))
    )
    resolved = when(col("_is_sure"), col("_decoded")).when(
        col(PARSE_ERROR).isNull(), fallback
    )
    typed_df = with_cached_column(records_df, PARSE_ERROR, parse_error).withColumn(
        "_values", resolved
    )
    values = [col(f"_values.{name}") for name in positional_schema.names]
    return typed_df, [
        (
            json.cast(value, field.dataType)
            if isinstance(parser_type, VariantType)
            else value
        )
        for value, field, parser_type in zip(values, fields, parser_types)
    ]


def parse_long_records(
    parts: DataFrame, fields: Sequence[StructField]
) -> tuple[DataFrame, list[Column]]:
    """Like :func:`parse_typed_records`, but for records too large for a variant.

    ``parts`` must have the text in ``value`` and a precomputed ``PARSE_ERROR`` column.
    """
    positional_schema = StructType(
        [StructField(f"_{i}", f.dataType) for i, f in enumerate(fields)]
    )
    text = when(col(PARSE_ERROR).isNull(), col("value"))
    decoded = json.decode_object(text, StructType([*fields]))
    typed_df = parts.withColumn(
        "_values", decoded.cast(StructType([*positional_schema]).add("error", "string"))
    )
    parse_error = coalesce(
        PARSE_ERROR, when(col("_values.error").isNotNull(), WRONG_TYPE)
    )
    values = [
        when(col(PARSE_ERROR).isNull(), col(f"_values.{name}"))
        for name in positional_schema.names
    ]
    return typed_df.withColumn(PARSE_ERROR, parse_error), values


def get_parser_type(inferred_type: DataType) -> DataType:
    """Return the type Spark's parser should use for values known to match ``inferred_type``."""
    return VariantType() if json.needs_variant(inferred_type) else inferred_type


def _has_plain_type(field: StructField) -> bool:
    return isinstance(field.dataType, json.PRIMITIVE_TYPES)
