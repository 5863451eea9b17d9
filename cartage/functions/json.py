"""Strict JSON parsing built on Spark's parser and variant type.

Spark's JSON reader is permissive in ways that lose data: it ignores trailing content after the
first value, and it coerces any value to a string if the schema asks for one. A variant preserves
each value's JSON type, so these expressions can distinguish ``12``, ``"12"`` and ``12.0``. They
require a session configured by :func:`cartage.session.prepare_for_json`.

Validation, schema inference and decoding share the same parser and options. The parser accepts
strings and numbers of any length, up to 1,000 nesting levels and keys of up to 50,000 characters.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    forall,
    from_json,
    get,
    get_json_object,
    is_variant_null,
    lit,
    map_filter,
    map_values,
    octet_length,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    transform_values,
    try_to_binary,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from cartage.functions.columns import all_of, temp_column_name, is_nested
from cartage.functions.text import strip_leading_whitespace

# Maps schema_of_variant prefixes to JSON types. An integer that overflows 64 bits is stored
# as a decimal or a double, so it is classified as a number rather than an integer.
_JSON_TYPES = {
    "VOID": "null",
    "BOOL": "boolean",
    "BIGI": "integer",
    "DECI": "number",
    "DOUB": "number",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}

# Types whose JSON values need no conversion.
PRIMITIVE_TYPES = (StringType, BooleanType, LongType, DoubleType)

# Matches strings that Spark's parser may have coerced from another JSON type. The parser renders
# a number that overflows a double as Infinity, in quotes.
_AMBIGUOUS_STRING_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|-?[0-9.]++(?:[eE][+-]?[0-9]++)?|"-?Infinity")\z)'
)

_TEXT = temp_column_name("text")
_VALUES = temp_column_name("values")
_CORRUPT_JSON_COLUMN = "_unreadable_json"
_MAX_DEPTH = 1000
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _CORRUPT_JSON_COLUMN,
}

# A variant is limited to 128 MiB and is less than four times the size of its JSON text.
_SAFE_VARIANT_SIZE = 32 << 20


def starts_with_object(text: Column) -> Column:
    return strip_leading_whitespace(text).startswith("{")


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the input as ``[text, checksum]`` to detect trailing content, which Spark ignores.

    The checksum is the second element only if nothing follows the first JSON value.
    """
    return concat(lit("["), text, lit(","), _checksum(text), lit("]"))


def _parse_with_checksum(text: Column) -> Column:
    options = {**_STRICT_PARSER_OPTIONS, "maxNestingDepth": str(_MAX_DEPTH + 1)}
    return from_json(_wrap_with_checksum(text), "array<variant>", options)


def _verify_and_unwrap(values: Column, text: Column) -> Column:
    return when(get(values, 1).try_cast("bigint") == xxhash64(text), get(values, 0))


def parse(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""
    return transform(
        array(_parse_with_checksum(text)),
        lambda values: _verify_and_unwrap(values, text),
    )[0]


def with_parsed_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the result of :func:`parse` as a column, evaluated once per row with codegen."""
    values, value = parsing_steps(_TEXT)
    parsed_df = df.select("*", text.alias(_TEXT)).select("*", values)
    return parsed_df.select("*", explode(array(value)).alias(name)).drop(_TEXT, _VALUES)


# Cache fixed expressions, since building one costs a JVM call per node.
@cache
def parsing_steps(text_column: str) -> tuple[Column, Column]:
    """Split :func:`parse` into an intermediate column and the final variant expression.

    Select the intermediate column alongside the text column first. It is a generator; see
    :func:`~cartage.functions.columns.with_cached_column` for the reason.
    """
    text = col(text_column)
    return explode(array(_parse_with_checksum(text))).alias(
        _VALUES
    ), _verify_and_unwrap(col(_VALUES), text)


def decode(text: Column, schema: StructType) -> Column:
    """Apply :func:`decode_object` to unvalidated text, succeeding only where :func:`parse` would.

    This is several times faster than parsing to a variant, but may coerce other JSON types to
    strings; see :func:`is_unambiguous_string`.
    """
    before_last_byte = substring(text.cast("binary"), 1, octet_length(text) - 1)
    is_flat = text.startswith("{") & ~before_last_byte.cast("string").contains("}")
    is_single_value = is_flat | (
        get_json_object(_wrap_with_checksum(text), "$[1]") == _checksum(text)
    )
    is_decodable = (
        starts_with_object(text)
        & (octet_length(text) <= _SAFE_VARIANT_SIZE)
        & is_single_value
    )
    return decode_object(when(is_decodable, text).otherwise("?"), schema)


def decode_object(text: Column, schema: StructType) -> Column:
    """Parse text known to be a single JSON object into a struct.

    The struct has the fields of ``schema`` followed by a corrupt-record string field, which is
    null only if the parser converted every value.
    """
    return from_json(
        text,
        StructType([*schema]).add(_CORRUPT_JSON_COLUMN, StringType()),
        _STRICT_PARSER_OPTIONS,
    )


def is_unambiguous_string(decoded: Column) -> Column:
    """Check whether a string from :func:`decode` must have been a string or null in the source.

    The parser is strict for boolean and numeric fields, but coerces any value for string fields.
    """
    return ~decoded.rlike(_AMBIGUOUS_STRING_PATTERN).eqNullSafe(True)


def is_single_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, regardless of its contents."""
    return decode(text, StructType())[_CORRUPT_JSON_COLUMN].isNull() | is_object(
        parse(text)
    )


def object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of keys to variants, or null if it is not an object."""
    return try_variant_get(value, "$", "map<string, variant>")


def get_member(value: Column, key: str) -> Column:
    """Return the variant at ``key``, or null if the key is missing or the value isn't an object."""
    if key.isidentifier():
        return try_variant_get(value, f"$.{key}", "variant")
    return object_to_map(value)[key]


def elements(value: Column) -> Column:
    """Convert a JSON array to an array of variants, or null if it is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def is_null(value: Column) -> Column:
    """Check whether a variant is SQL NULL or JSON ``null``."""
    return value.isNull() | is_variant_null(value)


def records(value: Column) -> Column:
    """Return an array of records from a single JSON object or an array of objects.

    Returns null for any other value.
    """
    items = elements(value)
    return when(is_object(value), array(value)).when(forall(items, is_object), items)


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, integer, number, string, array or object."""
    type_names = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return type_names[_type_prefix(value)]


def _type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 4)


def _type_prefixes_for(data_type: DataType) -> list[str]:
    if isinstance(data_type, BooleanType):
        return ["BOOL"]
    if isinstance(data_type, IntegralType):
        return ["BIGI"]
    return (
        ["BIGI", "DECI", "DOUB"] if isinstance(data_type, FractionalType) else ["STRI"]
    )


def cast_strict(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type`` without coercion, returning null on a JSON type mismatch.

    Integers are accepted for fractional types. Dates, times and base64 binary are parsed from
    strings. Object fields are validated individually; an array of scalars is validated as a whole.
    """
    if isinstance(data_type, VariantType):
        return when(~is_variant_null(value), value)
    if isinstance(data_type, StructType):
        fields = [
            cast_strict(get_member(value, f.name), f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(is_object(value), struct(*fields))
    if isinstance(data_type, MapType):
        return transform_values(
            object_to_map(value), lambda _, v: cast_strict(v, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        items = transform(
            elements(value), lambda item: cast_strict(item, data_type.elementType)
        )
        if isinstance(data_type.elementType, StructType):
            return items
        return when(conforms_to_type(value, data_type), items)
    if isinstance(data_type, BinaryType):
        return try_to_binary(cast_strict(value, StringType()), lit("base64"))
    return when(
        _type_prefix(value).isin(_type_prefixes_for(data_type)),
        value.try_cast(data_type),
    )


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Recursively check whether a variant matches ``data_type``. Missing and null values match."""
    if isinstance(data_type, PRIMITIVE_TYPES):
        return value.isNull() | _type_prefix(value).isin(
            "VOID", *_type_prefixes_for(data_type)
        )
    if isinstance(data_type, StructType):
        fields_match = all_of(
            conforms_to_type(get_member(value, f.name), f.dataType) for f in data_type
        )
        matches = is_object(value) & fields_match
    elif isinstance(data_type, MapType):
        matches = forall(
            map_values(object_to_map(value)),
            lambda v: conforms_to_type(v, data_type.valueType),
        )
    elif isinstance(data_type, ArrayType):
        matches = forall(
            elements(value), lambda item: conforms_to_type(item, data_type.elementType)
        )
    else:
        matches = cast_strict(value, data_type).isNotNull()
    return is_null(value) | coalesce(matches, lit(False))


def has_extra_keys(value: Column, data_type: DataType) -> Column:
    """Recursively check a variant for non-null values under keys missing from ``data_type``."""
    if isinstance(data_type, ArrayType):
        has_extra = exists(
            elements(value), lambda item: has_extra_keys(item, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        values = map_values(object_to_map(value))
        has_extra = exists(
            values, lambda item: has_extra_keys(item, data_type.valueType)
        )
    elif isinstance(data_type, StructType):
        extra_entries = map_filter(
            object_to_map(value), lambda k, v: ~k.isin(data_type.names) & ~is_null(v)
        )
        nested_fields = (f for f in data_type if is_nested(f.dataType))
        no_nested_extras = all_of(
            ~has_extra_keys(get_member(value, f.name), f.dataType)
            for f in nested_fields
        )
        has_extra = (size(extra_entries) > 0) | ~no_nested_extras
    else:
        return lit(False)
    return coalesce(has_extra, lit(False))


def cast(value: Column, data_type: DataType) -> Column:
    """Cast a variant already known to match ``data_type``. Cheaper than :func:`cast_strict`."""
    return (
        cast_strict(value, data_type)
        if needs_variant(data_type)
        else value.try_cast(data_type)
    )


def needs_variant(data_type: DataType) -> bool:
    """Check whether a type needs :func:`cast_strict` to decode base64 or map JSON null to NULL."""
    if isinstance(data_type, StructType):
        return any(needs_variant(f.dataType) for f in data_type)
    if isinstance(data_type, ArrayType):
        return needs_variant(data_type.elementType)
    if isinstance(data_type, MapType):
        return needs_variant(data_type.valueType)
    return isinstance(data_type, (VariantType, BinaryType))
