"""Read JSON Lines or multiline JSON files into a DataFrame, preserving all records and values.

:mod:`cartage.sources.json_units` splits the files into units (lines or documents), and
:mod:`cartage.sources.json_records` extracts their records. Corrupt units are kept as raw text.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    lit,
    schema_of_variant,
    struct,
    to_variant_object,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cartage import roles
from cartage.errors import Refused
from cartage.formats import CORRUPT_RECORD, MICROSECOND_TIMESTAMP_OPTIONS
from cartage.functions import json
from cartage.functions.columns import all_of, temp_column_name, named, union_all
from cartage.session import CASE_SENSITIVE_CONF, settings
from cartage.sources.json_records import (
    RECORD,
    get_parser_type,
    split_records,
    parse_long_records,
    parse_typed_records,
)
from cartage.sources.json_schema import ShapeObserver
from cartage.sources.json_units import LAYOUT, LINES, JsonUnits, read_json_units
from cartage.sources.records import PARSE_ERROR
from cartage.sources.selection import FileSet

_UNUSED = temp_column_name("unused")
_RESERVED_NAMES = {"_metadata"}


def read_json(
    files: FileSet,
    multiline: bool | None,
    expected_schema: StructType,
    split_arrays: bool,
    lossless: bool,
    infer: bool = True,
    required_substrings: Sequence[str] = (),
) -> DataFrame:
    """Read ``files`` as one row per record: ``expected_schema`` fields first, then inferred ones.

    Unparseable units and records with a type mismatch against ``expected_schema`` are corrupt:
    their columns are null and ``CORRUPT_RECORD`` holds the raw text. The same applies to records
    that an earlier transfer wrote to preserve corrupt text. If ``infer`` is false, records with
    values under extra keys are flagged in ``DETAIL``. Units whose strings cannot contain all of
    the ``required_substrings`` are filtered out before parsing.
    """
    units = read_json_units(files, multiline, split_arrays, expected_schema)
    file_columns = units.file_columns
    corrupt_field = StructField(CORRUPT_RECORD, StringType())
    expected_schema = StructType(
        [f for f in expected_schema if f.name not in (*file_columns, CORRUPT_RECORD)]
    )
    inferred_fields = []
    if infer:
        shapes = infer_record_shapes(units, split_arrays).distinct()
        observer = ShapeObserver(shapes, expr("every(is_usual) AS usual"))
        observer.evaluate()
        inferred_schema = observer.schema(lossless)
        if conflicts := set(file_columns) & set(inferred_schema.names):
            raise Refused(
                "column_clash",
                f"{conflicts.pop()} is both a key and a subfolder's name",
            )
        inferred_fields = [
            f
            for f in inferred_schema
            if f.name not in {*expected_schema.names, CORRUPT_RECORD}
        ]
        # Spark's reader applies its own formatting when coercing a mixed field's numbers to strings.
        no_coercion = not expected_schema and (
            lossless or not _coerces_to_string(observer.schema(True), inferred_schema)
        )
        is_native_compatible = no_coercion and _has_safe_field_names(
            StructType([*inferred_fields, corrupt_field])
        )
        if (
            inferred_fields
            and is_native_compatible
            and units.index is None
            and observer.measured["usual"]
        ):
            df = _read_valid_lines(files, inferred_fields, file_columns)
            return df.withColumn(roles.DETAIL, roles.detail())

    text_df, text = units.texts, col("value")
    if required_substrings:
        text_df = text_df.filter(
            all_of(map(text.contains, required_substrings)) | text.contains("\\")
        )
    fields = [*expected_schema, *inferred_fields, corrupt_field]
    parse_results = [
        parse_typed_records(
            text_df,
            "value",
            expected_schema,
            [*inferred_fields, corrupt_field],
            split_arrays,
        )
    ]
    if units.index is not None:
        parts = units.index.whole_texts(units.index.long_parts())
        parts = parts.select("file.*", "value", col("fault").alias(PARSE_ERROR))
        parse_results.append(parse_long_records(parts, fields))

    reason = col(PARSE_ERROR)
    if not infer:
        reason = coalesce(reason, when(_has_other_keys(text, fields), roles.OTHER_KEYS))
    with settings(files.spark, CASE_SENSITIVE_CONF):
        return union_all(
            df.select(
                *(value.alias(field.name) for value, field in zip(values, fields)),
                *map(named, file_columns),
                when(col(PARSE_ERROR).isNull(), prior_corrupt_text)
                .otherwise(text)
                .alias(CORRUPT_RECORD),
                roles.detail(reason).alias(roles.DETAIL),
            )
            for df, (*values, prior_corrupt_text) in parse_results
        )


def infer_record_shapes(units: JsonUnits, split_arrays: bool = True) -> DataFrame:
    """Return each record's schema in ``shape``; ``is_usual`` marks lines with a single object."""
    is_object_line = json.starts_with_object(col("value")) & (col(LAYOUT) == LINES)
    text_df = units.texts.select("value", is_object_line.alias("is_usual"))
    shapes = split_records(text_df, "value", split_arrays).select(
        schema_of_variant(RECORD).alias("shape"),
        (col("is_usual") & col(RECORD).isNotNull()).alias("is_usual"),
    )
    if units.index is None:
        return shapes
    return shapes.union(units.index.shapes().select("shape", lit(False)))


def _has_other_keys(text: Column, fields: list[StructField]) -> Column:
    """Check for keys outside ``fields``. Assume true for records too large for a variant."""

    def may_have_extra_keys(record: Column) -> Column:
        return record.isNull() | json.has_extra_keys(record, StructType(fields))

    return exists(array(json.parse(text)), may_have_extra_keys)


def _coerces_to_string(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``target_type`` coerces any non-string value to a string."""
    if isinstance(source_type, ArrayType):
        return _coerces_to_string(source_type.elementType, target_type.elementType)
    if isinstance(source_type, StructType):
        return any(
            _coerces_to_string(source.dataType, target.dataType)
            for source, target in zip(source_type, target_type)
        )
    return source_type != target_type and isinstance(target_type, StringType)


def _has_safe_field_names(data_type: DataType) -> bool:
    """Check that no names are reserved or differ only in case, as both break Spark's reader."""
    if isinstance(data_type, ArrayType):
        return _has_safe_field_names(data_type.elementType)
    if not isinstance(data_type, StructType):
        return True
    names = {name.lower() for name in data_type.names} - _RESERVED_NAMES
    return len(names) == len(data_type) and all(
        _has_safe_field_names(f.dataType) for f in data_type
    )


def _read_valid_lines(
    files: FileSet, fields: list[StructField], file_columns: list[str]
) -> DataFrame:
    """Use Spark's faster native reader, which is equivalent when each line is one valid object."""
    parser_schema = StructType(
        [StructField(f.name, get_parser_type(f.dataType)) for f in fields]
    )
    reader = failfast_reader(
        files.spark, parser_schema.add(CORRUPT_RECORD, StringType()), False
    )
    variant_fields = (f for f in fields if json.needs_variant(f.dataType))
    casts = {f.name: json.cast(named(f.name), f.dataType) for f in variant_fields}
    columns = [
        named(name)
        for name in (*(f.name for f in fields), *file_columns, CORRUPT_RECORD)
    ]
    return files.with_paths(files.load(reader)).withColumns(casts).select(columns)


def failfast_reader(
    spark: SparkSession, schema: StructType, multiline: bool
) -> DataFrameReader:
    """Return a native JSON reader that fails the job if a record does not match ``schema``."""
    # Rename Spark's corrupt record column so an existing _corrupt_record key is read as data.
    options = {
        "mode": "FAILFAST",
        "columnNameOfCorruptRecord": _UNUSED,
        "multiLine": multiline,
    }
    return (
        spark.read.format("json")
        .schema(schema)
        .options(**options, **MICROSECOND_TIMESTAMP_OPTIONS)
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, passthrough_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Conform rows read with ``lossless`` to ``schema``. Missing or mistyped values become null."""
    with settings(df.sparkSession, CASE_SENSITIVE_CONF):
        return df.select(
            *map(named, passthrough_columns), *_conform_fields(named, df.schema, schema)
        )


def _conform_fields(
    get_field: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
) -> Iterator[Column]:
    for field in target_schema:
        value = lit(None).cast(field.dataType)
        if field.name in source_schema.names:
            value = _conform_value(
                get_field(field.name),
                source_schema[field.name].dataType,
                field.dataType,
            )
        yield value.alias(field.name)


def _conform_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value``, validating per row only where the inferred type is mixed or different."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = _conform_fields(value.getField, source_type, target_type)
        return when(value.isNotNull(), struct(*fields))
    as_variant = try_variant_get(to_variant_object(array(value)), "$[0]", "variant")
    return json.cast_strict(
        value if isinstance(source_type, VariantType) else as_variant, target_type
    )
