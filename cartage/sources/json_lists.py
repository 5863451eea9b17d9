"""Read a list nested in JSON records into a DataFrame with one row per element.

Exports often wrap all their data in one object, such as ``{"users": [...]}``. As a single row,
it would have to fit in one task's memory. Instead, the pieces from
:mod:`cartage.sources.json_index` are read in parallel. The first pass counts each piece's elements
and extracts the parent record's other fields wherever they occur, and a window over the index
propagates those to every piece. The second pass emits the elements without shuffling them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    json_object_keys,
    last,
    left,
    length,
    lit,
    posexplode_outer,
    raise_error,
    right,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from cartage import roles
from cartage.errors import Refused
from cartage.formats import CORRUPT_RECORD, JSON
from cartage.functions import json
from cartage.functions.columns import (
    as_struct,
    temp_column_name,
    union_all,
    make_unique_name,
    with_cached_column,
)
from cartage.session import materialize
from cartage.sources.json_index import JsonIndex, merge_pieces, last_split_offset
from cartage.sources.json_records import (
    NOT_AN_OBJECT,
    RECORD,
    WRONG_TYPE,
    split_records,
)
from cartage.sources.json_schema import ShapeObserver
from cartage.sources.json_units import read_json_units
from cartage.sources.lines import sum_preceding
from cartage.sources.ranges import FILE_PATH, unit_window
from cartage.sources.selection import FileSet, select_files

_RESERVED_COLUMNS = {"n_elements", "pos", "element", CORRUPT_RECORD}

# Placeholder key for a fragment's member that started in an earlier piece.
_CONTINUED = temp_column_name("continued")


def read_list(
    spark: SparkSession,
    path: str,
    key: str,
    *,
    element: DataType | str = VariantType(),
    beside: StructType | str | None = None,
    multiline: bool | None = None,
    name_filter: str | None = None,
) -> DataFrame:
    """Read records of any size from ``path`` and explode the list under ``key``.

    Each row has the parent fields in ``beside``, the list length ``n_elements``, and the
    ``element`` with its zero-based ``pos``. Missing or mistyped values are null. A record without
    elements produces one row with nulls from ``pos`` onward; ``n_elements`` is 0 if its list is
    empty. A corrupt unit produces one row with only its raw text, in ``_corrupt_record``.
    """
    beside = StructType() if beside is None else as_struct(beside)
    if conflicts := (_RESERVED_COLUMNS | {key}) & set(beside.names):
        raise Refused(
            "column_clash", f"{conflicts.pop()} cannot be read beside the list"
        )
    element = DataType.fromDDL(element) if isinstance(element, str) else element
    files = select_files(spark, JSON, path, name_filter)
    df = _extract_elements(files, key, beside, multiline).select(
        *(col("values")[name].alias(name) for name in beside.names),
        "n_elements",
        "pos",
        json.cast_strict(col("element"), element).alias("element"),
        col("values")[CORRUPT_RECORD].alias(CORRUPT_RECORD),
    )
    return roles.set_role(df, CORRUPT_RECORD, roles.CORRUPT)


def read_list_elements(
    files: FileSet,
    key: str,
    schema: StructType | None,
    beside: StructType,
    multiline: bool | None,
) -> DataFrame:
    """Explode and flatten the list under ``key`` for the ``each`` option of :func:`cartage.read`.

    The columns are the ``beside`` fields, ``pos`` and the element fields, which keep their names
    on conflict. If ``schema`` is None, it is inferred from all elements. A null element produces
    nulls, as does a record without elements, whose ``pos`` is also null. Elements that are not
    objects or do not match the schema are corrupt, like unparseable units.
    """
    if conflicts := {key, CORRUPT_RECORD} & set(beside.names):
        raise Refused(
            "column_clash", f"{conflicts.pop()} cannot be read beside the list"
        )
    df = _extract_elements(files, key, beside, multiline)
    element = col("element")
    corrupt_text = col("values")[CORRUPT_RECORD]
    is_non_object = corrupt_text.isNotNull() | ~(
        json.is_null(element) | json.is_object(element)
    )
    parse_error = when(is_non_object, NOT_AN_OBJECT)
    reason = col("fault")
    if schema is None:
        schema = _infer_schema(df)
    else:
        parse_error = parse_error.when(
            ~json.conforms_to_type(element, schema), WRONG_TYPE
        )
        reason = coalesce(
            reason, when(json.has_extra_keys(element, schema), roles.OTHER_KEYS)
        )

    # Use positional field names, since Spark conflates keys that differ only in case.
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(schema)]
    )
    is_valid = col("fault").isNull()
    fields = when(is_valid, json.cast(element, schema).cast(positional_schema))
    names = [
        make_unique_name(n, schema.names) if n == CORRUPT_RECORD else n
        for n in schema.names
    ]
    for leading_name in reversed([*beside.names, "pos"]):
        names.insert(0, make_unique_name(leading_name, [*names, CORRUPT_RECORD]))
    typed_df = with_cached_column(df, "fault", parse_error).withColumn("fields", fields)
    return typed_df.select(
        *(col("values")[name] for name in beside.names),
        "pos",
        "fields.*",
        when(~is_valid, coalesce(corrupt_text, to_json(element))),
        FILE_PATH,
        roles.detail(reason),
    ).toDF(*names, CORRUPT_RECORD, FILE_PATH, roles.DETAIL)


def _infer_schema(df: DataFrame) -> StructType:
    objects_df = df.filter(json.is_object(col("element")))
    observer = ShapeObserver(
        objects_df.select(schema_of_variant("element").alias("shape")).distinct()
    )
    observer.evaluate()
    return observer.schema(lossless=False)


def _extract_elements(
    files: FileSet, key: str, beside: StructType, multiline: bool | None
) -> DataFrame:
    """Return each ``element`` as a variant, with its ``pos``, file path and parent ``values``."""
    parent_schema = StructType([*beside]).add(CORRUPT_RECORD, StringType())
    units = read_json_units(files, multiline)
    record = col(RECORD)
    text = col("value")
    lists = [
        split_records(units.texts.select(FILE_PATH, "value"), "value").select(
            FILE_PATH,
            coalesce(
                json.cast_strict(record, parent_schema),
                _corrupt_record_struct(text, parent_schema),
            ).alias("values"),
            json.elements(json.get_member(record, key)).alias("elements"),
        )
    ]
    if units.index is not None:
        path = col("file")[FILE_PATH]
        lists += (
            df.withColumn(FILE_PATH, path)
            for df in _read_long_record_lists(units.index, key, parent_schema)
        )
    return union_all(map(_explode_lists, lists))


def _explode_lists(lists: DataFrame) -> DataFrame:
    """Explode ``elements``: a full list, or a slice with ``n_elements`` and offset ``first``."""
    if "first" not in lists.columns:
        lists = lists.withColumns(
            {"n_elements": array_size("elements"), "first": lit(0)}
        )
    exploded = posexplode_outer("elements").alias("pos", "element")
    df = lists.select(
        FILE_PATH, "values", col("n_elements").cast("long"), "first", exploded
    )
    return df.withColumn("pos", col("first").cast("long") + col("pos")).drop("first")


def _corrupt_record_struct(text: Column, parent_schema: StructType) -> Column:
    nulls = (
        lit(None).cast(field.dataType).alias(field.name) for field in parent_schema[:-1]
    )
    return struct(*nulls, text.alias(CORRUPT_RECORD))


def _read_long_record_lists(
    index: JsonIndex, key: str, parent_schema: StructType
) -> list[DataFrame]:
    """Read the lists in long records, plus long texts that are corrupt or wrap corrupt text."""
    corrupt_df = index.whole_texts(
        index.long_parts().filter("fault IS NOT NULL OR is_carrier")
    )
    prior_corrupt_text = json.decode_object(col("value"), parent_schema[-1:])[
        CORRUPT_RECORD
    ]
    text = when(col("fault").isNull(), prior_corrupt_text).otherwise(col("value"))
    null_elements = lit(None).cast("array<variant>").alias("elements")

    runs = _with_parsed_records(
        index, _group_pieces_into_runs(index, key, parent_schema)
    )
    positioned_df = materialize(_with_list_positions(runs, key, parent_schema), "lists")
    list_slice = when(col("begins_list"), json.get_member(col(RECORD), key))
    elements = json.elements(
        list_slice.when(col("n_own") > 0, json.get_member(col(RECORD), _CONTINUED))
    )
    return [
        corrupt_df.select(
            "file",
            _corrupt_record_struct(text, parent_schema).alias("values"),
            null_elements,
        ),
        _with_parsed_records(index, positioned_df).withColumn("elements", elements),
    ]


def _group_pieces_into_runs(
    index: JsonIndex, key: str, parent_schema: StructType
) -> DataFrame:
    """Group long records' pieces into runs that keep elements and selected parent fields intact."""
    # A record is its unit's root or an element of the root array. The next bracket opens a member.
    enclosing = col("before")
    level = when(get(enclosing, 0) == "[", 2).otherwise(1)
    member_prefix = get(enclosing, level)
    as_object = concat(
        lit("{"), left(member_prefix, length(member_prefix) - 1), lit("0}")
    )
    member_key = get(json_object_keys(as_object), 0)
    splits_value = member_key.isin(parent_schema.names) | (member_key == key) & (
        size(enclosing) > level + 1
    )
    pieces = index.pieces.filter("is_long AND fault IS NULL AND NOT is_carrier")
    pieces = pieces.withColumn("run", last_split_offset(~splits_value.eqNullSafe(True)))

    def rename_continued_key(bracket: Column, position: Column) -> Column:
        continued = concat(lit(f'"{_CONTINUED}":'), right(bracket, lit(1)))
        return when(position == level, continued).otherwise(bracket)

    runs = merge_pieces(pieces, "run", F.min("part").alias("part"))
    return runs.withColumns(
        {
            "is_in_list": member_key == key,
            "before": transform(enclosing, rename_continued_key),
        }
    )


def _with_parsed_records(index: JsonIndex, runs: DataFrame) -> DataFrame:
    parsed_df = json.with_parsed_json(
        index.fragments(runs), "parsed", col("value")
    ).drop("value")
    size_error = raise_error(
        "one value of a record is over 128 MiB; read it as a column instead"
    )
    record = coalesce(get(json.records(col("parsed")), 0), size_error)
    return with_cached_column(parsed_df, RECORD, record).drop("parsed")


def _with_list_positions(
    runs: DataFrame, key: str, parent_schema: StructType
) -> DataFrame:
    """Return the runs that produce rows, each with its parent ``values`` and list offset.

    For duplicate keys the last occurrence is used, so the list is the one that starts last.
    """
    record, start = col(RECORD), col("start")
    parent_values = [json.get_member(record, name) for name in parent_schema.names]
    wrapped_values = (
        when(value.isNotNull(), array(json.cast_strict(value, field.dataType))).alias(
            f"value_{i}"
        )
        for i, (value, field) in enumerate(zip(parent_values, parent_schema))
    )
    n_continued = array_size(json.elements(json.get_member(record, _CONTINUED)))
    span_columns = ["file", "unit", "part", "start", "end", "before", "after"]
    counts_df = runs.select(
        *span_columns,
        *wrapped_values,
        json.get_member(record, key).isNotNull().alias("has_key"),
        array_size(json.elements(json.get_member(record, key))).alias("n_begun"),
        when(col("is_in_list"), n_continued).alias("n_continued"),
    )
    list_start = F.max(when(col("has_key"), start)).over(_record_window())
    slice_size = when(start == list_start, col("n_begun"))
    slice_size = slice_size.when(start > list_start, col("n_continued"))
    latest_values = (
        last(f"value_{i}", ignorenulls=True).over(_record_window())[0].alias(name)
        for i, name in enumerate(parent_schema.names)
    )
    positioned_df = counts_df.withColumns(
        {"begins_list": start == list_start, "n_own": slice_size}
    ).select(
        *span_columns,
        "begins_list",
        "n_own",
        struct(*latest_values).alias("values"),
        F.sum("n_own").over(_record_window()).alias("n_elements"),
        sum_preceding(col("n_own"), unit_window("part")).alias("first"),
    )
    return positioned_df.filter(
        "n_own > 0 OR start = part AND coalesce(n_elements, 0) = 0"
    )


def _record_window() -> WindowSpec:
    return unit_window("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
