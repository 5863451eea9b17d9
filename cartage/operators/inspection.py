"""Inspect a dataset before a transfer: tabulate its schema and preview its rows."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from cartage.formats import JSON
from cartage.functions.columns import is_nested, quoted
from cartage.functions.text import CELL_WIDTH
from cartage.sources.json_files import infer_record_shapes
from cartage.sources.json_schema import describe_shapes
from cartage.sources.json_units import JsonUnits, read_json_units, units_of_texts
from cartage.sources.selection import select_files

PREVIEW_ROWS = 20


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Flatten a schema to one row per field: ``field_path``, ``data_type`` and ``nullable``.

    Nested paths are dot-separated, with ``[]`` for array elements, as in ``users[].userId``.
    """
    rows = [
        row
        for field in schema
        for row in _iter_field_paths(field.name, field.dataType, field.nullable)
    ]
    columns = list(zip(*rows)) or [[], [], []]
    table = pa.table(columns, names=["field_path", "data_type", "nullable"])
    return spark.createDataFrame(
        table, "field_path string, data_type string, nullable boolean"
    )


def _iter_field_paths(
    path: str, data_type: DataType, nullable: bool
) -> Iterator[tuple[str, str, bool]]:
    if isinstance(data_type, StructType):
        yield path, "struct", nullable
        for field in data_type:
            yield from _iter_field_paths(
                f"{path}.{field.name}", field.dataType, field.nullable
            )
    elif isinstance(data_type, ArrayType):
        yield path, "array", nullable
        yield from _iter_field_paths(
            f"{path}[]", data_type.elementType, data_type.containsNull
        )
    elif isinstance(data_type, MapType):
        yield path, "map", nullable
        yield from _iter_field_paths(
            f"{path}{{}}", data_type.valueType, data_type.valueContainsNull
        )
    else:
        yield path, data_type.simpleString(), nullable


def describe_json(files: DataFrame) -> DataFrame:
    """Infer a schema from all JSON records in ``content``, in :func:`schema_table` format."""
    units = units_of_texts(files.select(col("content").alias("value")))
    return describe_shapes(infer_record_shapes(JsonUnits(units)))


def describe_json_files(
    spark: SparkSession,
    path: str,
    multiline: bool | None = None,
    name_filter: str | None = None,
) -> DataFrame:
    """Like :func:`describe_json`, but for the files at ``path``, which may be of any size."""
    units = read_json_units(select_files(spark, JSON, path, name_filter), multiline)
    return describe_shapes(infer_record_shapes(units))


def preview_from_strings(
    names: Sequence[str], rows: Iterable[Mapping[str, str | None]]
) -> list[Row]:
    """Build rows in :func:`preview` format from the leading characters of each cell."""

    def format_cell(text: str | None) -> str:
        if text is None:
            return "null"
        return text if len(text) <= CELL_WIDTH else f"{text[: CELL_WIDTH - 3]}..."

    return [
        Row(*names)(*(format_cell(row.get(name)) for name in names)) for row in rows
    ]


def preview(
    df: DataFrame,
    num_rows: int = PREVIEW_ROWS,
    order_by: Sequence[Column | str] = (),
    width: int = CELL_WIDTH,
) -> DataFrame:
    """Return the first ``num_rows`` rows as strings, truncating long cells.

    Without ``order_by``, the rows are arbitrary and only as many files as needed are opened.
    With ``order_by``, the result is a top-k numbered by ``row_no``: each task keeps its own top
    rows, which avoids a full sort.
    """
    positional_names = [f"_{position}" for position in range(len(df.columns))]
    cell_exprs = [
        f"{_preview_cell_sql(name, field.dataType, width)} AS {quoted(field.name)}"
        for name, field in zip(positional_names, df.schema)
    ]
    if not order_by:
        return df.toDF(*positional_names).selectExpr(*cell_exprs).limit(num_rows)
    # A top-k produces a single sorted partition, so the IDs are consecutive from 0.
    row_no = (monotonically_increasing_id() + 1).cast("int")
    numbered_df = (
        df.orderBy(*order_by)
        .limit(num_rows)
        .select(row_no, "*")
        .toDF("row_no", *positional_names)
    )
    return numbered_df.selectExpr("row_no", *cell_exprs)


def _preview_cell_sql(column: str, data_type: DataType, width: int) -> str:
    """Return the SQL for a preview cell; building many small Column expressions is slow."""
    to_string_func = "hex" if isinstance(data_type, BinaryType) else "string"
    text = f"{'to_json' if is_nested(data_type) else to_string_func}({column})"
    truncated = f"concat(left({text}, {width - 3}), '...')"
    return f"coalesce(if(length({text}) > {width}, {truncated}, {text}), 'null')"
