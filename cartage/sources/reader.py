"""A unified read API for all seven supported file formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StringType, StructType

from cartage import roles
from cartage.errors import Refused
from cartage.formats import (
    CORRUPT_RECORD,
    CSV,
    CUSTOM,
    CUSTOM_LINE_COLUMN,
    JSON,
    TEXT,
    Format,
    find_format,
)
from cartage.functions.columns import as_struct, named, make_unique_name
from cartage.functions.csv import BACKSLASH, Dialect
from cartage.sources.csv_files import RECORD_NUMBER, read_csv
from cartage.sources.json_files import read_json, failfast_reader
from cartage.sources.json_lists import read_list_elements
from cartage.sources.pushdown import PushdownSpec, build_pushdown_spec
from cartage.sources.ranges import FILE_PATH
from cartage.sources.records import PARSE_ERROR, decode_lines
from cartage.sources.selection import FileSet, select_files


def read(
    spark: SparkSession,
    file_format: str,
    path: str,
    *,
    name_filter: str | None = None,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    **options,
) -> DataFrame:
    """Read a file, folder or glob pattern into a DataFrame.

    See :mod:`cartage.sources.selection` for path resolution and ``name_filter``. ``where`` and
    ``columns`` are pushed down as far as the format allows; for CSV and JSON with a schema, see
    :mod:`cartage.sources.pushdown`. JSON keys that neither references are not type-checked.
    See :func:`read_files` for the other ``options``.
    """
    fmt = find_format(file_format)
    has_pushdown = columns is not None or where is not None
    has_record_schema = (
        options.get("schema") is not None and options.get("each") is None
    )
    if fmt in (CSV, JSON) and has_pushdown and has_record_schema:
        options["needs"] = build_pushdown_spec(
            spark, as_struct(options["schema"]), columns, where
        )
    df = read_files(select_files(spark, fmt, path, name_filter), fmt, **options)
    if where is not None:
        df = df.filter(where)
    return df if columns is None else df.select(*map(named, columns))


def read_files(
    files: FileSet,
    file_format: Format,
    *,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
    path_column: str | None = None,
    with_origin: bool = False,
    dialect: Dialect = BACKSLASH,
    header: bool | str = False,
    number_column: str | None = None,
    non_finite: bool = False,
    trusted: bool = False,
    expect: StructType | str | None = None,
    split_arrays: bool = True,
    lossless: bool = False,
    each: str | None = None,
    beside: StructType | str | None = None,
    needs: PushdownSpec = PushdownSpec(),
    spark_options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read an already selected file set into a DataFrame.

    No records are dropped. Where records can be malformed (CSV, JSON, and custom lines with a
    schema), the result has a ``_corrupt_record`` column with the raw text of each malformed record.

    :param schema: the schema to read with. If omitted, CSV gets string columns based on the most
        common field count (the larger on a tie), custom lines stay unparsed in ``Value``, JSON is
        inferred from all records, and Parquet and ORC schemas are merged across files. If given,
        extra JSON keys are dropped, and counted during a transfer; use ``expect`` to keep them.
        In JSON, ``NaN`` and ``Infinity`` are strings, and parse as numbers only with ``trusted``.
    :param multiline: whether a CSV or JSON record may span lines. By default this is allowed for
        CSV, and detected from the first line of each file for JSON.
    :param path_column: column to add for each row's source file, relative to the path's folder.
    :param with_origin: add a struct with each row's source file and error details.
        :func:`cartage.write` stores it only with quarantined rows.
    :param dialect: CSV. How quotes are escaped.
    :param header: CSV. ``True`` drops each file's first record. ``"names"`` drops records that
        match the column names, for folders where only some files have a header.
    :param number_column: CSV. Column to add for the 1-based record number within each file.
    :param non_finite: CSV and custom. Accept ``NaN`` and ``Infinity`` as numbers.
    :param trusted: JSON with a schema. Use Spark's native reader, which is faster and supports
        filter pushdown, but fails on a schema mismatch and ignores anything after the first value
        in a line (or in a file, with ``multiline``).
    :param expect: JSON. Keys whose types are validated; other keys are inferred as usual.
    :param split_arrays: JSON. Whether a top-level array of objects is split into records or
        treated as corrupt.
    :param lossless: JSON. Infer variants where doubles or strings would alter some values.
    :param each: JSON. The key of an array to explode into rows, in which case ``schema`` describes
        its elements. The array of a single very large record is read in parallel; see
        :func:`~cartage.sources.json_lists.read_list_elements`.
    :param beside: requires ``each``. Parent record keys to repeat in each row; others are dropped.
    :param needs: CSV and JSON. Pushdown spec used to skip parsing data the query does not need.
    :param spark_options: passed to Spark's reader for Parquet, ORC, Avro and trusted JSON.
    """
    if multiline not in (True, False, None):
        raise ValueError(f"multiline must be True, False or None, not {multiline!r}")
    schema = None if schema is None else as_struct(schema)
    if each is not None and file_format is JSON:
        df = read_list_elements(
            files, each, schema, as_struct(beside or StructType()), multiline
        )
    elif each is not None or beside is not None:
        raise Refused("bad_option", "each is for json, and beside goes with each")
    elif file_format is TEXT:
        df = files.lines()
    elif file_format is CUSTOM:
        df = _read_custom(files, schema, non_finite)
    elif file_format is CSV:
        csv_args = (multiline is not False, dialect, header)
        numbered = number_column is not None
        df = read_csv(files, schema, *csv_args, non_finite, numbered, needs.texts)
        if numbered:
            df = _rename_helper_column(df, RECORD_NUMBER, number_column)
    elif file_format is JSON and not (trusted and schema):
        expected_schema = needs.prune(schema or as_struct(expect or StructType()))
        infer = schema is None
        df = read_json(
            files,
            multiline,
            expected_schema,
            split_arrays,
            lossless,
            infer,
            needs.texts,
        )
    else:
        df = _read_natively(
            files, file_format, schema, bool(multiline), spark_options or {}
        )
        if path_column is None and not with_origin:
            return roles.clear_roles(df)
        df = roles.clear_roles(files.with_paths(df))
    return with_requested_columns(df, path_column, with_origin)


def with_requested_columns(
    df: DataFrame, path_column: str | None, with_origin: bool
) -> DataFrame:
    """Convert a format reader's helper columns into the output columns the caller requested."""
    detail = roles.detail()
    if roles.DETAIL in df.columns:
        df, detail = roles.set_role(df, CORRUPT_RECORD, roles.CORRUPT), col(
            roles.DETAIL
        )
    if with_origin:
        origin_column = make_unique_name("origin", [*df.columns, path_column or ""])
        fields = (
            detail[name].alias(name)
            for name in ("reason", "n_fields", "expected_fields")
        )
        origin = struct(col(FILE_PATH).alias("path"), *fields)
        df = roles.set_role(
            df.withColumn(origin_column, origin), origin_column, roles.ORIGIN
        )
    df = df.drop(roles.DETAIL)
    if path_column is None:
        return df.drop(FILE_PATH)
    return _rename_helper_column(df, FILE_PATH, path_column)


def _rename_helper_column(
    df: DataFrame, helper_column: str, new_name: str
) -> DataFrame:
    if new_name in df.columns:
        raise Refused("column_clash", f"the data has a column named {new_name}")
    return df.withColumnRenamed(helper_column, new_name)


def _read_custom(
    files: FileSet, schema: StructType | None, non_finite: bool
) -> DataFrame:
    if schema is None:
        return files.lines().withColumnRenamed("value", CUSTOM_LINE_COLUMN)
    if [field.dataType for field in schema] == [StringType()]:
        return files.lines().withColumnRenamed("value", schema.names[0])
    df = decode_lines(files.lines(), "value", schema, non_finite)
    return df.withColumn(roles.DETAIL, roles.detail(col(PARSE_ERROR))).drop(PARSE_ERROR)


def _read_natively(
    files: FileSet,
    file_format: Format,
    schema: StructType | None,
    multiline: bool,
    spark_options: Mapping[str, object],
) -> DataFrame:
    if schema is None and files.is_empty:
        raise Refused(
            "no_input_files", f"no {file_format.name} file matches in {files.root}"
        )
    if file_format is JSON:
        reader = failfast_reader(files.spark, schema, multiline)
    else:
        reader = files.spark.read.format(file_format.provider).option(
            "mergeSchema", True
        )
        reader = reader if schema is None else reader.schema(schema)
    return files.load(reader.options(**spark_options))
