"""Write rows to a folder, independently of how that folder is committed to the destination."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import BinaryType, StringType, StructType

from cartage import roles
from cartage.errors import Refused
from cartage.formats import (
    CSV,
    CUSTOM,
    JSON,
    MICROSECOND_TIMESTAMP_OPTIONS,
    TEXT,
    Format,
)
from cartage.functions import delimited
from cartage.functions.columns import (
    temp_column_name,
    is_nested,
    named,
    quoted,
    make_unique_name,
)
from cartage.functions.paths import file_group, in_file_groups
from cartage.functions.text import BYTE_ORDER_MARK
from cartage.session import CASE_SENSITIVE_CONF, settings
from cartage.sources.storage import Location

_FILE_GROUP = temp_column_name("file_group")
_IS_TRIMMED = temp_column_name("is_trimmed")

# The low bits of monotonically_increasing_id, which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1

FORMAT_OPTIONS = {
    CSV: {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "lineSep": "\n",
        **MICROSECOND_TIMESTAMP_OPTIONS,
    },
    JSON: {"ignoreNullFields": True, **MICROSECOND_TIMESTAMP_OPTIONS},
}


class WriteCounts(NamedTuple):
    """Row counts: total, rejected, passed through as corrupt, and written with keys dropped."""

    rows: int
    rejected: int = 0
    carried: int = 0
    trimmed: int = 0


class Output(ABC):
    """Base class for writing rows to a folder. ``df`` reads their source files."""

    df: DataFrame

    @abstractmethod
    def save(self, folder: Location, mode: str) -> WriteCounts:
        """Write the valid rows, counting all input rows in the same pass."""

    def rejected_rows(self) -> DataFrame:
        """Return the rows rejected by :meth:`save`."""
        return self.df.limit(0)

    def close(self) -> None:
        """Clean up any temporary files."""


def _format_rejects(df: DataFrame) -> DataFrame:
    """Clear role metadata and give the corrupt record column a name all Parquet readers accept."""
    corrupt_col = roles.find_column_by_role(df, roles.CORRUPT)
    df = roles.clear_roles(df)
    if corrupt_col is None:
        return df
    with settings(df.sparkSession, CASE_SENSITIVE_CONF):
        return df.withColumnRenamed(
            corrupt_col, make_unique_name("corrupt_record", df.columns)
        )


class TableOutput(Output):
    """Output that splits a DataFrame into rows the format can represent and rejected rows."""

    def __init__(
        self,
        df: DataFrame,
        file_format: Format,
        partition_by: Sequence[str],
        strict: bool,
        may_carry: bool,
        spark_options: Mapping[str, object],
    ):
        self.df = df
        self.file_format = file_format
        self.partition_by = partition_by
        corrupt_col, self.origin = (
            roles.find_column_by_role(df, r) for r in (roles.CORRUPT, roles.ORIGIN)
        )
        self.carrier = corrupt_col if may_carry and file_format is JSON else None
        excluded_cols = {*partition_by, self.origin, corrupt_col} - {self.carrier}
        data_schema = StructType(
            [field for field in df.schema if field.name not in excluded_cols]
        )
        check_columns(file_format, data_schema)

        self.columns: list[Column | str] = list(map(quoted, data_schema.names))
        self.faults = (
            [] if corrupt_col == self.carrier else [named(corrupt_col).isNotNull()]
        )
        if file_format is CUSTOM and not _is_single_string_column(data_schema):
            line = delimited.encode(data_schema)
            self.columns = [line.alias("_line")]
            if strict:
                self.faults.append(
                    ~delimited.is_round_trip_safe(line, len(data_schema))
                )
        elif len(data_schema) == len(df.columns):
            self.columns = ["*"]
        self.groups_with_rejects: list[int] = []
        self.options = dict(FORMAT_OPTIONS.get(file_format, {}))
        if file_format is CSV and len(data_schema) == 1:
            # A single unquoted empty field would produce a blank line, which readers skip.
            self.options["quoteAll"] = True
        self.options |= spark_options

    def _path(self) -> Column:
        return lit("") if self.origin is None else named(self.origin)["path"]

    def _counted(self, observation: Observation) -> DataFrame:
        """Return the valid rows, observing only the metrics that apply to this DataFrame."""
        temp_cols, metric_exprs = {}, ["count(*) AS rows"]
        if self.faults:
            temp_cols[_FILE_GROUP] = when(
                reduce(or_, self.faults), file_group(self._path())
            )
            metric_exprs += (
                f"count({_FILE_GROUP}) AS rejected",
                f"collect_set({_FILE_GROUP}) AS groups",
            )
        if self.carrier is not None:
            metric_exprs.append(f"count({quoted(self.carrier)}) AS carried")
        if self.origin is not None:
            temp_cols[_IS_TRIMMED] = named(self.origin)["reason"] == roles.OTHER_KEYS
            metric_exprs.append(f"count_if({_IS_TRIMMED}) AS trimmed")
        aliased_cols = (column.alias(name) for name, column in temp_cols.items())
        df = self.df.select(
            *self.columns, *map(named, self.partition_by), *aliased_cols
        )
        df = df.observe(observation, *map(expr, metric_exprs))
        if self.faults:
            df = df.filter(f"{_FILE_GROUP} IS NULL")
        return df.drop(*temp_cols) if temp_cols else df

    def save(self, folder: Location, mode: str) -> WriteCounts:
        observation = Observation()
        with settings(self.df.sparkSession, CASE_SENSITIVE_CONF):
            valid_df = self._counted(observation)
            if self.file_format in (TEXT, CUSTOM) and not self.partition_by:
                valid_df = _preserve_leading_bom(valid_df)
            overwrite_mode = "dynamic" if mode == "overwrite_partitions" else "static"
            (
                valid_df.write.format(self.file_format.provider)
                .options(**self.options, partitionOverwriteMode=overwrite_mode)
                .partitionBy(*self.partition_by)
                .mode(mode if mode == "append" else "overwrite")
                .save(folder.uri)
            )
        metrics = observation.get
        self.groups_with_rejects = list(metrics.pop("groups", []))
        return WriteCounts(**metrics)

    def rejected_rows(self) -> DataFrame:
        """Return rejected rows, using their origin to avoid rescanning files with no rejects."""
        with settings(self.df.sparkSession, CASE_SENSITIVE_CONF):
            if not self.groups_with_rejects:
                return _format_rejects(self.df.limit(0))
            group_has_rejects = in_file_groups(self._path(), self.groups_with_rejects)
            return _format_rejects(
                self.df.filter(group_has_rejects & reduce(or_, self.faults))
            )


def _preserve_leading_bom(lines_df: DataFrame) -> DataFrame:
    """Double a leading BOM (U+FEFF) on each partition's first line, since readers strip one."""
    line = quoted(lines_df.columns[0])
    bom = f"'{BYTE_ORDER_MARK}'"
    is_first = f"monotonically_increasing_id() & {_ROW_INDEX_MASK} = 0"
    value_expr = (
        f"if({is_first} AND startswith({line}, {bom}), {bom} || {line}, {line})"
    )
    return lines_df.selectExpr(f"{value_expr} AS value")


def _is_single_string_column(schema: StructType) -> bool:
    return len(schema) == 1 and isinstance(schema[0].dataType, StringType)


def check_columns(file_format: Format, schema: StructType) -> None:
    if file_format is TEXT and not _is_single_string_column(schema):
        raise Refused(
            "unsupported_columns", f"text needs one string column, not {schema.names}"
        )
    if file_format is CSV:
        for field in schema:
            if is_nested(field.dataType) or isinstance(field.dataType, BinaryType):
                type_name = field.dataType.simpleString()
                raise Refused(
                    "unsupported_columns", f"CSV cannot hold {field.name} ({type_name})"
                )
