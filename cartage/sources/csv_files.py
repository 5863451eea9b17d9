"""Read CSV files without padding, truncating or trimming records."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    mode,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cartage import roles
from cartage.functions.columns import (
    all_of,
    temp_column_name,
    named,
    with_cached_column,
)
from cartage.functions.csv import BACKSLASH, SPREADSHEET, Dialect
from cartage.functions.text import is_blank, strip_bom
from cartage.session import materialize
from cartage.sources import csv_index
from cartage.sources.ranges import FILE_PATH, LargeFiles
from cartage.sources.records import PARSE_ERROR, FIELDS, WRONG_WIDTH, cast_fields
from cartage.sources.selection import FileSet, exceeds_size_limit, whole_text_limit

# Rejection reasons for records with the wrong field count.
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"

# A record's 1-based position in its file.
RECORD_NUMBER = temp_column_name("record_no")


def headerless_schema(n_fields: int) -> StructType:
    """Return the schema for headerless CSV: string columns ``_c0``, ``_c1`` and so on."""
    return StructType(
        [StructField(f"_c{position}", StringType()) for position in range(n_fields)]
    )


def read_csv(
    files: FileSet,
    schema: StructType | None,
    multiline: bool,
    dialect: Dialect,
    header: bool | str,
    allow_non_finite: bool,
    with_record_numbers: bool = False,
    required_substrings: Sequence[str] = (),
) -> DataFrame:
    """Read CSV ``files`` into a DataFrame; see :func:`cartage.read` for the options.

    Records that cannot contain all ``required_substrings`` are filtered out before parsing.
    """
    if header not in (True, False, "names"):
        raise ValueError(f"header must be True, False or 'names', not {header!r}")
    records_df = read_csv_records(
        files, multiline, dialect, header is True, with_record_numbers
    )
    if schema is None:
        schema = headerless_schema(usual_width(records_df, dialect))
    for text in required_substrings:
        unquoted_record, unquoted_text = map(_strip_quoting, (col("value"), lit(text)))
        records_df = records_df.filter(unquoted_record.contains(unquoted_text))
    return parse_csv_records(
        records_df, schema, dialect, allow_non_finite, header == "names"
    )


def read_csv_records(
    files: FileSet,
    multiline: bool,
    dialect: Dialect,
    skip_header: bool = False,
    with_record_numbers: bool = False,
) -> DataFrame:
    """Read raw records into ``value``, with file columns and optionally ``RECORD_NUMBER``.

    In multiline mode, small files are split in memory and large files by byte range.
    """
    if not multiline:
        if skip_header or with_record_numbers:
            raise ValueError("header=True and record numbers need multiline")
        return files.lines().filter(~is_blank(col("value")))
    size_limit = whole_text_limit(files.spark)
    texts_df = files.whole_texts()
    large_files = files.large_files(texts_df, size_limit)
    metadata_cols = [named(name) for name in texts_df.columns if name != "value"]

    def explode_batches(
        df: DataFrame, file_cols: list, records: Column, offset: Column
    ) -> DataFrame:
        if not with_record_numbers:
            return df.select(*file_cols, explode(records).alias("value"))
        pos_col = temp_column_name("place")
        first_number = (offset.cast("long") + 1).alias(RECORD_NUMBER)
        exploded_df = df.select(
            *file_cols, first_number, posexplode(records).alias(pos_col, "value")
        )
        return exploded_df.withColumn(
            RECORD_NUMBER, col(RECORD_NUMBER) + col(pos_col)
        ).drop(pos_col)

    file_records = dialect.split_records(strip_bom(col("value")))
    if skip_header:
        file_records = F.filter(file_records, lambda _, index: index > 0)
    if large_files is None:
        return explode_batches(texts_df, metadata_cols, file_records, lit(0))
    batches_df = csv_index.read_record_batches(
        large_files, dialect == SPREADSHEET, skip_header, with_record_numbers
    )
    large_records_df = explode_batches(
        batches_df, ["file.*"], col("records"), col("before")
    )
    return explode_batches(
        texts_df.filter(~exceeds_size_limit(size_limit)),
        metadata_cols,
        file_records,
        lit(0),
    ).unionByName(large_records_df)


@dataclass(frozen=True)
class UnsplitCsv:
    """Unparsed CSV in Spark's dialect, used for pass-through copies.

    Spark reads ``records``. Tasks read ``large`` files directly, using the ranges in ``spans``.
    """

    records: DataFrame
    large: LargeFiles | None = None
    spans: DataFrame | None = None

    @classmethod
    def of(cls, files: FileSet, multiline: bool, by_range: bool) -> "UnsplitCsv":
        if not (multiline and by_range):
            return cls(read_csv_records(files, multiline, BACKSLASH))
        size_limit = whole_text_limit(files.spark)
        texts_df = files.whole_texts()
        if (large_files := files.large_files(texts_df, size_limit)) is None:
            return cls(texts_df.select(FILE_PATH, _explode_records()))
        records_df = texts_df.filter(~exceeds_size_limit(size_limit)).select(
            FILE_PATH, _explode_records()
        )
        return cls(
            records_df,
            large_files,
            csv_index.compute_record_spans(large_files).select("file", "start", "end"),
        )

    def indexed(self) -> "UnsplitCsv":
        """Return this source with its spans materialized for reuse across passes."""
        if self.large is None:
            return self
        return replace(self, spans=materialize(self.spans, "csv-index"))

    def first(self, limit: int, *columns: Column) -> list[Row]:
        """Collect ``columns`` for up to ``limit`` records, whose raw text is in ``value``."""
        rows = []
        if self.large is not None:
            rows = (
                csv_index.read_first_records(self.large, limit)
                .select(*columns)
                .collect()
            )
        if len(rows) < limit:
            rows += self.records.select(*columns).take(limit - len(rows))
        return rows

    def usual_width(self) -> int:
        """Return the most common field count across all files; see :func:`usual_width`."""
        if self.large is None:
            return usual_width(self.records, BACKSLASH)
        small_counts_df = self.records.select(BACKSLASH.width(col("value")), lit(1))
        counts_df = csv_index.count_records_by_width(self.large, self.spans).union(
            small_counts_df
        )
        totals_df = counts_df.groupBy("width").agg(expr("sum(count) AS count"))
        return (totals_df.orderBy("count", "width", ascending=False).first() or [1])[0]


@cache
def _explode_records() -> Column:
    return explode(BACKSLASH.split_records(strip_bom(col("value")))).alias("value")


def parse_csv_records(
    records_df: DataFrame,
    schema: StructType,
    dialect: Dialect = BACKSLASH,
    allow_non_finite: bool = False,
    drop_headers: bool = False,
) -> DataFrame:
    """Split ``value`` into fields and cast them to ``schema``, optionally dropping header rows."""
    records_df = with_cached_column(
        records_df, FIELDS, dialect.raw_fields(col("value"))
    )
    if drop_headers:
        records_df = records_df.filter(~_is_header_record(schema, dialect))
    records_df = records_df.withColumn(roles.DETAIL, size(FIELDS))
    parsed_df = cast_fields(
        records_df, "value", schema, allow_non_finite, partial(_field, dialect)
    )
    n_fields = col(roles.DETAIL)
    width_error = when(n_fields < len(schema), TOO_FEW_FIELDS).otherwise(
        TOO_MANY_FIELDS
    )
    reason = when(col(PARSE_ERROR) == WRONG_WIDTH, width_error).otherwise(
        col(PARSE_ERROR)
    )
    return parsed_df.withColumn(
        roles.DETAIL, roles.detail(reason, n_fields, len(schema))
    ).drop(PARSE_ERROR)


@cache
def _field(dialect: Dialect, position: int) -> Column:
    return dialect.value(get(FIELDS, position))


def usual_width(records_df: DataFrame, dialect: Dialect) -> int:
    """Return the most common field count across all records, choosing the largest on a tie."""
    n_fields = dialect.width(col("value"))
    return records_df.agg(mode(-n_fields, deterministic=True) * -1).first()[0] or 1


def _strip_quoting(text: Column) -> Column:
    return F.replace(F.replace(text, lit('"')), lit("\\"))


def _is_header_record(schema: StructType, dialect: Dialect) -> Column:
    """Check whether a record starts with the column names, ignoring case and underscores."""
    return all_of(
        lower(F.replace(_field(dialect, position), lit("_"))).eqNullSafe(
            name.replace("_", "").lower()
        )
        for position, name in enumerate(schema.names)
    )
