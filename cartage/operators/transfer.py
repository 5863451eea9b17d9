"""Transfer a dataset between filesystems and object stores.

A transfer is one scan feeding one write, with no shuffle unless the caller's transformation adds
one. Rows are preserved exactly; file names and row order are not. JSON and CSV that need no
format conversion are passed through as text; see :mod:`cartage.sinks.verbatim`.
"""

import logging
import statistics
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, concat, lit
from pyspark.sql.types import StringType, StructType

from cartage import roles
from cartage.errors import Refused
from cartage.formats import CORRUPT_RECORD, CSV, CUSTOM, JSON, TEXT, Format, find_format
from cartage.functions.columns import as_struct, named, make_unique_name
from cartage.functions.csv import BACKSLASH
from cartage.functions.text import truncate_for_preview, has_line_break
from cartage.operators.inspection import PREVIEW_ROWS, preview, preview_from_strings
from cartage.session import parsing_settings
from cartage.sinks.checks import check_destination, check_inputs_not_overwritten
from cartage.sinks.csv_ranges import CsvRangeOutput
from cartage.sinks.outputs import Output
from cartage.sinks.single_file import write_sorted_file
from cartage.sinks.staging import renames_are_cheap
from cartage.sinks.verbatim import CsvLinesOutput, CsvRecordsOutput, JsonLinesOutput
from cartage.sinks.writer import WriteReport, commit, get_staging_target, write
from cartage.sources.csv_files import UnsplitCsv, headerless_schema
from cartage.sources.json_units import read_json_units
from cartage.sources.reader import read, read_files
from cartage.sources.selection import FileSet, select_files, whole_text_limit
from cartage.sources.storage import Location, is_within
from cartage.sources.store import ObjectStore, check_bucket_name, tasks_can_open

log = logging.getLogger(__name__)

Transformation = Callable[[DataFrame], DataFrame]

# Source schema, preview rows and write report.
_CopyResult = tuple[StructType, list[Row], WriteReport]

# Number of records sampled to estimate the CSV column count.
_WIDTH_SAMPLE_RECORDS = 200


@dataclass(frozen=True)
class TransferReport:
    """Summary of a transfer: the source schema, a row preview and the write result."""

    source: str
    destination: str
    schema: StructType
    preview: Sequence[Row]
    result: WriteReport

    def __str__(self) -> str:
        summary = f"{self.result.outcome}: {self.result.rows_written} rows"
        if self.result.rows_carried:
            summary += f", {self.result.rows_carried} of them corrupt records"
        if self.result.rows_rejected:
            summary += f"; {self.result.rows_rejected} more set aside"
        if self.result.rows_trimmed:
            summary += (
                f"; {self.result.rows_trimmed} had keys that the schema leaves out"
            )
        if self.result.version:
            summary += f"\nthis is version {self.result.version}"
        if self.result.displaced:
            summary += f"\nthe old data is kept in {self.result.displaced}"
        route = f"{self.source} -> {self.destination}"
        return "\n".join(
            [self.schema.treeString(), *self._preview_lines(), route, summary]
        )

    def _preview_lines(self) -> list[str]:
        if not self.preview:
            return []
        escapes = str.maketrans({"\n": r"\n", "\r": r"\r", "\t": r"\t"})
        table = [
            self.schema.names,
            *([c.translate(escapes) for c in r] for r in self.preview),
        ]
        widths = [max(map(len, column)) for column in zip(*table)]
        return [" | ".join(map(str.ljust, row, widths)).rstrip() for row in table] + [
            ""
        ]


def transfer(
    spark: SparkSession,
    file_format: str,
    source: str,
    destination: str,
    multiline: bool | None = None,
    *,
    write_format: str | None = None,
    transform: Transformation | None = None,
    store: ObjectStore | None = None,
    create_bucket: bool = False,
    allow_empty: bool = False,
    name_filter: str | None = None,
    preview_rows: int = PREVIEW_ROWS,
    read_options: Mapping[str, object] | None = None,
    **write_options,
) -> TransferReport:
    """Read the dataset at ``source`` and overwrite ``destination`` with its rows.

    Each location may be a path on any Hadoop filesystem or an ``s3a://`` prefix. A request that
    is invalid or would destroy its own source raises :class:`~cartage.Refused` before anything
    is modified.

    :param multiline: whether a CSV or JSON record may span lines; auto-detected for JSON if unset.
    :param write_format: the output format; defaults to the input format.
    :param transform: a DataFrame transformation applied between the read and the write.
        Corrupt records bypass it.
    :param store: the endpoint and credentials for ``s3a://``, if not configured on the session.
    :param create_bucket: create the destination bucket if it does not exist.
    :param allow_empty: proceed even if no files match. Off by default because specifying the
        wrong format also matches no files and would empty the destination.
    :param preview_rows: the number of rows shown in the report; 0 skips reading them.
    :param read_options: see :func:`cartage.sources.reader.read_files`.
    :param write_options: options for :func:`cartage.write`, such as ``mode`` and ``backup_to``.
    """
    input_format = find_format(file_format)
    output_format = input_format if write_format is None else find_format(write_format)
    if store is not None:
        store.connect(spark)
    files = select_files(spark, input_format, source, name_filter)
    target = Location(spark, destination)
    needs_bucket = create_bucket and target.bucket_is_missing()
    if needs_bucket:
        check_bucket_name(target.bucket)
    target_within_source = not needs_bucket and _check_path_overlap(files, target)
    if files.is_empty and not allow_empty:
        raise Refused("no_input_files", f"no {input_format.name} file at {source}")

    def prepare_target(rows: DataFrame) -> None:
        if needs_bucket and target.bucket_is_missing():
            (store or ObjectStore()).create_bucket(spark, target.bucket)
        elif target_within_source:
            check_inputs_not_overwritten(rows, target)

    options = {"multiline": multiline, **(read_options or {})}
    job = _CopyJob(files, target, options, write_options, preview_rows, prepare_target)
    is_plain_copy = input_format is output_format and transform is None
    with parsing_settings(spark):
        if is_plain_copy and input_format is JSON and job.can_pass_json_on():
            schema, preview_data, result = job.json_as_text()
        elif is_plain_copy and input_format is CSV and job.can_pass_csv_on():
            schema, preview_data, result = job.csv_as_text()
        else:
            schema, preview_data, result = job.decoded(
                input_format, output_format, transform
            )
    if (
        input_format is JSON
        and multiline is not None
        and (result.rows_carried or result.rows_rejected)
    ):
        log.warning(
            "some JSON was unreadable; check that multiline=%s suits it", multiline
        )
    report = TransferReport(source, destination, schema, preview_data, result)
    log.info("%s", report)
    return report


@dataclass(frozen=True)
class _CopyJob:
    """Strategies for copying ``files`` to ``target``, both already validated."""

    files: FileSet
    target: Location
    read_options: Mapping[str, object]
    write_options: Mapping[str, object]
    preview_rows: int
    before_writing: Callable[[DataFrame], None]

    def decoded(
        self,
        input_format: Format,
        output_format: Format,
        transform: Transformation | None,
    ) -> _CopyResult:
        has_schema = self.read_options.get("schema") is not None
        is_plain_lines = (
            input_format is TEXT or input_format is CUSTOM and not has_schema
        )
        may_reject = not is_plain_lines and (
            input_format in (CSV, JSON) or CUSTOM in (input_format, output_format)
        )
        options = {
            "lossless": input_format is output_format and transform is None,
            **self.read_options,
        }
        source_df = read_files(
            self.files, input_format, with_origin=may_reject, **options
        )
        data_df = source_df.drop(
            *filter(None, [roles.find_column_by_role(source_df, roles.ORIGIN)])
        )
        preview_data = (
            preview(data_df, self.preview_rows).collect() if self.preview_rows else []
        )
        output_df = (
            source_df
            if transform is None
            else _transform_preserving_corrupt(source_df, transform)
        )
        self.before_writing(source_df)
        result = write(
            output_df, output_format.name, self.target.uri, **self.write_options
        )
        return data_df.schema, preview_data, result

    def _is_plain_overwrite(self, *extra_options: str) -> bool:
        supported = {
            "multiline",
            "mode",
            "backup_to",
            "staged",
            "versioned",
            "keep_replaced",
            *extra_options,
        }
        options = {**self.read_options, **self.write_options}
        all_supported = all(
            name in supported or value is None for name, value in options.items()
        )
        is_overwrite = options.get("mode", "overwrite") == "overwrite"
        return all_supported and is_overwrite and not self.files.has_folder_columns

    def can_pass_json_on(self) -> bool:
        return self._is_plain_overwrite("expect", "split_arrays", "lossless")

    def can_pass_csv_on(self) -> bool:
        fields = as_struct(self.read_options.get("schema") or StructType())
        all_strings = all(isinstance(field.dataType, StringType) for field in fields)
        return all_strings and self._is_plain_overwrite("schema", "rejects_to")

    @cached_property
    def _renames_a_draft(self) -> bool:
        staged, versioned = map(self.write_options.get, ("staged", "versioned"))
        return staged or (
            renames_are_cheap(self.target)
            and get_staging_target(self.target, staged=staged, versioned=versioned)
            is not None
        )

    def _may_copy_ranges(self) -> bool:
        may_be_large = self.files.longest_text > whole_text_limit(self.files.spark)
        return may_be_large and tasks_can_open(self.target)

    def json_as_text(self) -> _CopyResult:
        expected_schema = as_struct(self.read_options.get("expect") or StructType())
        split_arrays = self.read_options.get("split_arrays", True)
        units = read_json_units(
            self.files, self.read_options["multiline"], split_arrays, expected_schema
        )
        output = JsonLinesOutput(
            units, expected_schema, split_arrays, n_shown=self.preview_rows
        )
        self.before_writing(output.df)
        result = commit(output, self.target, **self.write_options)
        schema = output.schema()

        preview_data = output.first_cells(result.rows_written)
        # Use placeholders for the remaining records, which are too large to parse for a preview.
        n_oversized = min(self.preview_rows, result.rows_written) - len(preview_data)
        preview_data += [dict.fromkeys(schema.names, "...")] * n_oversized
        return schema, preview_from_strings(schema.names, preview_data), result

    def csv_as_text(self) -> _CopyResult:
        multiline = self.read_options["multiline"] is not False
        raw_csv = UnsplitCsv.of(self.files, multiline, self._may_copy_ranges())
        sample_rows = raw_csv.first(
            max(_WIDTH_SAMPLE_RECORDS, self.preview_rows), *_csv_preview_columns()
        )
        self.before_writing(raw_csv.records)

        def copy_csv(
            source: UnsplitCsv, schema: StructType, **commit_options
        ) -> _CopyResult:
            output = self._csv_output(source, schema, sample_rows)
            result = commit(output, self.target, **self.write_options, **commit_options)
            preview_data = (
                dict(zip(schema.names, cells))
                | {CORRUPT_RECORD: None if len(cells) == len(schema) else text}
                for cells, text, _ in sample_rows[: self.preview_rows]
            )
            report_schema = StructType([*schema]).add(CORRUPT_RECORD, StringType())
            return (
                report_schema,
                preview_from_strings(report_schema.names, preview_data),
                result,
            )

        if schema := self.read_options.get("schema"):
            return copy_csv(raw_csv, as_struct(schema))
        # Estimating the column count saves a scan. The write confirms it or is retried with the
        # actual count. This requires staging so that readers never see unconfirmed output.
        if (
            sample_rows
            and self._renames_a_draft
            and not self.write_options.get("backup_to")
        ):
            with suppress(_AmbiguousWidthError):
                estimated_width = statistics.mode(
                    len(cells) for cells, *_ in sample_rows
                )
                return copy_csv(
                    raw_csv, headerless_schema(estimated_width), confirm=_confirm_width
                )
        indexed_csv = raw_csv.indexed()
        return copy_csv(indexed_csv, headerless_schema(indexed_csv.usual_width()))

    def _csv_output(
        self, source: UnsplitCsv, schema: StructType, first: list[Row]
    ) -> Output:
        if self._renames_a_draft:
            output = CsvRecordsOutput(source.records, len(schema))
        else:
            has_irregular_rows = any(
                len(cells) != len(schema) or has_break for cells, _, has_break in first
            )
            output = CsvLinesOutput(
                source.records,
                schema,
                has_irregular_rows,
                finishes=source.large is None,
            )
        if source.large is None:
            return output
        return CsvRangeOutput(output, source.large, source.spans, len(schema))


@cache
def _csv_preview_columns() -> tuple[Column, Column, Column]:
    """Return columns for a record's truncated values, truncated raw text and line-break flag."""
    fields = BACKSLASH.raw_fields(col("value"))
    cells = F.transform(
        fields, lambda field: truncate_for_preview(BACKSLASH.value(field))
    )
    return cells, truncate_for_preview(col("value")), has_line_break(col("value"))


def export_file(
    spark: SparkSession,
    file_format: str,
    source: str,
    path: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    **read_options,
) -> WriteReport:
    """Export the given ``columns`` of a dataset to ``path`` as one sorted CSV file with a header.

    See :func:`~cartage.sinks.single_file.write_sorted_file`. The output cannot represent corrupt
    records, so the export fails if there are any.
    """
    df = read(spark, file_format, source, **read_options)
    if corrupt_column := roles.find_column_by_role(df, roles.CORRUPT):
        error_message = concat(
            lit("unreadable record: "), truncate_for_preview(named(corrupt_column))
        )
        df = df.filter(
            assert_true(named(corrupt_column).isNull(), error_message).isNull()
        )
    return write_sorted_file(df.select(*map(named, columns)), path, order_by)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that a CSV, JSON or custom-format transfer quarantined in ``folder``.

    Each row has the source file ``path``, the raw ``record``, ``n_fields`` and
    ``expected_fields`` (for CSV), and the rejection ``reason``.
    """
    rejected_df = read(spark, "parquet", folder)
    record, origin = map(named, rejected_df.columns[-2:])
    return rejected_df.select(
        origin["path"].alias("path"),
        record.alias("record"),
        *(
            origin[name].alias(name)
            for name in ("n_fields", "expected_fields", "reason")
        ),
    )


class _AmbiguousWidthError(Exception):
    """At most half of the records match the estimated column count; another may be more common."""


def _confirm_width(n_rows: int, n_rejected: int) -> None:
    if 2 * n_rejected >= n_rows > 0:
        raise _AmbiguousWidthError


def _check_path_overlap(files: FileSet, destination: Location) -> bool:
    """Return whether the destination is inside the source root; raise if it is or contains it."""
    check_destination(destination)
    uri_pairs = [
        (files.root.uri, destination.uri),
        (files.root.real_uri(), destination.real_uri()),
    ]
    if any(is_within(source, target) for source, target in uri_pairs):
        raise Refused("destroys_source", f"{destination} is or contains {files.root}")
    return any(is_within(target, source) for source, target in uri_pairs)


def _transform_preserving_corrupt(
    rows: DataFrame, transform: Transformation
) -> DataFrame:
    """Transform only valid rows, so corrupt records are not dropped or treated as all-null rows."""
    corrupt_column, origin_column = (
        roles.find_column_by_role(rows, role) for role in (roles.CORRUPT, roles.ORIGIN)
    )
    data_df = rows.drop(*filter(None, [origin_column]))
    if corrupt_column is None:
        return transform(data_df)
    is_corrupt = named(corrupt_column).isNotNull()
    transformed_df = transform(data_df.filter(~is_corrupt).drop(corrupt_column))
    role_columns = {
        make_unique_name(CORRUPT_RECORD, transformed_df.columns): (
            corrupt_column,
            roles.CORRUPT,
        )
    }
    if origin_column is not None:
        role_columns[make_unique_name("origin", transformed_df.columns)] = (
            origin_column,
            roles.ORIGIN,
        )
    corrupt_df = rows.filter(is_corrupt).select(
        *(
            named(old_name).alias(new_name)
            for new_name, (old_name, _) in role_columns.items()
        )
    )
    combined_df = transformed_df.unionByName(corrupt_df, allowMissingColumns=True)
    for name, (_, role) in role_columns.items():
        combined_df = roles.set_role(combined_df, name, role)
    return combined_df
