"""Pass-through outputs for JSON-to-JSON and CSV-to-CSV copies.

Validating a record and writing its raw text preserves every digit, escape sequence and key, and
is much cheaper than deserializing and reserializing it.
"""

import codecs
import hashlib
import json as python_json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from cartage.formats import CORRUPT_RECORD, CSV, JSON
from cartage.functions import json, json_text
from cartage.functions.columns import with_cached_column
from cartage.functions.csv import BACKSLASH
from cartage.functions.paths import file_group, in_file_groups
from cartage.functions.text import truncate_for_preview, has_line_break
from cartage.session import CASE_SENSITIVE_CONF, settings
from cartage.sinks.outputs import WriteCounts, Output, TableOutput
from cartage.sinks.staging import renames_are_cheap
from cartage.sources.csv_files import TOO_FEW_FIELDS, TOO_MANY_FIELDS, parse_csv_records
from cartage.sources.json_index import iter_part_blocks
from cartage.sources.json_schema import MAX_FIELDS, ShapeObserver
from cartage.sources.json_units import JsonUnits
from cartage.sources.ranges import FILE_PATH, SourceFile
from cartage.sources.reader import with_requested_columns
from cartage.sources.storage import Location, WorkFolder, escape_glob
from cartage.sources.store import task_filesystem

# Prefix of the lines that wrap corrupt records found by the current copy. No other line has it.
CORRUPT_RECORD_PREFIX = f'{{"{CORRUPT_RECORD}":'

_SUCCESS = "_SUCCESS"

# A JSON record's raw text and its parsed variant, which is null if the text is corrupt.
_UNIT = "struct(value, record)"

# Stops Spark from writing _SUCCESS to a folder that will receive more files.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

# Spark's text writer always uses .txt. The CSV writer accepts a custom extension, and writes lines
# unchanged if all its special characters are set to one that never appears in the data.
_VERBATIM_CSV_OPTIONS = {
    **dict.fromkeys(("sep", "quote", "escape", "comment"), "\r"),
    **dict.fromkeys(("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"), False),
    "lineSep": "\n",
}

# The characters that Spark escapes in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_success_marker(folder: Location) -> None:
    if not (folder / _SUCCESS).exists():
        (folder / _SUCCESS).create_note("")


class JsonLinesOutput(Output):
    """Writes records as JSON Lines, dropping null members and passing corrupt units through.

    A single pass validates the units, writes their text, observes their shapes for schema
    inference and collects the first few for a preview. A record too large to hold in memory is
    streamed from its source file to a separate output file.

    :param checked_schema: keys to type-check; a record that fails is passed through as corrupt.
    :param partitions: maps a file path to the values of its ``key=value`` partition folders.
    :param n_shown: the number of preview records that :meth:`first_cells` returns.
    """

    def __init__(
        self,
        units: JsonUnits,
        checked_schema: StructType | None = None,
        split_arrays: bool = True,
        partitions: Callable[[Column], Mapping[str, Column]] = lambda path: {},
        n_shown: int = 0,
    ):
        self._index = units.index
        self._checked = checked_schema or []
        self._partitions = partitions
        self._n_shown = n_shown
        parse_expr, _ = json.parsing_steps("value")
        parsed_df = units.texts.select(FILE_PATH, "value", parse_expr)
        self.df = parsed_df.select(FILE_PATH, _explode_records(split_arrays))
        if checked_schema:
            record = col("record")
            valid_record = when(json.conforms_to_type(record, checked_schema), record)
            self.df = with_cached_column(self.df, "record", valid_record)
        self._watch: ShapeObserver | None = None

    def save(self, folder: Location, mode: str) -> WriteCounts:
        # Only the first task's IDs start at 0.
        preview_sql = f"if(monotonically_increasing_id() < {self._n_shown}, {_UNIT}, null) AS shown"
        output_df = self.df.select(FILE_PATH, *_shape_and_line(), expr(preview_sql))
        options = _VERBATIM_CSV_OPTIONS | {"extension": JSON.name}
        if self._index is not None:
            output_df = output_df.unionByName(
                self._index.shapes(), allowMissingColumns=True
            )
            options |= NO_SUCCESS_MARKER_OPTIONS
        is_corrupt = f"line IS NOT NULL AND (shape IS NULL OR shape = '{json_text.CORRUPT_RECORD_VARIANT_SCHEMA}')"
        metrics = "count(line) AS lines", f"count_if({is_corrupt}) AS carried"
        self._watch = ShapeObserver(
            output_df, *map(expr, metrics), _collect_preview_cells()
        )
        partition_cols = self._partitions(col(FILE_PATH))
        lines_df = self._watch.rows.filter("line IS NOT NULL").withColumns(
            partition_cols
        )
        with settings(folder.spark, CASE_SENSITIVE_CONF):
            writer = lines_df.select("line", *partition_cols).write.options(**options)
            writer = writer.mode("append" if mode == "append" else "overwrite")
            writer.partitionBy(*partition_cols).csv(folder.uri)
        n_lines = self._watch.measured["lines"]
        n_corrupt = self._watch.measured["carried"]
        if self._index is not None:
            n_oversized, n_oversized_corrupt = self._save_long_parts(folder)
            n_lines = n_lines + n_oversized
            n_corrupt = n_corrupt + n_oversized_corrupt
            write_success_marker(folder)
        return WriteCounts(n_lines, carried=n_corrupt)

    def schema(self) -> StructType:
        """Return the checked fields, then others inferred by :meth:`save` up to the field limit."""
        reserved_names = {*(field.name for field in self._checked), CORRUPT_RECORD}
        inferred_schema = self._watch.schema(lossless=False, may_cut=True)
        extra_fields = (
            field for field in inferred_schema if field.name not in reserved_names
        )
        return StructType(
            [*self._checked, *extra_fields, StructField(CORRUPT_RECORD, StringType())]
        )

    def first_cells(self, n_written: int) -> list[Mapping[str, str | None]]:
        """Return truncated values by key for the first records, excluding oversized records.

        The source is read again only if the first task of :meth:`save` had too few records.
        """
        preview_rows = self._watch.measured["shown"]
        limit = min(self._n_shown, n_written)
        if len(preview_rows) >= limit:
            return preview_rows[:limit]
        return [
            row[0] for row in self.df.select(_preview_cells(expr(_UNIT))).take(limit)
        ]

    def _save_long_parts(self, folder: Location) -> tuple[int, int]:
        """Stream each oversized part to its own file and return the total and corrupt counts.

        Files have deterministic names and appear atomically, so task retries are safe.
        """
        (filesystem, root), use_temp_file = task_filesystem(folder), renames_are_cheap(
            folder
        )
        indent_pattern = re.compile(json_text.INDENTATION.encode())
        corrupt_prefix = CORRUPT_RECORD_PREFIX
        partition_cols = self._partitions(col("file")[FILE_PATH])
        keys = list(partition_cols)
        escape_pattern = _PARTITION_ESCAPE_PATTERN

        def iter_output_blocks(file: SourceFile, part: dict) -> Iterator[bytes]:
            blocks = iter_part_blocks(file, part)
            if part["fault"] is None:
                yield from (indent_pattern.sub(b"", block) for block in blocks)
            else:
                yield f'{corrupt_prefix}"'.encode()
                for text in codecs.iterdecode(blocks, "utf-8", "replace"):
                    yield python_json.dumps(text, ensure_ascii=False)[1:-1].encode()
                yield b'"}'
            yield b"\n"

        def write_part(file: SourceFile, part: dict) -> Iterator[dict]:
            values = (
                escape_pattern.sub(lambda match: f"%{ord(match[0]):02X}", part[key])
                for key in keys
            )
            parent = "/".join([root, *map("{}={}".format, keys, values)])
            source_hash = hashlib.sha256(part["file"][FILE_PATH].encode()).hexdigest()[
                :32
            ]
            final_path = f"{parent}/part-{source_hash}-{part['start']}.json"
            write_path = (
                f"{parent}/.draft-{uuid.uuid4().hex}" if use_temp_file else final_path
            )
            if filesystem.type_name != "s3":
                filesystem.create_dir(parent)
            with filesystem.open_output_stream(write_path) as stream:
                for block in iter_output_blocks(file, part):
                    stream.write(block)
            if use_temp_file:
                filesystem.move(write_path, final_path)
            yield {"saved": True}

        parts_df = self._index.long_parts().withColumns(partition_cols)
        parts_df = parts_df.withColumn(
            "is_carried", expr("fault IS NOT NULL OR is_carrier")
        )
        saved_df = self._index.large.scan(parts_df, write_part, "saved boolean")
        return tuple(saved_df.agg(count("saved"), count_if("is_carried")).first())


@cache
def _explode_records(split_arrays: bool) -> Column:
    """Explode a parsed unit into each record's raw text (``value``) and variant (``record``).

    A corrupt unit keeps its text, and its ``record`` is null.
    """
    text, (_, parsed) = col("value"), json.parsing_steps("value")

    def build_record_struct(record_text: Column, record: Column) -> Column:
        return struct(record_text.alias("value"), record.alias("record"))

    corrupt = array(build_record_struct(text, lit(None)))

    def split_array(records: Column) -> Column:
        structs = zip_with(
            json_text.split_array_elements(text, records), records, build_record_struct
        )
        return when(records.isNotNull(), structs).otherwise(corrupt)

    fallback = (
        transform(array(json.records(parsed)), split_array)[0]
        if split_arrays
        else corrupt
    )
    is_object = json.starts_with_object(text)
    return inline(
        when(is_object, array(build_record_struct(text, parsed))).otherwise(fallback)
    )


@cache
def _shape_and_line() -> tuple[Column, Column]:
    """Return the columns for a record's variant schema and its output line.

    Every condition tests the original text, so null members are removed only once.
    """
    text, record = col("value"), col("record")
    cleaned = json_text.drop_null_members(text, record)
    minified = json_text.minify(cleaned)
    disambiguated = regexp_replace(
        minified, rf"\A(?=\Q{CORRUPT_RECORD_PREFIX}\E).", "{ "
    )
    line = (
        when(record.isNull(), json_text.carrier(text))
        .when(text.contains(CORRUPT_RECORD), disambiguated)
        .when(json_text.is_pretty_printed(text), minified)
        .otherwise(cleaned)
    )
    return schema_of_variant(record).alias("shape"), line.alias("line")


@cache
def _collect_preview_cells() -> Column:
    preview_unit = col("shown")
    return collect_list(
        when(preview_unit.isNotNull(), _preview_cells(preview_unit))
    ).alias("shown")


def _preview_cells(unit: Column) -> Column:
    members = F.slice(map_entries(json.object_to_map(unit["record"])), 1, MAX_FIELDS)
    cells = transform_values(
        map_from_entries(members), lambda _, value: truncate_for_preview(value)
    )
    return coalesce(
        cells, create_map(lit(CORRUPT_RECORD), truncate_for_preview(unit["value"]))
    )


@cache
def _csv_line(width: int) -> Column:
    return explode(array(BACKSLASH.as_line(col("value"), width))).alias("line")


@cache
def _line_or_reject() -> tuple[Column, Column]:
    """Return the output text and the ``aside`` flag that marks rejected records.

    A rejected record is serialized as JSON with its file path and field count.
    """
    line, record = col("line"), col("value")
    n_fields = BACKSLASH.width(record).alias("n_fields")
    reject_json = to_json(
        struct(col(FILE_PATH).alias("path"), record.alias("record"), n_fields)
    )
    return coalesce(line, reject_json), line.isNull().cast("int").alias("aside")


def format_csv_rejects(rejects_df: DataFrame, width: int) -> DataFrame:
    """Convert rows of ``path``, ``record`` and ``n_fields`` to the rejected-rows schema."""
    reason = (
        f"if(n_fields < {width}, '{TOO_FEW_FIELDS}', '{TOO_MANY_FIELDS}') AS reason"
    )
    origin = f"struct(path, {reason}, n_fields, {width} AS expected_fields) AS origin"
    return rejects_df.selectExpr("record AS corrupt_record", origin)


class CsvRecordsOutput(Output):
    """Writes CSV records in Spark's dialect, validating only their field count.

    A single pass writes valid and rejected records to separate work folders. The valid files are
    then renamed into the destination, so this suits filesystems where renames are cheap.
    """

    def __init__(self, records: DataFrame, width: int):
        self.df, self._width = records, width
        self._work: WorkFolder | None = None

    def save(self, folder: Location, mode: str) -> WriteCounts:
        self._work, observation = WorkFolder(folder, "sorting"), Observation()
        flagged_df = self.df.select("*", _csv_line(self._width)).select(
            *_line_or_reject()
        )
        observed_df = flagged_df.observe(
            observation, *map(expr, ("count(*) rows", "sum(aside) aside"))
        )
        # Concurrent output writers let Spark skip sorting the rows by partition column.
        with settings(folder.spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
            observed_df.write.partitionBy("aside").text(
                self._work.uri, compression="none"
            )
        folder.make_folder()
        (self._work / "aside=0").move_files(folder, CSV.extension)
        (self._work / _SUCCESS).rename_to(folder / _SUCCESS)
        metrics = observation.get
        return WriteCounts(metrics["rows"], rejected=metrics["aside"] or 0)

    def rejected_rows(self) -> DataFrame:
        rejects_folder = self._work / "aside=1"
        reader = self._work.spark.read.schema(
            "path string, record string, n_fields int"
        )
        reader = reader.options(
            mode="FAILFAST", encoding="UTF-8", maxStringLen=2**31 - 1
        )
        rejects_df = reader.json(
            [escape_glob(rejects_folder.uri)] if rejects_folder.exists() else []
        )
        return format_csv_rejects(rejects_df, self._width)

    def close(self) -> None:
        if self._work is not None:
            self._work.discard()


class CsvLinesOutput(Output):
    """An alternative to :class:`CsvRecordsOutput` for object stores that avoids renames.

    Only Spark's CSV writer produces ``.csv`` files, and it can pass only single-line records
    through unchanged. The first pass writes the regular single-line records and tracks which files
    contain others. Those files are read again, and only the remaining records are parsed.

    :param splits_all: parse every record and skip the first pass, which is wasted if most files
        would be read again.
    :param finishes: write the ``_SUCCESS`` marker.
    """

    def __init__(
        self, records: DataFrame, schema: StructType, splits_all: bool, finishes: bool
    ):
        self.df, self._schema = records, schema
        self._splits_all = splits_all
        self._finishes = finishes
        self._others: TableOutput | None = None

    def save(self, folder: Location, mode: str) -> WriteCounts:
        counts, remaining_df = WriteCounts(0), self.df
        if not self._splits_all:
            (counts, remaining_df), mode = self._save_lines(folder, mode), "append"
        if remaining_df is not None:
            self._others = self._split(remaining_df)
            parsed_counts = self._others.save(folder, mode)
            counts = parsed_counts._replace(rows=counts.rows + parsed_counts.rows)
        if self._finishes:
            write_success_marker(folder)
        return counts

    def rejected_rows(self) -> DataFrame:
        return (self._others or self._split(self.df)).rejected_rows()

    def _save_lines(
        self, folder: Location, mode: str
    ) -> tuple[WriteCounts, DataFrame | None]:
        """Write regular single-line records; return the counts and remaining records, if any."""
        is_plain = _is_plain_line(len(self._schema))
        observation = Observation()
        group = when(~is_plain, file_group(col(FILE_PATH)))
        flagged_df = self.df.select("value", group.alias("group"))
        metrics = "count_if(`group` IS NULL) AS rows", "collect_set(`group`) AS groups"
        lines_df = flagged_df.observe(observation, *map(expr, metrics)).filter(
            "`group` IS NULL"
        )
        lines_df.select("value").write.options(
            **_VERBATIM_CSV_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS
        ).csv(folder.uri, mode)
        counts = WriteCounts(observation.get["rows"])
        groups = list(observation.get["groups"])
        if not groups:
            return counts, None
        return counts, self.df.filter(
            in_file_groups(col(FILE_PATH), groups) & ~is_plain
        )

    def _split(self, records: DataFrame) -> TableOutput:
        parsed_df = with_requested_columns(
            parse_csv_records(records, self._schema), None, with_origin=True
        )
        return TableOutput(
            parsed_df,
            CSV,
            (),
            strict=True,
            may_carry=False,
            spark_options=NO_SUCCESS_MARKER_OPTIONS,
        )


@cache
def _is_plain_line(width: int) -> Column:
    return ~has_line_break(col("value")) & BACKSLASH.is_regular(col("value"), width)
