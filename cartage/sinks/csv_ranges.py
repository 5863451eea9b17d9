"""Copy large CSV files to a filesystem or object store, one span (byte range) at a time.

The task that reads a span counts the commas outside quotes, and writes records with the expected
field count directly to the destination. Only rejected records are loaded into Spark. Each part
file is named after its source file and offset, and is written atomically. Tasks are therefore
safe to retry or run speculatively, and no renames are needed on an object store.
"""

import hashlib
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from cartage.functions.csv import BACKSLASH
from cartage.functions.text import BYTE_ORDER_MARK
from cartage.session import materialize
from cartage.sinks.outputs import WriteCounts, Output
from cartage.sinks.staging import renames_are_cheap
from cartage.sinks.verbatim import format_csv_rejects, write_success_marker
from cartage.sources.csv_index import (
    join_lines,
    to_list_array,
    iter_span_records,
    count_record_fields,
)
from cartage.sources.ranges import FILE_PATH, LargeFiles, SourceFile
from cartage.sources.storage import Location
from cartage.sources.store import task_filesystem

# Pickle this module by value so executors do not need Cartage installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A part file is buffered in memory until it reaches this many blocks: 64 MiB, less for small tasks.
_BLOCKS_PER_PART = 32

_COPY_RESULT_SCHEMA = "n_records long, rejects array<string>, widths array<int>"

# Field patterns from Dialect.as_line, adapted for Arrow, which lacks possessive quantifiers.
_QUOTED = r'"(?:[^"\\]|\\(?s:.))*"'
_BARE = r'[^",\r\n]*'

_FIELD = re.compile(f',(?:"({BACKSLASH.inside})"?+)?+([^,]*)'.encode())
_ESCAPE = re.compile(BACKSLASH.escape.encode())


class CsvRangeOutput(Output):
    """Output that copies ``spans`` of ``large_files`` after ``base_output`` writes the small files.

    ``base_output`` must not write a success marker if the folder is visible to readers.
    """

    def __init__(
        self, base_output: Output, large_files: LargeFiles, spans: DataFrame, width: int
    ):
        self.df = base_output.df
        self._others = base_output
        self._large = large_files
        self._spans = spans
        self._width = width
        self._aside: DataFrame | None = None

    def save(self, folder: Location, mode: str) -> WriteCounts:
        base_counts = self._others.save(folder, mode)
        observation = Observation()
        store = partial(
            _store_part, *task_filesystem(folder), renames_are_cheap(folder)
        )
        results_df = self._large.scan(
            self._spans, partial(_copy_span, self._width, store), _COPY_RESULT_SCHEMA
        )
        metrics = map(expr, ("sum(n_records) AS rows", "sum(size(rejects)) AS aside"))
        rejected_df = results_df.observe(observation, *metrics).selectExpr(
            f"file.{FILE_PATH} AS path",
            "inline(arrays_zip(rejects, widths)) AS (record, n_fields)",
        )
        self._aside = materialize(rejected_df, "csv-rejects")
        write_success_marker(folder)
        n_rows, n_rejected = (observation.get[name] or 0 for name in ("rows", "aside"))
        return WriteCounts(base_counts.rows + n_rows, base_counts.rejected + n_rejected)

    def rejected_rows(self) -> DataFrame:
        base_rejects_df = self._others.rejected_rows()
        return format_csv_rejects(self._aside, self._width).union(
            base_rejects_df.select(base_rejects_df[-2], base_rejects_df[-1])
        )

    def close(self) -> None:
        self._others.close()


def _copy_span(
    width: int, store: Callable[[str, bytearray], None], file: SourceFile, span: dict
) -> Iterator[dict]:
    path_hash = hashlib.sha256(span["file"][FILE_PATH].encode()).hexdigest()[:32]
    stem = f"part-{path_hash}-{span['start']}"
    n_parts = 0
    buffer = bytearray()
    for records in iter_span_records(file, span):
        field_counts = count_record_fields(records)
        is_valid = field_counts == width
        buffer += join_lines(
            _normalize_records(records.filter(is_valid).cast(pa.binary()), width)
        )
        if len(buffer) >= _BLOCKS_PER_PART * file.block_bytes:
            store(f"{stem}-{n_parts}.csv", buffer)
            n_parts, buffer = n_parts + 1, bytearray()
        yield {
            "n_records": len(records),
            "rejects": to_list_array(records.filter(~is_valid)),
            "widths": to_list_array(pa.array(field_counts[~is_valid], pa.int32())),
        }
    if buffer:
        store(f"{stem}-{n_parts}.csv", buffer)


def _normalize_records(records: pa.Array, width: int) -> pa.Array:
    """Format records with ``width`` fields as :meth:`~cartage.functions.csv.Dialect.as_line` does."""
    field_pattern = f"(?:{_QUOTED}|{_BARE})" if width > 1 else _QUOTED
    is_well_formed = pc.match_substring_regex(
        records, rf"\A{field_pattern}(?:,{field_pattern})*\z"
    )
    needs_requoting = pc.or_(
        pc.invert(is_well_formed), pc.starts_with(records, BYTE_ORDER_MARK.encode())
    )
    requoted = [
        _requote_record(record)
        for record in records.filter(needs_requoting).to_pylist()
    ]
    return (
        pc.replace_with_mask(records, needs_requoting, pa.array(requoted))
        if requoted
        else records
    )


def _requote_record(record: bytes) -> bytes:
    values = (
        _ESCAPE.sub(rb"\1", quoted) + unquoted
        for quoted, unquoted in _FIELD.findall(b"," + record)
    )
    escaped = (value.replace(b"\\", b"\\\\").replace(b'"', b'\\"') for value in values)
    return b'"' + b'","'.join(escaped) + b'"'


def _store_part(
    filesystem: arrow_fs.FileSystem,
    root: str,
    needs_draft: bool,
    name: str,
    content: bytearray,
) -> None:
    """Write a part file atomically. Filesystems need a temp file and rename; object stores do not."""
    final_path = f"{root}/{name}"
    write_path = f"{root}/.draft-{uuid.uuid4().hex}" if needs_draft else final_path
    with filesystem.open_output_stream(write_path) as stream:
        stream.write(content)
    if needs_draft:
        filesystem.move(write_path, final_path)
