"""Byte-range reads for large files that Spark's built-in readers cannot split.

A quoted CSV field or JSON string can contain any delimiter, so a task that starts mid-file cannot
know whether it is inside quotes. Instead, it scans its range under both initial quote states.
A window over the scan results, a few rows per split, then resolves each range's actual state
and therefore the valid split boundaries. Only these offsets are shuffled.

A *spans* DataFrame has a ``file`` struct, holding the partition columns and path, and the byte
offsets ``start`` and ``end``. For a compressed file, offsets refer to decompressed bytes and a
single task reads all spans in order.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartage.functions.columns import as_struct, temp_column_name

# Column holding each row's source file path, relative to the file set's root.
FILE_PATH = temp_column_name("file_path")

# Extensions of the compressed files that tasks can open, mapped to Arrow codec names.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
COMPRESSED_SUFFIX_PATTERN = rf"\.(?:{'|'.join(CODECS)})\z"
_IS_COMPRESSED = f"file.{FILE_PATH} RLIKE r'{COMPRESSED_SUFFIX_PATTERN}'"

# Sentinel end offset for compressed files, whose decompressed size is unknown.
UNKNOWN_END = 1 << 62

# Scan result for a range. Array index 0 assumes it starts outside quotes, and index 1 inside.
SPLIT_SCAN_SCHEMA = (
    "start long, end long, ends_inside array<boolean>, cuts array<array<long>>"
)

# Initial read size for searches whose match is usually nearby.
PROBE_BYTES = 64 << 10

_UTF8_BOM = b"\xef\xbb\xbf"
_MAX_PROBE_BYTES = 4 << 20


class SourceFile:
    """Reads byte ranges of one file within a task, excluding any leading byte-order mark."""

    def __init__(
        self, filesystem: arrow_fs.FileSystem, root: str, block_bytes: int, path: str
    ):
        self._filesystem = filesystem
        self._path = f"{root.rstrip('/')}/{path}"
        self._codec = CODECS.get(path.rpartition(".")[2])
        self.block_bytes, self.can_seek = block_bytes, self._codec is None
        self._open()

    def _open(self) -> None:
        self._held, self._held_from = bytearray(), 0
        if self.can_seek:
            self._stream = self._filesystem.open_input_file(self._path)
        else:
            self._stream = self._filesystem.open_input_stream(self._path, self._codec)

    def close(self) -> None:
        self._stream.close()

    def _bytes(self, start: int, end: int) -> bytes:
        if self.can_seek:
            size = min(end, self._stream.size()) - start
            return self._stream.read_at(size, start) if size > 0 else b""
        # Compressed files are buffered from the last start offset. Seeking before that offset
        # restarts decompression from the beginning.
        if start < self._held_from:
            self.close()
            self._open()
        while True:
            n_discarded = min(start - self._held_from, len(self._held))
            del self._held[:n_discarded]
            self._held_from += n_discarded
            is_buffered = self._held_from + len(self._held) >= end
            if is_buffered or not (chunk := self._stream.read(_MAX_PROBE_BYTES)):
                return bytes(self._held[: end - start])
            self._held += chunk

    def read(self, start: int, end: int) -> bytes:
        data = self._bytes(start, end)
        return data if start else data.removeprefix(_UTF8_BOM)

    def blocks(self, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        """Yield ``(offset, data)`` for each block in a byte range."""
        if start == 0 and self._bytes(0, len(_UTF8_BOM)) == _UTF8_BOM:
            start = len(_UTF8_BOM)
        while start < end and (
            data := self._bytes(start, min(end, start + self.block_bytes))
        ):
            yield start, data
            start += len(data)

    def find(self, byte_pattern: re.Pattern, start: int, end: int) -> int | None:
        """Return the offset of the first match of a single-byte pattern in a range, or ``None``."""
        size = PROBE_BYTES
        while start < end and (data := self._bytes(start, min(end, start + size))):
            bom_length = (
                len(_UTF8_BOM) if start == 0 and data.startswith(_UTF8_BOM) else 0
            )
            if match := byte_pattern.search(data, bom_length):
                return start + match.start()
            start = start + len(data)
            size = min(4 * size, _MAX_PROBE_BYTES)
        return None


def find_odd_length_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of odd-length runs of true values."""
    indices = np.flatnonzero(mask)
    starts = indices[np.diff(indices, prepend=-2) > 1]
    ends = indices[np.diff(indices, append=len(mask) + 1) > 1] + 1
    is_odd = (ends - starts) % 2 == 1
    return starts[is_odd], ends[is_odd]


def find_unescaped_quotes(data: np.ndarray) -> np.ndarray:
    """Return the indices of double quotes preceded by an even number of backslashes."""
    is_quote = data == ord('"')
    is_quote[find_odd_length_runs(data[:-1] == ord("\\"))[1]] = False
    return np.flatnonzero(is_quote)


@dataclass(frozen=True)
class LargeFiles:
    """A set of files that can be read by byte range. ``whole`` has one span covering each file."""

    whole: DataFrame
    open_file: Callable[[str], SourceFile]
    split_bytes: int
    n_tasks: int

    def scan(
        self,
        spans: DataFrame,
        read_span: Callable[[SourceFile, dict], Iterator[dict]],
        result_ddl: str,
        in_place: bool = False,
    ) -> DataFrame:
        """Apply ``read_span`` to each span and return its rows with the span's other columns.

        Adjacent spans share a task, and a file's splits are assigned to consecutive tasks. With
        ``in_place``, the spans keep their existing partitioning.
        """
        result_schema = as_struct(result_ddl)
        open_file = self.open_file
        span_fields = [
            field for field in spans.schema if field.name not in result_schema.names
        ]
        span_columns = [f.name for f in span_fields]
        arrow_schema = to_arrow_schema(result_schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
            for path, file_rows in groupby(
                rows, lambda row: row["file"][0][FILE_PATH].as_py()
            ):
                with closing(open_file(path)) as file:
                    for row in file_rows:
                        for values in read_span(file, row.to_pylist()[0]):
                            yield _append_columns(
                                row.select(span_columns), values, arrow_schema
                            )

        if not in_place:
            split_index = f"if({_IS_COMPRESSED}, 0, (end - 1) div {self.split_bytes})"
            partition_id = expr(
                f"int(pmod(hash(file) + {split_index}, {self.n_tasks}))"
            )
            spans = spans.repartitionById(
                self.n_tasks, partition_id
            ).sortWithinPartitions("file", "start")
        return spans.mapInArrow(
            read_partition, StructType([*span_fields, *result_schema])
        )

    def cut(
        self, spans: DataFrame, scan_split: Callable[[SourceFile, dict], Iterator[dict]]
    ) -> DataFrame:
        """Scan the splits of each span and subdivide the span at the resolved boundaries.

        ``scan_split`` must yield at least one ``SPLIT_SCAN_SCHEMA`` row per split. The result also
        has ``unit``, the start of the parent span, and ``surveyed_to``, the end of the scanned
        range that produced the boundary.
        """
        step = f"if({_IS_COMPRESSED}, {UNKNOWN_END}, {self.split_bytes})"
        splits = spans.selectExpr(
            "* EXCEPT (start)",
            "start AS unit",
            f"explode(sequence(start, greatest(start, end - 1), {step})) AS start",
        ).selectExpr("* EXCEPT (end)", f"least(end, start + {step}) AS end")

        # A range preserves the quote state, flips it, or resets it regardless of the initial state.
        # The state at a range's start is therefore the last reset value plus the flips since then.
        window_spec = "PARTITION BY file, unit ORDER BY start"
        preceding = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        reset_state = (
            "if(ends_inside[0] = ends_inside[1], int(ends_inside[0]) + flips, null)"
        )
        quote_state = (
            f"int((coalesce(last({reset_state}, true) {preceding}, 0) + flips) % 2)"
        )
        unit_start = f"if(row_number() OVER ({window_spec}) = 1, array(unit), array())"
        return (
            self.scan(splits, scan_split, SPLIT_SCAN_SCHEMA)
            .selectExpr(
                "*",
                f"count_if(ends_inside[0] AND NOT ends_inside[1]) {preceding} AS flips",
            )
            .selectExpr(
                "* EXCEPT (start, end, ends_inside, cuts, flips)",
                f"array_union({unit_start}, cuts[{quote_state}]) AS starts",
                "end AS surveyed_to",
                "max(end) OVER (PARTITION BY file, unit) AS stop",
            )
            .selectExpr("* EXCEPT (starts)", "explode(starts) AS start")
            .selectExpr(
                "* EXCEPT (stop)",
                f"coalesce(lead(start) OVER ({window_spec}), stop) AS end",
            )
        )


def _append_columns(
    row: pa.RecordBatch, values: dict, schema: pa.Schema
) -> pa.RecordBatch:
    for field in schema:
        value = values[field.name]
        column = value if isinstance(value, pa.Array) else pa.array([value], field.type)
        row = row.append_column(field.name, column)
    return row


def unit_window(*extra_keys: str) -> WindowSpec:
    """Return a window over spans with the same parent span, ordered by start offset."""
    return Window.partitionBy("file", "unit", *extra_keys).orderBy("start")
