"""Split large CSV files across tasks, even when quoted fields span multiple lines.

A pre-scan finds each split's last record boundary for both possible initial quote states; see
:mod:`cartage.sources.ranges`. The two states converge at a closing quote, so usually only the
tail of a split is scanned. Tasks then read the byte ranges between those boundaries, without
shuffling any records. The grammar is defined in :mod:`cartage.functions.csv`.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartage.session import materialize
from cartage.sources.lines import sum_preceding
from cartage.sources.ranges import (
    PROBE_BYTES,
    UNKNOWN_END,
    LargeFiles,
    SourceFile,
    unit_window,
    find_odd_length_runs,
    find_unescaped_quotes,
)

_LINE_FEED = re.compile(b"\n")
_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")
_LF, _CR, _COMMA, _QUOTE = b'\n\r,"'


def compute_record_spans(
    large_files: LargeFiles, doubles_quotes: bool = False
) -> DataFrame:
    """Divide the files into spans of about one split each, aligned to record boundaries."""
    return large_files.cut(large_files.whole, partial(_scan_split, doubles_quotes))


def read_record_batches(
    large_files: LargeFiles,
    doubles_quotes: bool,
    skip_header: bool,
    with_record_numbers: bool,
) -> DataFrame:
    """Return each block's ``file``, ``records`` and number of preceding records (``before``).

    Counting takes an extra pass, so ``before`` is accurate only if ``with_record_numbers`` is set.
    """
    spans_df = compute_record_spans(large_files, doubles_quotes).withColumn(
        "before", lit(0)
    )

    def iter_batches(file: SourceFile, span: dict) -> Iterator[dict]:
        n_preceding = span["before"]
        n_to_skip = int(skip_header and span["start"] == 0)
        for records in iter_span_records(file, span, doubles_quotes):
            yield {"records": to_list_array(records[n_to_skip:]), "before": n_preceding}
            n_preceding = n_preceding + len(records) - n_to_skip
            n_to_skip = 0

    def count_records(file: SourceFile, span: dict) -> Iterator[dict]:
        yield {
            "count": sum(
                len(batch["records"].values) for batch in iter_batches(file, span)
            )
        }

    if with_record_numbers:
        counts_df = large_files.scan(spans_df, count_records, "count long")
        spans_df = counts_df.withColumn(
            "before", sum_preceding(col("count"), unit_window())
        )
    index_df = materialize(
        spans_df.select("file", "start", "end", "before"), "csv-index"
    )
    return large_files.scan(
        index_df, iter_batches, "records array<string>, before long"
    )


def read_first_records(large_files: LargeFiles, limit: int) -> DataFrame:
    """Read up to ``limit`` records into ``value`` from the start of the files, in a single task."""

    def read_head(file: SourceFile, span: dict) -> Iterator[dict]:
        nonlocal limit
        batches = iter_span_records(file, span)
        while limit > 0 and (records := next(batches, None)) is not None:
            yield {"records": to_list_array(records[:limit])}
            limit -= len(records)

    files_df = large_files.whole.coalesce(1).limit(limit)
    heads_df = large_files.scan(
        files_df, read_head, "records array<string>", in_place=True
    )
    return heads_df.selectExpr("explode(records) AS value")


def count_records_by_width(large_files: LargeFiles, spans_df: DataFrame) -> DataFrame:
    """Count the records in each span by number of fields (``width``)."""

    def count_widths(file: SourceFile, span: dict) -> Iterator[dict]:
        width_counts = Counter()
        for records in iter_span_records(file, span):
            width_counts.update(
                dict(zip(*np.unique(count_record_fields(records), return_counts=True)))
            )
        yield from (
            {"width": width, "count": count} for width, count in width_counts.items()
        )

    return large_files.scan(spans_df, count_widths, "width int, count long").select(
        "width", "count"
    )


def count_record_fields(records: pa.Array) -> np.ndarray:
    """Return the field counts of consecutive records in Spark's dialect."""
    data = np.frombuffer(b"\n" + join_lines(records), np.uint8)
    commas, _ = _find_unquoted(data, _COMMA, starts_inside=False, doubles_quotes=False)
    ends = np.cumsum(pc.binary_length(records).to_numpy() + 1)
    return np.diff(np.searchsorted(commas, ends), prepend=0) + 1


def to_list_array(values: pa.Array) -> pa.Array:
    """Wrap ``values`` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def join_lines(records: pa.Array) -> bytes:
    """Concatenate the records, terminating each with LF."""
    padded = pa.concat_arrays([records.cast(pa.binary()), pa.array([b""])])
    return pc.binary_join(to_list_array(padded), b"\n")[0].as_py()


def _scan_split(doubles_quotes: bool, file: SourceFile, split: dict) -> Iterator[dict]:
    """Find a split's last record boundary and final quote state for each initial quote state.

    The scan covers whole lines, from after the split's first LF to the first LF past its end.
    """
    start, end = split["start"], split["end"]
    in_quotes, boundaries = [False, True], [[], []]
    tail_start = max(start, end - min(PROBE_BYTES, file.block_bytes))
    for scan_start in dict.fromkeys([tail_start, start]) if file.can_seek else ():
        in_quotes, boundaries = [False, True], [[], []]
        first_newline = file.find(_LINE_FEED, scan_start, end) if scan_start else -1
        if first_newline is None:
            continue
        last_newline = file.find(_LINE_FEED, end, UNKNOWN_END) or UNKNOWN_END
        for offset, lines in _iter_line_blocks(
            file, first_newline + 1, last_newline + 1
        ):
            for state in (0, 1):
                _, ends, in_quotes[state] = _find_record_ends(
                    lines, in_quotes[state], doubles_quotes
                )
                boundaries[state] = (offset + ends[-1:]).tolist() or boundaries[state]
        if boundaries[0] and boundaries[0] == boundaries[1]:
            break
    yield {"start": start, "end": end, "ends_inside": in_quotes, "cuts": boundaries}


def _iter_line_blocks(
    file: SourceFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` for a byte range, realigned so all but the last block end in LF."""
    buffer = bytearray()
    for offset, block in file.blocks(start, end):
        start = offset - len(buffer)
        buffer += block
        if (last_newline := block.rfind(b"\n")) >= 0:
            size = offset + last_newline + 1 - start
            yield start, bytes(buffer[:size])
            start, buffer = start + size, buffer[size:]
    if buffer:
        yield start, bytes(buffer)


def _find_record_ends(
    lines: bytes, starts_inside: bool, doubles_quotes: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the offsets before and after each record's LF or CRLF, and the final quote state."""
    data = np.frombuffer(b"\n\n" + lines, np.uint8)
    newlines, ends_inside = _find_unquoted(data, _LF, starts_inside, doubles_quotes)
    newlines = newlines[newlines >= 2]
    content_ends = newlines - (data[newlines - 1] == _CR)
    is_non_empty = data[content_ends - 1] != _LF
    return content_ends[is_non_empty] - 2, newlines[is_non_empty] - 1, ends_inside


def _find_unquoted(
    data: np.ndarray, byte: int, starts_inside: bool, doubles_quotes: bool
) -> tuple[np.ndarray, bool]:
    """Return the offsets of ``byte`` outside quoted fields, and whether a quote is left open.

    An unescaped quote closes an open quoted field. Otherwise, it opens one at the start of a field
    and is literal anywhere else. A quote at the start of a field therefore toggles the state, and
    any other quote resets it to unquoted.
    """
    quotes = (
        find_odd_length_runs(data == _QUOTE)[0]
        if doubles_quotes
        else find_unescaped_quotes(data)
    )
    is_toggle = np.concatenate(
        [[starts_inside], np.isin(data[quotes - 1], (_COMMA, _LF))]
    )
    toggle_counts = np.cumsum(is_toggle)
    in_quotes = (
        toggle_counts - np.maximum.accumulate(np.where(is_toggle, 0, toggle_counts))
    ) % 2 == 1
    offsets = np.flatnonzero(data == byte)
    return offsets[~in_quotes[np.searchsorted(quotes, offsets)]], bool(in_quotes[-1])


def iter_span_records(
    file: SourceFile, span: dict, doubles_quotes: bool = False
) -> Iterator[pa.Array]:
    """Yield a span's records one block at a time. The span must start at a record boundary."""
    buffer, in_quotes = bytearray(), False
    for _, lines in _iter_line_blocks(file, span["start"], span["end"]):
        content_ends, ends, in_quotes = _find_record_ends(
            lines, in_quotes, doubles_quotes
        )
        content_ends = content_ends + len(buffer)
        ends = ends + len(buffer)
        buffer += lines
        if len(ends):
            yield _slice_strings(
                bytes(buffer), np.concatenate([[0], ends[:-1]]), content_ends
            )
            del buffer[: ends[-1]]
    if not _EMPTY_LINES.fullmatch(buffer):
        yield _slice_strings(bytes(buffer), np.array([0]), np.array([len(buffer)]))


def _slice_strings(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Slice ``data`` into strings at the given offsets, skipping leading empty lines in each."""
    for i in np.flatnonzero(np.isin(np.frombuffer(data, np.uint8)[starts], (_LF, _CR))):
        starts[i] = _EMPTY_LINES.match(data, starts[i]).end()
    offsets = np.column_stack([starts, stops]).ravel()
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)[::2]
