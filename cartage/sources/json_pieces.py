"""Executor-side byte range scanners for large JSON files; see :mod:`cartage.sources.json_index`.

These functions only locate quotes, brackets and commas. Validation and parsing are left to the
same parser that handles small files.
"""

import json
import re
from collections.abc import Iterator

import numpy as np

from cartage.sources.ranges import PROBE_BYTES, SourceFile, find_unescaped_quotes

# Each value must fit in memory, so a unit with a larger value is treated as corrupt.
MAX_VALUE_BYTES = 512 << 20
# These exceed the parser's limits on nesting depth and key length, even for escaped keys.
OVERFLOW_DEPTH = 1001
_KEY_LENGTH_LIMIT = 1 << 19

_WHITESPACE = b" \t\r\n"
_NON_WHITESPACE = re.compile(b"[^%s]" % _WHITESPACE)
_LINE_BREAK = re.compile(b"[\r\n]")
_STRING = re.compile(rb'"(?:[^"\\]++|\\.)*+"?+(?P<colon>[ \t\r\n]*+:)?', re.DOTALL)

# Lookup tables by byte value: whether it is a structural character, and its effect on depth.
_IS_STRUCTURAL = np.isin(np.arange(256), list(b"[]{},"))
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def _find_structural_chars(
    block: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Locate the brackets and commas in ``block``.

    Return their positions, depth deltas and preceding quote counts, plus the total quote count.
    """
    data = np.frombuffer(block, np.uint8)
    quotes = find_unescaped_quotes(data)
    positions = np.flatnonzero(_IS_STRUCTURAL[data])
    return (
        positions,
        _DEPTH_DELTA[data[positions]],
        np.searchsorted(quotes, positions),
        len(quotes),
    )


def survey_commas(file: SourceFile, split: dict) -> Iterator[dict]:
    """Yield each block's first and last outermost commas as candidate split points.

    This ensures that a piece of an array either holds only whole elements or lies within one.
    """
    start = split["start"]
    empty_result = {"ends_inside": [False, True], "cuts": [[], []]}
    yield {"start": start - 1, "end": start, **empty_result}
    escape = (
        b"\\" * (_count_preceding_backslashes(file, start) % 2)
        if start > split["unit"]
        else b""
    )
    for offset, block in file.blocks(start, split["end"]):
        text, split_points = escape + block, []
        positions, deltas, quotes_before, n_quotes = _find_structural_chars(text)
        for quote_parity in (0, 1):
            is_unquoted = quotes_before % 2 == quote_parity
            is_comma = deltas[is_unquoted] == 0
            commas = positions[is_unquoted][is_comma]
            depths = np.cumsum(deltas[is_unquoted])[is_comma]
            outermost = (
                commas[depths == depths.min(initial=len(text))] + offset - len(escape)
            )
            split_points.append(
                sorted({*outermost[:1].tolist(), *outermost[-1:].tolist()})
            )
        ends_in_string = [n_quotes % 2 == 1, n_quotes % 2 == 0]
        span = {"start": offset, "end": offset + len(block)}
        yield {**span, "ends_inside": ends_in_string, "cuts": split_points}
        escape = b"\\" * ((len(text) - len(text.rstrip(b"\\"))) % 2)


def _count_preceding_backslashes(file: SourceFile, offset: int) -> int:
    count, size = 0, PROBE_BYTES
    while True:
        block = file.read(max(0, offset - count - size), offset - count)
        run_length = len(block) - len(block.rstrip(b"\\"))
        count += run_length
        if run_length < size:
            return count


def open_brackets(file: SourceFile, piece: dict) -> Iterator[dict]:
    """Yield how many earlier brackets a piece closes, and those it leaves open with their keys."""
    if piece["start"] > piece["unit"] and piece["end"] < piece["surveyed_to"]:
        # Both boundaries are commas in the same container, so there is no need to read the piece.
        yield {"closed": 0, "opened": []}
        return
    text = _read_piece(file, piece)
    positions, deltas, quotes_before, _ = _find_structural_chars(text)
    positions = positions[quotes_before % 2 == 0]
    deltas = deltas[quotes_before % 2 == 0]
    depths = np.cumsum(deltas)
    is_unclosed = (deltas == 1) & (np.minimum.accumulate(depths[::-1])[::-1] >= depths)
    opened = []
    for i in np.flatnonzero(is_unclosed)[:OVERFLOW_DEPTH]:
        key_match = _STRING.search(text, positions[i - 1] + 1 if i else 0, positions[i])
        key_prefix = (
            key_match[0].rstrip(_WHITESPACE + b":")[:_KEY_LENGTH_LIMIT] + b":"
            if key_match
            else b""
        )
        opened.append(key_prefix.decode(errors="replace") + chr(text[positions[i]]))
    yield {"closed": -int(depths.min(initial=0)), "opened": opened}


def _read_piece(file: SourceFile, piece: dict) -> bytes:
    is_within_limit = piece["end"] - piece["start"] <= MAX_VALUE_BYTES
    return file.read(piece["start"], piece["end"]) if is_within_limit else b"?"


def fragment(file: SourceFile, piece: dict) -> Iterator[dict]:
    """Yield a piece as standalone JSON, wrapped in the brackets open ``before`` and ``after`` it.

    A unit is valid JSON if and only if all of its fragments are.
    """
    before, after = piece["before"], piece["after"]
    body = _read_piece(file, piece)[bool(before) :].strip(_WHITESPACE)
    # Drop the comma at a split point, unless it has no value on this side.
    has_dangling_comma = before and body[:1] in b"]}" or after and body[-1:] in b"[{"
    closing = "".join(
        "]" if bracket.endswith("[") else "}" for bracket in reversed(after)
    )
    parts = (
        [b","]
        if has_dangling_comma
        else ["".join(before).encode(), body, closing.encode()]
    )
    yield {"value": b"".join(parts)}


def outline(file: SourceFile, piece: dict) -> Iterator[dict]:
    """Yield a :func:`fragment` with oversized strings emptied, preserving validity and types."""

    def replace_large_string(match: re.Match) -> bytes:
        if match["colon"] or match.end() - match.start() <= file.block_bytes:
            return match[0]
        try:
            json.loads(match[0].decode(errors="replace"))
        except ValueError:
            return b"?"
        return b'""'

    for row in fragment(file, piece):
        is_oversized = len(row["value"]) > 4 * file.block_bytes
        yield (
            {"value": _STRING.sub(replace_large_string, row["value"])}
            if is_oversized
            else row
        )


def survey_lines(limit: int, file: SourceFile, split: dict) -> Iterator[dict]:
    """Yield split points at line breaks, separated by at most ``limit`` bytes or a single line.

    When lines are short, this reads only a small fraction of the split.
    """
    split_points, end = [], split["end"]
    position = file.find(_LINE_BREAK, split["start"], end)
    while position is not None:
        split_points.append(position + 1)
        search_end = min(end, position + 1 + limit)
        position = _find_last_line_break(file, position + 1, search_end) or file.find(
            _LINE_BREAK, search_end, end
        )
    if not file.can_seek:
        remaining_blocks = file.blocks(split_points[-1] if split_points else 0, end)
        end = max(
            [
                0,
                *split_points[-1:],
                *(offset + len(block) for offset, block in remaining_blocks),
            ]
        )
    yield {
        "start": split["start"],
        "end": end,
        "ends_inside": [False] * 2,
        "cuts": [split_points] * 2,
    }


def _find_last_line_break(file: SourceFile, start: int, end: int) -> int | None:
    for search_start in (
        (max(start, end - PROBE_BYTES), start) if file.can_seek else (start,)
    ):
        text = file.read(search_start, end)
        if (last_break := max(text.rfind(b"\n"), text.rfind(b"\r"))) >= 0:
            return search_start + last_break
    return None


def first_filled_line(limit: int, file: SourceFile, span: dict) -> Iterator[dict]:
    """Yield the offset of a file's first non-whitespace byte and the line from there on.

    The line is null if it exceeds ``limit`` bytes.
    """
    start = file.find(_NON_WHITESPACE, 0, span["end"]) or 0
    end = file.find(_LINE_BREAK, start, start + limit + 1)
    line = file.read(start, start + limit + 1 if end is None else end)
    yield {"first": start, "value": line if len(line) <= limit else None}
