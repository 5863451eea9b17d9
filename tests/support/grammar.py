"""Character-by-character reference parsers for the text formats, independent of Spark."""

import json
import re
from decimal import Decimal

BOOK_TYPES = {
    "id": str,
    "cat": str,
    "name": str,
    "author": str,
    "series_t": str,
    "sequence_i": int,
    "genre_s": str,
    "inStock": bool,
    "price": float,
    "pages_i": int,
}

UNPARSABLE = object()


def lines(content):
    parts = re.split("\r\n|\r|\n", content.removeprefix("\ufeff"))
    return parts[:-1] if parts[-1] == "" else parts


def is_blank(text):
    return not text.strip(" \t\r\n")


def is_hidden(path):
    return any(name.startswith(("_", ".")) for name in path.split("/"))


def _reject_constant(name):
    raise ValueError(name)


def _parse_json_int(digits):
    return int(digits) if -(2**63) <= int(digits) < 2**63 else float(digits)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=_parse_json_int)


def json_value(text):
    try:
        return _DECODER.decode(text)
    except ValueError:
        return UNPARSABLE


def parse_first_json_value(text):
    try:
        return _DECODER.raw_decode(text.lstrip(" \t\r\n"))[0]
    except ValueError:
        return UNPARSABLE


def extract_json_records(value):
    """Return the records in a parsed JSON value, or None if it is corrupt."""
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(isinstance(item, dict) for item in value):
        return value
    return None


def parse_json_units(content):
    """Return a file's layout and the records in each line or document (None if corrupt)."""
    non_blank_lines = [line for line in lines(content) if not is_blank(line)]
    if not non_blank_lines:
        return "empty", []
    if json_value(non_blank_lines[0]) is UNPARSABLE:
        return "document", [
            extract_json_records(json_value(content.removeprefix("\ufeff")))
        ]
    return "lines", [extract_json_records(json_value(line)) for line in non_blank_lines]


def parse_json_file(content):
    return [
        record for records in parse_json_units(content)[1] for record in records or []
    ]


def coerce_to_type(value, target_type):
    """Return the value if it has the target type, widening int to float; otherwise None."""
    if target_type is float and type(value) is int:
        return float(value)
    return value if type(value) is target_type else None


def book_of_line(line):
    """Parse a JSON line and return its load status and the ten book field values."""
    record = json_value(line)
    nulls = [None] * len(BOOK_TYPES)
    if not isinstance(record, dict):
        return "blank" if is_blank(line) else "not_an_object", nulls
    values = [
        coerce_to_type(record.get(key), target_type)
        for key, target_type in BOOK_TYPES.items()
    ]
    if any(
        value is None and record.get(key) is not None
        for key, value in zip(BOOK_TYPES, values)
    ):
        return "wrong_type", nulls
    return "loaded", values


def to_compact_json(value):
    """Serialize to compact JSON, omitting null fields and using uppercase hex in escapes."""

    def drop_nulls(item):
        if isinstance(item, dict):
            return {
                key: drop_nulls(child)
                for key, child in item.items()
                if child is not None
            }
        return item

    text = json.dumps(drop_nulls(value), separators=(",", ":"), ensure_ascii=False)
    return re.sub(
        r"\\u(....)|\\.", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )


def parse_csv_records(text, doublequote=False):
    """Return each record's fields and whether a quoted field contains a line break."""
    return [
        (fields, is_multiline)
        for fields, is_multiline, _ in parse_csv_records_with_text(text, doublequote)
    ]


def parse_csv_records_with_text(text, doublequote=False):
    text = text.removeprefix("\ufeff")
    records = []
    pos = 0
    while pos < len(text):
        fields, is_multiline, start = [], False, pos
        while True:
            value = ""
            if text.startswith('"', pos):
                value, pos = _parse_quoted_field(text, pos + 1, doublequote)
                is_multiline |= "\n" in value or "\r" in value
            while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
                value, pos = value + text[pos], pos + 1
            fields.append(value)
            if not text.startswith(",", pos):
                break
            pos += 1
        if pos > start:
            records.append((fields, is_multiline, text[start:pos]))
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def _parse_quoted_field(text, pos, doublequote):
    value = ""
    while pos < len(text):
        if text.startswith('""' if doublequote else ('\\"', "\\\\"), pos):
            value, pos = value + text[pos + 1], pos + 2
        elif text[pos] == '"':
            return value, pos + 1
        else:
            value, pos = value + text[pos], pos + 1
    return value, pos


def parse_field(text, target_type):
    """Parse a text field as the target type; return None if empty or UNPARSABLE if invalid."""
    if text == "" or target_type is str:
        return text or None
    trimmed = text.strip(" ")
    if target_type is bool:
        return {"true": True, "false": False}.get(trimmed.lower(), UNPARSABLE)
    if target_type is int:
        is_valid = (
            re.fullmatch("[+-]?[0-9]+", trimmed) and -(2**63) <= int(trimmed) < 2**63
        )
        return int(trimmed) if is_valid else UNPARSABLE
    is_valid = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed
    )
    return float(trimmed) if is_valid else UNPARSABLE


def parse_book_fields(fields):
    """Return a delimited record's error code (None if valid) and its ten parsed values."""
    padded = [*fields, *[""] * len(BOOK_TYPES)]
    parsed = [
        parse_field(text, target_type)
        for text, target_type in zip(padded, BOOK_TYPES.values())
    ]
    values = [None if value is UNPARSABLE else value for value in parsed]
    if len(fields) != len(BOOK_TYPES):
        return "wrong_width", values
    return "bad_value" if UNPARSABLE in parsed else None, values


def format_java_double(number):
    """Format a float in Java's notation, using the fewest digits that round-trip exactly."""
    if number != number or abs(number) == float("inf"):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(number)]
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    sign, digits, exponent = Decimal(repr(number)).normalize().as_tuple()
    fraction = "".join(map(str, digits[1:])) or "0"
    return f"{'-' * sign}{digits[0]}.{fraction}E{exponent + len(digits) - 1}"
