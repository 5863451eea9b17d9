"""Transform valid JSON text without decoding it, so numeric literals are preserved exactly.

The patterns use possessive quantifiers on groups, so matching is linear in the input length.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)

from cartage.formats import CORRUPT_RECORD
from cartage.functions.text import has_line_break, count_occurrences

# JSON strings cannot contain raw line breaks, so a line break and its indent are safe to remove.
INDENTATION = r"[\r\n][ \t\r\n]*+"

# Variant schema of a record that contains only the corrupt-record field.
CORRUPT_RECORD_VARIANT_SCHEMA = f"OBJECT<{CORRUPT_RECORD}: STRING>"

_STRING = r'"(?:[^"\\]+|\\.)*+"'
_NULL_MEMBER = rf"\s*+{_STRING}\s*+:\s*+null\s*+"
# Capture the text to keep, then match null members that end an object or precede another member.
_TRAILING_NULL_MEMBERS = rf",?+{_NULL_MEMBER}(?:,{_NULL_MEMBER})*+(?=\}})"
_UP_TO_NULLS = (
    rf'\G((?:[^",]+|(?!{_TRAILING_NULL_MEMBERS}),|(?!{_NULL_MEMBER}){_STRING})*+)'
    rf"(?:{_TRAILING_NULL_MEMBERS}|(?:{_NULL_MEMBER},\s*+)++)"
)

# Maximum object nesting depth that the _OBJECT pattern can match.
_MAX_OBJECT_DEPTH = 40
_OBJECT = reduce(
    lambda inner, _: rf'\{{(?:[^"{{}}]+|{_STRING}|{inner})*+\}}',
    range(_MAX_OBJECT_DEPTH),
    "(?!)",
)


def is_pretty_printed(text: Column) -> Column:
    """Check whether JSON text spans multiple lines or has a space after a key's colon."""
    return has_line_break(text) | text.contains('": ')


def minify(text: Column) -> Column:
    """Remove whitespace outside string literals, producing single-line JSON."""
    return regexp_replace(text, rf'((?:{_STRING}|[^"\s]+)*+)\s*+', "$1")


def split_array_elements(text: Column, records: Column) -> Column:
    """Extract the raw text of each object in a JSON array. ``records`` holds the parsed variants.

    If any object is nested too deeply for the pattern, all of them are reserialized by Spark.
    """
    matches = regexp_extract_all(text, lit(rf"\G[\s,\[]*+({_OBJECT})"), 1)

    def reserialize_if_incomplete(raw_elements: Column) -> Column:
        reserialized = transform(records, lambda record: to_json(record))
        return when(size(raw_elements) == size(records), raw_elements).otherwise(
            reserialized
        )

    return transform(array(matches), reserialize_if_incomplete)[0]


def drop_null_members(text: Column, record: Column) -> Column:
    """Remove null members at any depth from an object's text. ``record`` is its parsed variant.

    Text that may contain duplicate keys is left unchanged, because a null could override an
    earlier value. Such text has more colons than its variant, which keeps only the last occurrence.
    """
    has_unique_keys = count_occurrences(text, ":") == count_occurrences(
        to_json(record), ":"
    )
    can_drop_nulls = (
        text.contains("null") & ~text.rlike(r"\\u003[aA]") & has_unique_keys
    )
    return when(can_drop_nulls, regexp_replace(text, _UP_TO_NULLS, "$1")).otherwise(
        text
    )


def carrier(text: Column) -> Column:
    """Wrap malformed text in a JSON object under the corrupt-record key."""
    return to_json(struct(text.alias(CORRUPT_RECORD)))
