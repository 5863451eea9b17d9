"""Split CSV text into records and fields.

Spark's CSV reader pads or truncates records to a fixed field count, and infers each file's line
ending from its first line break, even one inside quotes. A lossless copy needs each record's
original field count and raw text, so records are split with regular expressions instead.

A field that starts with a double quote extends to its closing quote or the end of the input.
A quote anywhere else is a literal. LF or CRLF ends a record. Groups use possessive quantifiers, so
matching takes linear time and constant stack space regardless of field length. Character classes
inside those groups use greedy quantifiers, which never backtrack there and are much faster in Java.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from cartage.functions.text import has_line_break, count_occurrences

_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect, defined by how quotes are escaped inside a quoted field.

    ``inside`` matches the contents of a quoted field. ``escape`` matches an escape sequence
    in those contents and captures the escaped character. ``escaping`` is the (pattern,
    replacement) pair used to escape values.
    """

    inside: str
    escape: str
    escaping: tuple[str, str]

    def split_records(self, text: Column) -> Column:
        """Split text into records, dropping record terminators and empty lines."""
        quoted_field_pattern = rf'(?<![^,\n])"{self.inside}"?+'
        record_pattern = rf'(?:[^"\r\n]+|{quoted_field_pattern}|"|\r(?!\n))++'
        return regexp_extract_all(text, lit(record_pattern), 0)

    def width(self, record: Column) -> Column:
        """Count the fields in a record, including empty and trailing fields."""
        stripped = regexp_replace(record, rf'(?<![^,])"{self.inside}"?+', "")
        outside_quotes = when(record.contains('"'), stripped).otherwise(record)
        return (count_occurrences(outside_quotes, ",") + 1).cast("int")

    def raw_fields(self, record: Column) -> Column:
        """Split a record into raw fields, preserving quotes and escape sequences."""
        field_pattern = lit(f',((?:"{self.inside}"?+)?+[^,]*)')
        fields = regexp_extract_all(concat(lit(","), record), field_pattern, 1)
        return when(record.contains('"'), fields).otherwise(split(record, ","))

    def split_fields(self, record: Column) -> Column:
        """Split a record into unquoted, unescaped field values."""
        return transform(self.raw_fields(record), self._unquote)

    def value(self, raw_field: Column) -> Column:
        """Return the unquoted value of a field from :meth:`raw_fields`, or null if it is empty."""
        return when(~raw_field.isin("", '"', '""'), self._unquote(raw_field))

    def _unquote(self, field: Column) -> Column:
        """Unquote and unescape a field, leaving any text after the closing quote unchanged."""
        token_pattern = rf'(?s)\A"|\G((?>[^"\\]*))(?:{self.escape}|"(.*)|(\\))'
        unquoted = regexp_replace(field, token_pattern, "$1$2$3$4")
        return when(field.startswith('"'), unquoted).otherwise(field)

    def is_regular(self, record: Column, num_fields: int) -> Column:
        """Check that a record has ``num_fields`` fields and :meth:`as_line` need not requote it."""
        field_pattern = (
            rf'(?>"{self.inside}"|[^",\r\n]*)' if num_fields > 1 else f'"{self.inside}"'
        )
        return record.rlike(
            rf"\A(?!\ufeff){field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}+\z"
        )

    def as_line(self, record: Column, num_fields: int) -> Column:
        """Normalize a record so that its values round-trip when written alongside other records.

        Returns null unless the record has ``num_fields`` fields. Most records pass through without
        being split. A record is requoted only if it has an unclosed or stray quote, a bare CR, a
        leading byte-order mark, or a single unquoted field, which could be read as a blank line.
        """
        is_regular = self.is_regular(record, num_fields)
        values = self.split_fields(record)
        escaped = transform(values, lambda value: regexp_replace(value, *self.escaping))
        quoted = concat(lit('"'), array_join(escaped, '","'), lit('"'))
        return when(is_regular, record).when(self.width(record) == num_fields, quoted)

    def spans_lines(self, record: Column) -> Column:
        """Check whether any quoted field in the record contains a line break."""
        field_pattern = f',("{self.inside}"?+)?+{_UNQUOTED}'
        quoted_parts = regexp_replace(concat(lit(","), record), field_pattern, "$1")
        return has_line_break(record) & has_line_break(quoted_parts)


# Spark's default dialect: a backslash escapes a quote or a backslash, and is a literal elsewhere.
BACKSLASH = Dialect(r'(?:[^"\\]+|\\["\\]?+)*+', r'\\(["\\])', (r'["\\]', r"\\$0"))

# RFC 4180, as used by spreadsheets: quotes are escaped by doubling and backslashes are literals.
SPREADSHEET = Dialect(r'(?:[^"]+|"")*+', '"(")', ('"', '""'))
