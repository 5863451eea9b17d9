"""Supported file formats and the column names shared by readers and writers."""

from dataclasses import dataclass

from cartage.errors import Refused

# Holds the raw text of a malformed record; null for valid rows.
CORRUPT_RECORD = "_corrupt_record"

# The single column of a custom-format dataset read without a schema.
CUSTOM_LINE_COLUMN = "Value"

# Spark's default timestamp formats only have millisecond precision.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Format:
    """A file format's name, the extension used to select its files, and its Spark data source."""

    name: str
    extension: str
    provider: str


CSV = Format("csv", ".csv", "csv")
JSON = Format("json", ".json", "json")
PARQUET = Format("parquet", ".parquet", "parquet")
TEXT = Format("text", ".txt", "text")
# The class name resolves whether or not the spark-avro package has registered "avro".
AVRO = Format("avro", ".avro", "org.apache.spark.sql.avro.AvroFileFormat")
ORC = Format("orc", ".orc", "orc")
# Lines of pipe-delimited fields, in files with any extension or none.
CUSTOM = Format("custom", "", "text")

FORMATS = {fmt.name: fmt for fmt in (CSV, JSON, PARQUET, TEXT, AVRO, ORC, CUSTOM)}


def find_format(name: str) -> Format:
    """Look up a format by name (case-insensitive)."""
    if name.lower() not in FORMATS:
        raise Refused("unknown_format", f"{name!r} is none of {', '.join(FORMATS)}")
    return FORMATS[name.lower()]
