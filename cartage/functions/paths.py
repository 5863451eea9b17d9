"""Helpers for path strings (``/absolute/local/path`` or ``s3a://bucket/key``), compared exactly."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)

from cartage.formats import FORMATS
from cartage.functions.text import count_occurrences

STORE_PREFIX = "s3a://"

NUM_FILE_GROUPS = 1 << 16


def is_hidden_name(name: str) -> bool:
    """Check whether a name starts with an underscore or a dot. Readers skip such names."""
    return name.startswith(("_", "."))


def has_hidden_name(path: Column) -> Column:
    """Check whether the file or any of its parent directories is hidden."""
    prefixed_path = concat(lit("/"), path)
    return prefixed_path.contains("/_") | prefixed_path.contains("/.")


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path before its last slash, or null if it has no slash."""
    return when(
        path.contains("/"), left(path, length(path) - length(file_name(path)) - 1)
    )


def suffix(path: Column) -> Column:
    """Return the last file extension including its dot, or an empty string if there is none."""
    extension = concat(lit("."), substring_index(path, ".", -1))
    return when(file_name(path).contains("."), extension).otherwise("")


def strip_trailing_slashes(path: Column) -> Column:
    return rtrim(path, lit("/"))


def glob_base_path(path: Column) -> Column:
    """Return the path before the first segment with a ``*`` wildcard, without trailing slashes."""
    base_path = coalesce(parent_folder(substring_index(path, "*", 1)), lit(""))
    return strip_trailing_slashes(when(path.contains("*"), base_path).otherwise(path))


def depth(path: Column) -> Column:
    """Count the slashes in a path."""
    return count_occurrences(path, "/").cast("int")


def path_prefixes(path: Column) -> Column:
    """Return every prefix of the path that ends before a slash, followed by the full path."""
    return transform(
        sequence(lit(1), depth(path) + 1),
        lambda num_segments: call_function(
            "substring_index", path, lit("/"), num_segments
        ),
    )


def is_within(path: Column, folder: Column) -> Column:
    """Check whether ``path`` equals or is under ``folder``; ``/a/bc`` is not under ``/a/b``."""
    return (path == folder) | path.startswith(concat(folder, lit("/")))


def is_object_store_path(path: Column) -> Column:
    return path.startswith(STORE_PREFIX)


def bucket(path: Column) -> Column:
    """Return the bucket name of an object store path, or null for any other path."""
    bucket_and_key = substr(path, lit(len(STORE_PREFIX) + 1))
    return when(is_object_store_path(path), substring_index(bucket_and_key, "/", 1))


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return create_map(*(lit(text) for pair in mapping.items() for text in pair))[key]


def extension_of_format(name: Column) -> Column:
    """Return the extension for a format name (case-insensitive), or null if it is unknown."""
    return _lookup({fmt.name: fmt.extension for fmt in FORMATS.values()}, lower(name))


def format_by_extension(path: Column) -> Column:
    """Return the format for a file's last extension (case-sensitive), or null if it is unknown."""
    formats = {fmt.extension: fmt.name for fmt in FORMATS.values() if fmt.extension}
    return _lookup(formats, suffix(path))


def scanned_path(root: str) -> Column:
    """Return each row's source file path in a file scan, relative to the ``root`` directory."""
    return substr(_absolute_scanned_path(), lit(len(root.rstrip("/")) + 2))


@cache
def _absolute_scanned_path() -> Column:
    """Return the decoded absolute path of each row's source file.

    Spark reports the path as a URI in which plus signs are literal and spaces are percent-encoded.
    """
    encoded = regexp_replace("_metadata.file_path", r"\A[^/]*:(//[^/]*)?", "")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(col("_metadata.file_path").contains("%"), decoded).otherwise(encoded)


def file_group(path: Column) -> Column:
    """Hash a path into one of ``NUM_FILE_GROUPS`` groups.

    This lets the driver collect group IDs instead of a full list of paths.
    """
    return pmod(F.hash(path), lit(NUM_FILE_GROUPS))


def in_file_groups(path: Column, group_ids: Sequence[int]) -> Column:
    """Build a group membership filter that Spark uses to prune files before opening them."""
    mask = bytearray(max(group_ids, default=0) + 1)
    for group_id in group_ids:
        mask[group_id] = 1
    return substring(lit(bytes(mask)), file_group(path) + 1, 1) == lit(b"\x01")
