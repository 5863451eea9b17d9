"""Migrate a directory tree of mixed formats in one run, with a summary covering every file.

Each format takes one scan and one write, regardless of the number of folders. The output is
partitioned as ``source_format=FORMAT/source_folder=FOLDER``. A folder path too long for a
partition name is shortened to a prefix and a hash; the ``_datasets`` table stores the full path.
"""

import re
from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    when,
)

from cartage.errors import Refused
from cartage.formats import CUSTOM, JSON, TEXT, Format, find_format
from cartage.functions.paths import has_hidden_name
from cartage.session import materialize
from cartage.sinks.checks import check_no_overlap, check_destination
from cartage.sinks.staging import recover_swap
from cartage.sinks.verbatim import CORRUPT_RECORD_PREFIX, JsonLinesOutput
from cartage.sinks.writer import commit, get_staging_target, write
from cartage.sources.json_units import read_json_units
from cartage.sources.listing import list_files
from cartage.sources.ranges import FILE_PATH
from cartage.sources.selection import FileSet, select_files
from cartage.sources.storage import Location, escape_glob
from cartage.sources.version_log import current_folder

SOURCE_FORMAT = "source_format"
SOURCE_FOLDER = "source_folder"

_DATASET_COLUMNS = [SOURCE_FORMAT, SOURCE_FOLDER]
_VISIBLE_PATH = r"\A(?:[^_./][^/]*+/)*+[^_./][^/]*+\z"

# Keeps an escaped partition value plus its key within the 255-byte filename limit.
_MAX_NAME_BYTES = 240


def migrate_tree(
    spark: SparkSession,
    source: str,
    destination: str,
    formats: Mapping[str, str],
    *,
    other_format: str = CUSTOM.name,
    staged: bool | None = None,
    versioned: bool = False,
) -> DataFrame:
    """Overwrite ``destination`` with one dataset per folder and format in ``source``.

    ``formats`` maps suffixes such as ``.json`` to ``json``, ``text`` or ``custom``. The longest
    matching suffix applies, and unmatched files use ``other_format``. A file is skipped if any
    component of its path starts with ``_`` or a dot. Corrupt JSON is preserved as text.

    Existing data is kept until the new upload completes, unless ``staged`` is false. On an object
    store, where a rename is a full copy, ``versioned`` gives that guarantee without renames.

    Returns one row per ``folder`` (a dot for the root) and ``format``, with ``n_files`` read,
    ``n_skipped``, and the ``n_records`` and ``n_corrupt`` counts read back from the destination.
    """
    patterns = _suffix_patterns(formats, other_format)
    root = Location(spark, source)
    target = Location(spark, destination)
    if root.bucket_is_missing() or not root.is_folder():
        raise Refused("missing_source", f"{root} is not a folder")
    check_destination(target)
    check_no_overlap(root, target, "destroys_source")
    recover_swap(target)

    path = col("path")
    format_exprs = (
        when(path.rlike(rf"(?s)\A.*+{pattern}"), fmt.name)
        for fmt, pattern in patterns.items()
    )
    file_counts = (
        list_files(spark, source)
        .groupBy(
            _parent_folder(path).alias("folder"),
            coalesce(*format_exprs).alias("format"),
        )
        .agg(
            count_if(~has_hidden_name(path)).alias("n_files"),
            count_if(has_hidden_name(path)).alias("n_skipped"),
        )
    )
    file_counts = materialize(
        file_counts.withColumn(SOURCE_FOLDER, _limit_folder_name(col("folder"))), "tree"
    )
    present_formats = {
        row[0]
        for row in file_counts.filter("n_files > 0")
        .select("format")
        .distinct()
        .collect()
    }

    if staged is None and target.parent is not None and target.has_entries():
        staged = True
    staging = get_staging_target(target, staged=staged, versioned=versioned)
    with staging or nullcontext():
        folder = staging.folder if staging else target
        empty_df = spark.range(0).selectExpr(
            "'' AS value", *(f"'' AS {key}" for key in _DATASET_COLUMNS)
        )
        write(
            empty_df, TEXT.name, folder.uri, partition_by=_DATASET_COLUMNS, staged=False
        )
        for fmt, pattern in patterns.items():
            if fmt.name in present_formats:
                _upload(
                    FileSet(root, (escape_glob(root.uri),), _VISIBLE_PATH + pattern),
                    fmt,
                    folder,
                )
        file_counts.write.parquet((folder / "_datasets").uri)
    record_counts = _count_target_records(current_folder(target))
    summary_df = file_counts.join(
        record_counts, [SOURCE_FOLDER, "format"], "left"
    ).fillna(0)
    return summary_df.select(
        "folder", "format", "n_files", "n_skipped", "n_records", "n_corrupt"
    )


def _suffix_patterns(
    formats: Mapping[str, str], other_format: str
) -> dict[Format, str]:
    """Build a lookbehind regex for each format that matches at the end of its file paths."""
    suffix_formats = {
        suffix: find_format(name)
        for suffix, name in {**formats, "": other_format}.items()
    }
    alternatives = {}
    for suffix, fmt in suffix_formats.items():
        if fmt not in (JSON, TEXT, CUSTOM):
            raise Refused(
                "unsupported_format",
                f"{fmt.name} has a schema per folder; use transfer",
            )
        longer_suffixes = (
            other
            for other in suffix_formats
            if other != suffix and other.endswith(suffix)
        )
        exclusions = "".join(f"(?<!{re.escape(other)})" for other in longer_suffixes)
        alternatives.setdefault(fmt, []).append(f"(?<={re.escape(suffix)}){exclusions}")
    return {fmt: f"(?:{'|'.join(patterns)})" for fmt, patterns in alternatives.items()}


def _parent_folder(path: Column) -> Column:
    return when(path.contains("/"), regexp_replace(path, r"/[^/]*+\z", "")).otherwise(
        "."
    )


def _limit_folder_name(folder: Column) -> Column:
    """Shorten a long path to a prefix and hash, allowing three bytes per escaped character."""
    max_escaped_bytes = octet_length(folder) + 2 * regexp_count(
        folder, lit(r"[\p{Punct}\p{Cntrl}]")
    )
    digest = substring(sha2(folder, 256), 1, 32)
    short_name = concat(substring(folder, 1, 50), lit("~"), digest)
    return when(max_escaped_bytes <= _MAX_NAME_BYTES, folder).otherwise(short_name)


def _upload(files: FileSet, file_format: Format, folder: Location) -> None:
    def get_partition_columns(path: Column) -> dict[str, Column]:
        return {
            SOURCE_FORMAT: lit(file_format.name),
            SOURCE_FOLDER: _limit_folder_name(_parent_folder(path)),
        }

    if file_format is JSON:
        commit(
            JsonLinesOutput(
                read_json_units(files, None), partitions=get_partition_columns
            ),
            folder,
            "append",
        )
    else:
        lines = (
            files.lines()
            .withColumns(get_partition_columns(col(FILE_PATH)))
            .drop(FILE_PATH)
        )
        write(
            lines,
            file_format.name,
            folder.uri,
            mode="append",
            partition_by=_DATASET_COLUMNS,
        )


def _count_target_records(target: Location) -> DataFrame:
    spark = target.spark
    if not target.count_matches(f"{escape_glob(target.uri)}/{SOURCE_FORMAT}=*"):
        schema = (
            f"{SOURCE_FOLDER} string, format string, n_records long, n_corrupt long"
        )
        return spark.createDataFrame([], schema).limit(0)
    is_corrupt = (col(SOURCE_FORMAT) == JSON.name) & col("value").startswith(
        CORRUPT_RECORD_PREFIX
    )
    lines = select_files(spark, TEXT, target.uri, name_filter="part-*").lines()
    return lines.groupBy(SOURCE_FOLDER, col(SOURCE_FORMAT).alias("format")).agg(
        count_if(~is_corrupt).alias("n_records"),
        count_if(is_corrupt).alias("n_corrupt"),
    )
