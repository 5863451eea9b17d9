"""Export a DataFrame as a single sorted CSV file, for consumers that cannot read part files.

``coalesce(1)`` would sort and encode everything in one task. Instead, the data is range-partitioned,
sorted and encoded across the cluster, and the part files are concatenated as raw bytes. On a mounted
filesystem, tasks write in parallel at their own offsets; elsewhere, one task streams all the parts.
"""

import csv
import io
import shutil
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    split_part,
)
from pyspark.sql.types import StringType

from cartage.errors import Refused
from cartage.formats import CSV
from cartage.functions.columns import temp_column_name, named
from cartage.session import get_total_cores, new_scratch_path
from cartage.sinks.checks import check_destination, check_file_not_input
from cartage.sinks.outputs import FORMAT_OPTIONS, check_columns
from cartage.sinks.staging import Replacement, recover_swap
from cartage.sinks.writer import WriteReport, reporting_failure
from cartage.sources.lines import sum_preceding
from cartage.sources.listing import list_files
from cartage.sources.storage import Location, UniqueFolder
from cartage.sources.store import task_filesystem

_CHUNK_BYTES = 8 << 20


def write_sorted_file(df: DataFrame, path: str, order_by: Sequence[str]) -> WriteReport:
    """Write one UTF-8 CSV file with a header to ``path``, escaping quotes by doubling (RFC 4180).

    Rows are sorted ascending by ``order_by``, with nulls first, strings by code point and NaN last.
    CSV cannot distinguish empty strings from nulls, so they sort as null. An existing file stays in
    place until the new one is complete, and is then retained as in any staged write.
    """
    spark = df.sparkSession
    target = Location(df.sparkSession, path)
    check_columns(CSV, df.schema)
    check_destination(target.parent or target)
    if target.is_folder():
        raise Refused("destination_is_folder", target.uri)
    check_file_not_input(df, target)
    recover_swap(target)

    parts_folder = UniqueFolder(
        Location(spark, new_scratch_path(spark, "export")), "parts"
    )
    try:
        with reporting_failure(target), Replacement(target) as replacement:
            n_rows = _write_parts(df, order_by, parts_folder)
            target.parent.make_folder()
            _concatenate_parts(
                _encode_header(df.columns), parts_folder, replacement.folder
            )
    finally:
        parts_folder.discard()
    backup_uri = replacement.displaced and replacement.displaced.uri
    return WriteReport("written", n_rows, displaced=backup_uri)


def _write_parts(df: DataFrame, order_by: Sequence[str], folder: Location) -> int:
    string_cols = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    normalized_df = df.withColumns(
        {name: nullif(named(name), lit("")) for name in string_cols}
    )
    # Sort by the remaining columns too, for a deterministic order. Salting with the source
    # partition ID spreads large numbers of duplicate rows across tasks to avoid skew.
    salt_col = temp_column_name("tie")
    observation = Observation()
    sort_keys = map(named, dict.fromkeys([*order_by, *df.columns, salt_col]))
    sorted_df = (
        normalized_df.withColumn(salt_col, spark_partition_id())
        .orderBy(*sort_keys)
        .drop(salt_col)
    )
    options = {"escape": '"', "quoteAll": len(df.columns) == 1, "maxRecordsPerFile": 0}
    observed_df = sorted_df.observe(observation, count("*").alias("rows"))
    observed_df.write.options(**FORMAT_OPTIONS[CSV], **options).csv(
        folder.uri, compression="none"
    )
    return observation.get["rows"]


def _encode_header(names: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(names)
    return buffer.getvalue().removesuffix("\r\n").encode() + b"\n"


def _concatenate_parts(header: bytes, parts_folder: Location, file: Location) -> None:
    """Concatenate the header and parts. Task retries write the same bytes at the same offsets."""
    (source_fs, root), (target_fs, target) = task_filesystem(
        parts_folder
    ), task_filesystem(file)
    can_seek = target_fs.type_name == "local"
    with target_fs.open_output_stream(target, compression=None) as stream:
        stream.write(header)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with (
            open(target, "r+b")
            if can_seek
            else target_fs.open_output_stream(target, None)
        ) as out:
            if not can_seek:
                out.write(header)
            for part in (part for batch in batches for part in batch.to_pylist()):
                if can_seek:
                    out.seek(len(header) + part["offset"])
                with source_fs.open_input_stream(f"{root}/{part['path']}") as source:
                    shutil.copyfileobj(source, out, _CHUNK_BYTES)
        yield from ()

    # There is only one row per part file, so an unpartitioned window is cheap.
    window = Window.orderBy(split_part("path", lit("-"), lit(2)).cast("int"))
    parts_df = list_files(parts_folder.spark, parts_folder.uri, levels=1).filter(
        col("path").startswith("part-")
    )
    offsets_df = parts_df.select(
        "path", sum_preceding(col("size_bytes"), window).alias("offset")
    )
    partitioned_df = offsets_df.repartition(
        get_total_cores(parts_folder.spark) if can_seek else 1
    ).sortWithinPartitions("offset")
    partitioned_df.mapInArrow(copy_parts, "path string").write.format("noop").mode(
        "append"
    ).save()
