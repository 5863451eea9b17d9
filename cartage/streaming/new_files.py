"""Incremental file ingestion: each run copies only the files not yet processed."""

import io
import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from cartage.errors import Refused
from cartage.functions.paths import has_hidden_name, scanned_path
from cartage.session import get_total_cores, materialize_with_counts
from cartage.sources.lines import LINE_POSITION, SPLIT, number_lines
from cartage.sources.listing import list_files
from cartage.sources.ranges import FILE_PATH
from cartage.sources.selection import listing_settings
from cartage.sources.storage import Location, escape_glob
from cartage.sources.store import task_filesystem
from cartage.streaming.batches import file_stream, read_batches, start, write_batch

log = logging.getLogger(__name__)

COPIED_LINE_SCHEMA = "path string, line_no bigint, value string, run_no int"

_CHUNK_CHARS = 1 << 20


def copy_new_files(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    run_no: int,
    copy_hidden: bool = False,
) -> DataFrame:
    """Append the lines of the files under ``source`` that no earlier run has copied.

    Each row records its source ``path``, its ``line_no`` in that file, and this ``run_no``. Files
    are identified by path only, regardless of modification time, and are not reopened once copied.
    ``checkpoint`` is the streaming checkpoint folder, which persists the copied paths.

    A file with a path segment that starts with ``_`` or a dot is treated as incomplete, and is
    copied once it is renamed. Such files are counted in a warning and returned, with ``path``,
    ``size_bytes`` and ``modified_at``. With ``copy_hidden`` they are copied like any other file.
    """
    root = Location(spark, source)
    if not root.is_folder():
        raise Refused("missing_source", root.uri)
    if root.contains(Location(spark, destination)):
        raise Refused(
            "destination_in_source", f"{destination} would be read as new files"
        )

    def append(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(
            batch.withColumn(LINE_POSITION, monotonically_increasing_id())
        )
        lines = numbered.select(
            col(FILE_PATH).alias("path"),
            "line_no",
            "value",
            lit(run_no).alias("run_no"),
        )
        write_batch(lines, "parquet", destination, batch_id)

    with listing_settings(spark):
        raw_stream = file_stream(spark).text(escape_glob(root.uri))
        df = raw_stream.select(
            scanned_path(root.path_in_filesystem).alias(FILE_PATH),
            col("_metadata.file_block_start").alias(SPLIT),
            "value",
        )
        start(
            df.filter(~has_hidden_name(col(FILE_PATH))), checkpoint, append
        ).awaitTermination()
    hidden_df = list_files(spark, source).filter(has_hidden_name(col("path")))
    hidden_df, n_hidden = materialize_with_counts(hidden_df, "hidden-files", lit(True))
    if n_hidden and copy_hidden:
        _copy_hidden_files(
            root, hidden_df.select("path"), Location(spark, destination), run_no
        )
        return hidden_df.limit(0)
    if n_hidden:
        log.warning("left %d files with hidden names in %s", n_hidden, root)
    return hidden_df


def _copy_hidden_files(
    root: Location, paths: DataFrame, target: Location, run_no: int
) -> None:
    """Copy new hidden files by reading them with Arrow in tasks, since Spark's sources skip them.

    Completed output batches act as the checkpoint for these files.
    """
    spark, (filesystem, folder) = root.spark, task_filesystem(root)
    prefix = f"{escape_glob(target.uri)}/batch=hidden-"
    n_batches = target.count_matches(f"{prefix}*/_SUCCESS")
    copied = spark.read.schema(COPIED_LINE_SCHEMA).parquet(
        *(f"{prefix}{n}" for n in range(n_batches))
    )
    new_paths = paths.join(copied.select("path").distinct(), "path", "left_anti")

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            input_stream = filesystem.open_input_stream(f"{folder}/{path}")
            line_no = 1
            with io.TextIOWrapper(input_stream, "utf-8-sig", "replace") as reader:
                while lines := reader.readlines(_CHUNK_CHARS):
                    line_nos, line_no = range(
                        line_no, line_no + len(lines)
                    ), line_no + len(lines)
                    columns = (
                        [path] * len(lines),
                        line_nos,
                        [x.removesuffix("\n") for x in lines],
                    )
                    yield pa.record_batch(list(columns), ["path", "line_no", "value"])

    repartitioned_paths = new_paths.repartition(get_total_cores(spark), "path")
    lines = repartitioned_paths.mapInArrow(
        read_lines, "path string, line_no bigint, value string"
    )
    lines = lines.withColumn("run_no", lit(run_no))
    write_batch(lines, "parquet", target.uri, f"hidden-{n_batches}")


def read_copied_lines(spark: SparkSession, destination: str) -> DataFrame:
    """Read all lines that :func:`copy_new_files` has copied so far."""
    return read_batches(spark, "parquet", destination, COPIED_LINE_SCHEMA)
