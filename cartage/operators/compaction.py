"""Small-file compaction for line-delimited files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cartage.formats import TEXT
from cartage.functions.columns import quoted
from cartage.session import get_total_cores, materialize, materialize_with_counts
from cartage.sinks.checks import check_inputs_not_overwritten
from cartage.sinks.writer import write
from cartage.skew import salted_join
from cartage.sources.lines import LINE_POSITION, SPLIT, with_line_positions
from cartage.sources.selection import COMPRESSED_SUFFIX_PATTERN, FileSet, select_files
from cartage.sources.storage import Location

TARGET_BYTES = 128 << 20


def _files(spark: SparkSession, folder: str) -> FileSet:
    return select_files(spark, TEXT, folder, name_filter="*")


def _partition_line_stats(files: FileSet, key: str) -> DataFrame:
    """Compute ``n_files``, ``n_lines`` and uncompressed ``n_bytes`` per ``key=value`` partition."""
    return (
        files.lines()
        .groupBy(key, col("_metadata.file_path"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length("value") + 1).alias("n_bytes"),
        )
        .groupBy(key)
        .agg(
            count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def _partition_sizes(files: FileSet, key: str) -> DataFrame:
    """Get ``n_files`` and ``n_bytes`` per partition, reading files only if any are compressed."""
    listing_stats = (
        files.load(files.spark.read.format("binaryFile"))
        .groupBy(key)
        .agg(
            count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            bool_or(col("path").rlike(COMPRESSED_SUFFIX_PATTERN)).alias(
                "is_compressed"
            ),
        )
    )
    sizes, n_compressed = materialize_with_counts(
        listing_stats, "sizes", col("is_compressed")
    )
    return (
        materialize(_partition_line_stats(files, key), "sizes")
        if n_compressed
        else sizes
    )


def compact_lines(
    spark: SparkSession,
    source: str,
    destination: str,
    key: str,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact each ``key=value`` partition into line-delimited files of about ``target_bytes``.

    Line content is preserved but order is not, and the source is left intact. Each partition's
    output file count depends on its size, and each file gets its own task, so a heavily skewed
    partition is written in parallel across the cluster.

    Returns each partition's input file count, and the line, byte and file counts read back from
    the output.
    """
    files = _files(spark, source)
    if not files.has_subfolders(key):
        counts_ddl = (
            "n_files_before long, n_lines long, n_bytes long, n_files_after long"
        )
        return spark.createDataFrame([], f"{quoted(key)} string, {counts_ddl}")
    lines = files.lines()
    check_inputs_not_overwritten(lines, Location(spark, destination))
    input_stats = _partition_sizes(files, key)
    file_counts = input_stats.select(
        key, ceil(col("n_bytes") / target_bytes).alias("_files")
    )
    total_bytes = input_stats.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(get_total_cores(spark), math.ceil(total_bytes / target_bytes))

    # Hashing the line position spreads identical lines across files and is stable on task retry.
    hashed_lines = with_line_positions(lines).select(
        key, "value", xxhash64(SPLIT, LINE_POSITION).alias("_draw")
    )
    file_index = pmod("_draw", coalesce("_files", lit(1)))
    task_id = pmod(F.hash(key) + file_index, lit(n_tasks)).cast("int")
    joined = salted_join(
        hashed_lines, file_counts.filter(col("_files") > 1), [key], "left"
    )
    compacted = joined.repartitionById(n_tasks, task_id).select("value", key)
    write(compacted, TEXT.name, destination, partition_by=[key])

    output_stats = _partition_line_stats(_files(spark, destination), key)
    return (
        input_stats.select(key, col("n_files").alias("n_files_before"))
        .join(output_stats.withColumnRenamed("n_files", "n_files_after"), key, "left")
        .select(key, "n_files_before", "n_lines", "n_bytes", "n_files_after")
    )
