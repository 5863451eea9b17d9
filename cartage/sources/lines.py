"""Line ordering and numbering for files that are read in parallel.

A scan assigns whole splits to tasks and preserves line order within each split. Values that
depend on preceding lines are computed per split, then accumulated over a table with one row per
split, so no task has to process an entire large file.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from cartage.session import materialize
from cartage.sources.ranges import FILE_PATH

SPLIT = "_split"
LINE_POSITION = "_place"


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``SPLIT`` and ``LINE_POSITION``, the sort keys for each file's original line order."""
    return lines.withColumns(
        {
            SPLIT: col("_metadata.file_block_start"),
            LINE_POSITION: monotonically_increasing_id(),
        }
    )


def file_splits_window() -> WindowSpec:
    return Window.partitionBy(FILE_PATH).orderBy(SPLIT)


def sum_preceding(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of a window, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding), lit(0))


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``SPLIT`` and ``LINE_POSITION`` with ``line_no``, a 1-based line number per file.

    Positions within a split are consecutive, so one offset per split converts them to line
    numbers. Lines are not shuffled as long as the offset table is small enough to broadcast.
    """
    offset = sum_preceding(col("_lines"), file_splits_window()) + 1 - col("_first")
    split_offsets = (
        lines.groupBy(FILE_PATH, SPLIT)
        .agg(count("*").alias("_lines"), F.min(LINE_POSITION).alias("_first"))
        .select(FILE_PATH, SPLIT, offset.alias("_shift"))
    )
    return (
        lines.join(materialize(split_offsets, "splits"), [FILE_PATH, SPLIT], "left")
        .withColumn("line_no", col(LINE_POSITION) + col("_shift"))
        .drop("_shift", SPLIT, LINE_POSITION)
    )
