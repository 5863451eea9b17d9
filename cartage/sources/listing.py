"""List all files under a folder as a DataFrame, including hidden and empty files.

Spark's built-in file sources skip both, so they cannot be used for backups or complete file
inventories.
"""

import math
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartage.functions.columns import union_all
from cartage.session import get_total_cores, materialize_with_counts
from cartage.sources.storage import Location
from cartage.sources.store import task_filesystem

_ENTRY_SCHEMA = (
    "path string, size_bytes bigint, modified_micros bigint, is_folder boolean"
)
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str, levels: float = math.inf) -> DataFrame:
    """Return each file's ``path`` relative to ``folder``, ``size_bytes`` and UTC ``modified_at``.

    The tree is traversed breadth-first to a depth of ``levels``. Folders are repartitioned at each
    level so that no single task lists a whole large subtree. The result is materialized as a
    snapshot at call time. A missing folder produces an empty result.
    """
    list_folders = _make_folder_lister(*task_filesystem(Location(spark, folder)))
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    files_by_level = []
    is_folder, n_folders = col("is_folder"), 1
    while n_folders and len(files_by_level) < levels:
        listing = folders.mapInArrow(list_folders, _ENTRY_SCHEMA)
        entries, n_folders = materialize_with_counts(listing, "listing", is_folder)
        files_by_level.append(entries.filter(~is_folder))
        folders = entries.filter(is_folder).select("path")
        if n_folders > 1:
            folders = folders.repartition(
                min(n_folders, get_total_cores(spark)), "path"
            )
    return union_all(files_by_level).selectExpr(
        "path",
        "size_bytes",
        "TIMESTAMP_NTZ '1970-01-01' + modified_micros * INTERVAL 1 MICROSECOND AS modified_at",
    )


def _make_folder_lister(filesystem: arrow_fs.FileSystem, root: str):
    """Return a ``mapInArrow`` function that lists the entries of each input folder."""
    prefix = root.rstrip("/") + "/"

    def to_row(entry: arrow_fs.FileInfo) -> dict:
        return {
            "path": entry.path[len(prefix) :],
            "size_bytes": entry.size or 0,
            "modified_micros": (entry.mtime_ns or 0) // 1000,
            "is_folder": entry.type == arrow_fs.FileType.Directory,
        }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (folder for batch in batches for folder in batch["path"].to_pylist())
        selectors = (
            arrow_fs.FileSelector(prefix + path, allow_not_found=True)
            for path in folders
        )
        entries = chain.from_iterable(map(filesystem.get_file_info, selectors))
        while rows := list(map(to_row, islice(entries, _ENTRIES_PER_BATCH))):
            yield pa.RecordBatch.from_pylist(rows)

    return list_folders
