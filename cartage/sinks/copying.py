"""Distributed byte-for-byte file copies, run on the executors."""

import hashlib
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from cartage.session import get_total_cores, materialize
from cartage.sinks.staging import renames_are_cheap
from cartage.sources.storage import Location, WorkFolder
from cartage.sources.store import task_filesystem

MANIFEST_SCHEMA = "path string, size_bytes bigint, md5 string"

# Approximate bytes copied per task, and so the amount a task recopies if its executor is lost.
TASK_BYTES = 1 << 30
# Estimated cost of opening and closing a file, expressed as bytes copied in the same time.
_BYTES_PER_FILE = 1 << 20
_CHUNK_BYTES = 8 << 20


def copy_files(files_df: DataFrame, source: Location, target: Location) -> DataFrame:
    """Copy each ``path`` in ``files_df`` from ``source`` to the same path under ``target``.

    ``files_df`` must also have ``size_bytes``, and is evaluated twice. Blocks until all copies are
    complete, then returns a manifest with ``path``, ``size_bytes`` and ``md5`` per file. Files are
    streamed, so their size is not limited by memory.
    """
    partitioned_df = _repartition_by_size(files_df)
    target.make_folder()
    staging_folder = (
        WorkFolder(target, "copying") if renames_are_cheap(target) else None
    )
    try:
        if staging_folder is not None:
            staging_folder.make_folder()
        copier = _make_file_copier(
            *task_filesystem(source),
            *task_filesystem(target),
            None if staging_folder is None else task_filesystem(staging_folder)[1],
        )
        return materialize(
            partitioned_df.mapInArrow(copier, MANIFEST_SCHEMA), "manifest"
        )
    finally:
        if staging_folder is not None:
            staging_folder.discard()


def compute_checksums(files_df: DataFrame, folder: Location) -> DataFrame:
    """Return ``path`` and ``md5`` for each file. See :func:`copy_files` for ``files_df``."""
    filesystem, root = task_filesystem(folder)

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            digest = hashlib.md5(usedforsecurity=False)
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as reader:
                while chunk := reader.read(_CHUNK_BYTES):
                    digest.update(chunk)
            yield pa.record_batch({"path": [path], "md5": [digest.hexdigest()]})

    return _repartition_by_size(files_df).mapInArrow(
        hash_files, "path string, md5 string"
    )


def _repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Hash-partition small files, and add one partition per file of at least ``TASK_BYTES``."""
    is_large = col("size_bytes") >= TASK_BYTES
    small_cost_expr = F.sum(when(~is_large, col("size_bytes") + _BYTES_PER_FILE))
    small_cost, n_large = files_df.agg(small_cost_expr, count_if(is_large)).first()
    n_tasks = max(
        get_total_cores(files_df.sparkSession),
        math.ceil((small_cost or 0) / TASK_BYTES),
    )
    small_files_df = (
        files_df.filter(~is_large).select("path").repartition(n_tasks, "path")
    )
    if not n_large:
        return small_files_df
    return (
        files_df.filter(is_large)
        .select("path")
        .repartition(n_large)
        .union(small_files_df)
    )


def _make_file_copier(
    source_fs: arrow_fs.FileSystem,
    source_root: str,
    target_fs: arrow_fs.FileSystem,
    target_root: str,
    staging_root: str | None,
):
    """Return a ``mapInArrow`` function that copies files and emits a manifest row for each.

    A failed or speculative task never leaves a partial file. On a filesystem, each copy is written
    under ``staging_root`` and then moved; an object store only exposes complete objects.
    """
    has_folders = target_fs.type_name != "s3"

    def copy_file(path: str) -> dict:
        final_path = f"{target_root}/{path}"
        write_path = (
            final_path if staging_root is None else f"{staging_root}/{uuid.uuid4().hex}"
        )
        if has_folders and "/" in path:
            target_fs.create_dir(final_path.rpartition("/")[0])
        digest = hashlib.md5(usedforsecurity=False)
        size = 0
        with (
            source_fs.open_input_stream(
                f"{source_root}/{path}", compression=None
            ) as reader,
            target_fs.open_output_stream(write_path, compression=None) as writer,
        ):
            while chunk := reader.read(_CHUNK_BYTES):
                digest.update(chunk)
                size += writer.write(chunk)
        if write_path != final_path:
            target_fs.move(write_path, final_path)
        return {"path": path, "size_bytes": size, "md5": digest.hexdigest()}

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist(
                    list(map(copy_file, batch["path"].to_pylist()))
                )

    return copy_batches
