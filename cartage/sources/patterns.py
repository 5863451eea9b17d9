"""Expand glob patterns on the executors, one folder level at a time.

A Hadoop glob lists folders sequentially on the driver and keeps every match in driver memory.
This module distributes each level's folders across tasks, which return one row per folder with
a match. Those folders are then passed to Spark, which lists them in parallel.
"""

import fnmatch
import glob
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs

from cartage.session import get_total_cores
from cartage.sources.ranges import CODECS
from cartage.sources.storage import Location
from cartage.sources.store import task_filesystem, tasks_can_open

# Above this many matching folders, fall back to Spark's own glob expansion.
MAX_FOLDERS = 100_000
# Assumed ratio of uncompressed to compressed file size.
COMPRESSION_RATIO = 16

# Folders with at most this many entries are read from the first listing page, without a Spark job.
_SMALL_LISTING_THRESHOLD = 32

_HIDDEN_PREFIXES = ("_", ".")
# Subfolders that Spark traverses: non-hidden ones and key=value partition folders.
_TRAVERSABLE_FOLDER = re.compile("[^_.]|_.*=", re.DOTALL)


class FolderMatch(NamedTuple):
    """Summary of the entries in ``folder`` that match the last segment of a glob pattern.

    ``folder`` is empty or ends with a slash. ``longest_text`` is the estimated uncompressed size
    of the largest matching file, in bytes.
    """

    folder: str
    has_files: bool
    has_folders: bool
    is_flat: bool
    longest_text: int


def expand_glob(root: Location, names: Sequence[str]) -> list[FolderMatch] | None:
    """Return the folders under ``root`` with a match for a glob, given as segments in ``names``.

    Returns ``None`` if there are too many folders or if only Hadoop can list them.
    """
    *parent_patterns, leaf_pattern = map(_name_pattern, names)
    if (
        not parent_patterns
        and (entries := root.entries(at_most=_SMALL_LISTING_THRESHOLD)) is not None
    ):
        return list(_summarize_matches("", entries, leaf_pattern))
    if not root.is_folder():
        return []
    if not tasks_can_open(root):
        return None
    list_folder = partial(_list_entries, *task_filesystem(root))

    def match_subfolders(
        pattern: re.Pattern, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for folder in _iter_folders(batches):
            subfolders = [
                name for name, is_folder, _ in list_folder(folder) if is_folder
            ]
            matching_paths = [
                f"{folder}{name}/" for name in subfolders if pattern.match(name)
            ]
            yield pa.record_batch({"folder": pa.array(matching_paths, pa.string())})

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in _iter_folders(batches):
            for match in _summarize_matches(folder, list_folder(folder), leaf_pattern):
                yield pa.RecordBatch.from_pylist([match._asdict()])

    folders = root.spark.range(1, numPartitions=1).selectExpr("'' AS folder")
    for pattern in parent_patterns:
        folders = folders.mapInArrow(
            partial(match_subfolders, pattern), "folder string"
        )
        folders = folders.repartition(get_total_cores(root.spark), "folder")
    flag_fields = "has_files boolean, has_folders boolean, is_flat boolean"
    matches = folders.mapInArrow(
        summarize, f"folder string, {flag_fields}, longest_text long"
    )
    rows = matches.orderBy("folder").limit(MAX_FOLDERS + 1).collect()
    return [FolderMatch(*row) for row in rows] if len(rows) <= MAX_FOLDERS else None


def _name_pattern(name: str) -> re.Pattern:
    """Compile a glob segment. Only ``*`` is a wildcard, and a leading one skips hidden names."""
    escaped_glob = "*".join(map(glob.escape, name.split("*")))
    return re.compile(
        "(?![_.])" * name.startswith("*") + fnmatch.translate(escaped_glob)
    )


def _iter_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (folder for batch in batches for folder in batch["folder"].to_pylist())


def _list_entries(
    filesystem: arrow_fs.FileSystem, root: str, folder: str
) -> Iterator[tuple]:
    selector = arrow_fs.FileSelector(
        f"{root.rstrip('/')}/{folder}", allow_not_found=True
    )
    for entry in filesystem.get_file_info(selector):
        yield entry.base_name, entry.type == arrow_fs.FileType.Directory, entry.size or 0


def _summarize_matches(
    folder: str, entries: Iterable[tuple], name: re.Pattern
) -> Iterator[FolderMatch]:
    max_size, has_folders, is_flat = -1, False, True
    for entry_name, is_folder, size in entries:
        is_match = name.match(entry_name) and not entry_name.startswith(
            _HIDDEN_PREFIXES
        )
        if is_folder:
            has_folders |= bool(is_match)
            is_flat &= not _TRAVERSABLE_FOLDER.match(entry_name)
        elif is_match:
            is_compressed = entry_name.rpartition(".")[2] in CODECS
            max_size = max(max_size, size * (COMPRESSION_RATIO if is_compressed else 1))
    if max_size >= 0 or has_folders:
        yield FolderMatch(folder, max_size >= 0, has_folders, is_flat, max_size)
