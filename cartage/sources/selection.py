"""Resolve a read path to a single file, the files in a folder, or the matches of a glob.

The same rules apply on every filesystem. Given the path ``p`` and the format's extension ``e``
(empty for the custom format), the first matching rule is used:

========================  ===========================================================
``p`` contains ``*``      the files it matches, with ``e`` added after a final ``*``
``p`` is a folder         ``p/*e``
``p`` + ``e`` is a file   that file
``p`` is a file           that file, if it ends in ``e``
========================  ===========================================================

``*`` is the only wildcard. It never matches a slash or a hidden name (one that starts with ``_``
or a dot). The custom format also reads the files directly inside a matched folder.
A versioned folder resolves to its current version.
"""

import logging
import math
import re
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from cartage.errors import Refused
from cartage.formats import CSV, CUSTOM, JSON, Format
from cartage.functions.columns import named
from cartage.functions.paths import is_hidden_name, scanned_path
from cartage.session import (
    get_total_cores,
    settings,
    get_size_setting,
    get_task_memory,
    filter_unset_settings,
)
from cartage.sources import patterns
from cartage.sources.ranges import (
    COMPRESSED_SUFFIX_PATTERN,
    FILE_PATH,
    UNKNOWN_END,
    LargeFiles,
    SourceFile,
)
from cartage.sources.storage import Location, escape_glob
from cartage.sources.store import task_filesystem, tasks_can_open
from cartage.sources.version_log import current_folder

log = logging.getLogger(__name__)

# A file's text is loaded whole only up to this size, and only if task memory is at least
# _MEMORY_HEADROOM times as large. Larger files are read by byte range, with the same result.
WHOLE_TEXT_BYTES = 16 << 20
_MEMORY_HEADROOM = 32

_IGNORE_STREAM_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Override Spark's defaults of one listing task per file and partition type inference."""
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_total_cores(spark)
        ),
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    return settings(spark, filter_unset_settings(spark, conf))


@dataclass(frozen=True)
class FileSet:
    """The files selected by a read path.

    ``root`` is the deepest folder in the path before any wildcard, and ``globs`` are the Hadoop
    patterns to load. Spark recurses into any folder that a glob matches, so in that case
    ``wanted`` is a regex for the relative paths to keep. Only files whose names match
    ``name_filter`` are read. With ``has_folder_columns``, the glob is a folder whose
    ``key=value`` subfolders become partition columns. ``longest_text`` is the estimated
    uncompressed size of the largest file, or infinity if unknown.
    """

    root: Location
    globs: tuple[str, ...]
    wanted: str | None = None
    name_filter: str | None = None
    has_folder_columns: bool = False
    longest_text: float = math.inf

    @property
    def is_empty(self) -> bool:
        return not self.globs

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @cached_property
    def _path(self) -> Column:
        return scanned_path(self.root.path_in_filesystem)

    def load(self, reader: DataFrameReader) -> DataFrame:
        """Scan the files with a reader whose format and options are already set."""
        if self.name_filter is not None:
            reader = reader.option("pathGlobFilter", self.name_filter)
        reader = reader.option("recursiveFileLookup", not self.has_folder_columns)
        # Stop Spark from looking for streaming metadata under a glob and warning that it is missing.
        metadata_conf = {} if self.has_folder_columns else _IGNORE_STREAM_METADATA_CONF
        with listing_settings(self.spark), settings(self.spark, metadata_conf):
            df = reader.load(list(self.globs))
        # A filter on file metadata prunes whole files before any is opened.
        return df if self.wanted is None else df.filter(self._path.rlike(self.wanted))

    def has_subfolders(self, key: str) -> bool:
        """Return True if partitioned by ``key``, False if empty; otherwise raise ``Refused``."""
        if self.root.count_matches(f"{self.globs[0]}/{escape_glob(key)}=*"):
            return True
        if self.root.has_entries():
            raise Refused(
                "no_input_files", f"{self.root} has no subfolder named {key}=VALUE"
            )
        return False

    def with_paths(self, scan: DataFrame, name: str = FILE_PATH) -> DataFrame:
        """Add each row's relative file path to a scan. The column is pruned if unused."""
        return scan.withColumn(name, self._path)

    def lines(self, **options) -> DataFrame:
        """Read one row per line into ``value``. Large files are split across tasks."""
        return self.with_paths(
            self.load(self.spark.read.format("text").options(**options))
        )

    def whole_texts(self) -> DataFrame:
        """Read one row per non-empty file into ``value``.

        Spark's ``binaryFile`` source opens files several times faster than its text source, but
        it does not decompress them and makes one extra request per file on an object store.
        """
        name_pattern = self.name_filter or "".join(self.globs[:1])
        is_uncompressed = name_pattern.endswith((CSV.extension, JSON.extension))
        if not is_uncompressed or self.root.bucket is not None:
            return self.lines(wholetext=True)
        files = self.load(self.spark.read.format("binaryFile"))
        partition_columns = map(
            named, files.columns[files.columns.index("content") + 1 :]
        )
        text = col("content").cast("string").alias("value")
        return self.with_paths(files.select(text, *partition_columns))

    def large_files(self, scan: DataFrame, limit: int) -> LargeFiles | None:
        """Return the files to read by byte range, or ``None`` if there are none.

        These are the files with over ``limit`` bytes of text, provided that tasks can open them.
        ``scan`` must be a scan of this file set.
        """
        if self.longest_text <= limit:
            return None
        is_size_unknown = math.isinf(self.longest_text)
        if (
            is_size_unknown
            and scan.filter(exceeds_size_limit(limit)).rdd.getNumPartitions() == 0
        ):
            return None
        if not tasks_can_open(self.root):
            log.warning(
                "only Hadoop can open %s, so its large files are read whole", self.root
            )
            return None
        files = self.load(self.spark.read.format("binaryFile")).filter(
            exceeds_size_limit(limit)
        )
        partition_columns = map(
            named, files.columns[files.columns.index("content") + 1 :]
        )
        is_compressed = col("path").rlike(COMPRESSED_SUFFIX_PATTERN)
        ranges = self.with_paths(files).select(
            struct(*partition_columns, FILE_PATH).alias("file"),
            lit(0).cast("long").alias("start"),
            when(is_compressed, UNKNOWN_END).otherwise(col("length")).alias("end"),
        )
        totals = F.sum(col("length") * (~is_compressed).cast("int")), count_if(
            is_compressed
        )
        n_bytes, n_compressed = files.agg(*totals).first()
        block_size = max(limit // 8, 4)
        max_split = get_size_setting(self.spark, "spark.sql.files.maxPartitionBytes")
        split = min(
            max_split, max(block_size, math.ceil(n_bytes / get_total_cores(self.spark)))
        )
        open_file = partial(SourceFile, *task_filesystem(self.root), block_size)
        return LargeFiles(
            ranges, open_file, split, math.ceil(n_bytes / split) + n_compressed
        )


def whole_text_limit(spark: SparkSession) -> int:
    return min(WHOLE_TEXT_BYTES, get_task_memory(spark) // _MEMORY_HEADROOM)


def exceeds_size_limit(limit: int) -> Column:
    """Match scanned files that tasks can decode and whose estimated text size exceeds ``limit``."""
    name = col("_metadata.file_name")
    ratio = when(name.rlike(COMPRESSED_SUFFIX_PATTERN), patterns.COMPRESSION_RATIO)
    ratio = ratio.when(name.rlike(r"\.(?:deflate|lz4|snappy)\z"), 0).otherwise(1)
    return col("_metadata.file_size") * ratio > limit


def select_files(
    spark: SparkSession, file_format: Format, path: str, name_filter: str | None = None
) -> FileSet:
    """Resolve a read path to a :class:`FileSet`, or raise ``Refused`` if it is invalid.

    ``name_filter`` is a glob for file names, such as ``*.json.gz``. It replaces the extension
    rule for a folder, and turns its ``key=value`` subfolders into string partition columns.
    """
    location = Location(spark, path)
    if location.bucket_is_missing():
        raise Refused("no_source_bucket", location.bucket)
    extension = file_format.extension
    if name_filter is not None:
        if not location.is_folder():
            raise Refused("missing_source", f"{location} is not a folder")
        root = current_folder(location)
        return FileSet(
            root, (escape_glob(root.uri),), None, name_filter, has_folder_columns=True
        )
    if "*" in location.uri:
        pattern = (
            location.uri + extension if location.uri.endswith("*") else location.uri
        )
        offset = pattern.rindex("/", 0, pattern.index("*")) + 1
        return _select_by_pattern(
            Location(spark, pattern[:offset]), pattern[offset:], file_format
        )
    if location.is_folder():
        return _select_by_pattern(location, f"*{extension}", file_format)
    with_extension = Location(spark, location.uri + extension)
    if with_extension.is_file():
        return _select_single_file(with_extension)
    if not location.is_file():
        raise Refused("missing_source", location.uri)
    if not location.name.endswith(extension):
        raise Refused("wrong_extension", f"{location} does not end in {extension}")
    return _select_single_file(location)


def _select_single_file(file: Location) -> FileSet:
    return FileSet(
        file.parent, () if is_hidden_name(file.name) else (escape_glob(file.uri),)
    )


def _select_by_pattern(root: Location, pattern: str, file_format: Format) -> FileSet:
    root = current_folder(root)
    segments = pattern.split("/")
    base = escape_glob(root.uri.rstrip("/")) + "/"
    name_glob = _visible_glob(segments[-1])
    include_subfolders = file_format is CUSTOM
    depth_regex = "/".join(["[^/]+"] * len(segments))
    regex = rf"\A{depth_regex}{'(/[^_./][^/]*)?' * include_subfolders}\z"
    matches = patterns.expand_glob(root, segments)
    if matches is None:
        glob = base + "/".join(map(_visible_glob, segments))
        is_empty = not tasks_can_open(root) and root.count_matches(glob) == 0
        return FileSet(root, () if is_empty else (glob,), regex)

    matches = [m for m in matches if m.has_files or include_subfolders]
    has_folders = any(m.has_folders for m in matches)
    if has_folders and include_subfolders:
        return FileSet(
            root,
            tuple(base + escape_glob(m.folder) + name_glob for m in matches),
            regex,
        )

    def build_glob(match: patterns.FolderMatch) -> str:
        # Spark lists a flat folder once, whereas a glob also costs a lookup for every match.
        folder = base + escape_glob(match.folder)
        is_hidden = is_hidden_name(folder.split("/")[-2])
        return folder if match.is_flat and not is_hidden else folder + name_glob

    max_size = max((m.longest_text for m in matches), default=0)
    globs = tuple(map(build_glob, matches))
    return FileSet(
        root, globs, regex if has_folders else None, name_glob, longest_text=max_size
    )


def _visible_glob(name: str) -> str:
    """Convert a path segment to a Hadoop glob in which a leading ``*`` skips hidden names."""
    first, *rest = (escape_glob(literal) for literal in re.split(r"\*+", name))
    if first or not rest:
        return "*".join([first, *rest])
    star_may_be_empty = rest[0] and not is_hidden_name(rest[0])
    return ("{,[^_.]*}" if star_may_be_empty else "[^_.]*") + "*".join(rest)
