"""File and folder operations on any filesystem supported by the session's Hadoop configuration.

Each operation acts on a single path or glob. This module does not read or write dataset contents.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Sequence
from itertools import product
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from cartage.errors import Refused

# Schemes on which a rename is a full copy.
OBJECT_STORE_SCHEMES = ("s3a", "s3", "gs", "oss", "wasb", "wasbs")

_NO_SUCH_BUCKET = ("FileNotFoundException", "UnknownStoreException")


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat a path literally."""
    return re.sub(r"[\\{}\[\]?*]", r"\\\g<0>", text)


def _java_error_name(error: Py4JJavaError) -> str:
    return error.java_exception.getClass().getSimpleName()


class Location:
    """A fully qualified path, which may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._new_path(path)
        try:
            self._fs = raw_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
        except Py4JJavaError as error:
            if _java_error_name(error) == "UnsupportedFileSystemException":
                raise Refused("unknown_scheme", path) from error
            if "ClassNotFoundException" in error.java_exception.toString():
                detail = f"Spark has no connector for {path}; s3a:// needs the hadoop-aws package"
                raise Refused("missing_connector", detail) from error
            raise
        self._path = self._fs.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return self._nearby(self._new_path(f"{self.uri.rstrip('/')}/{name}"))

    def _nearby(self, path: JavaObject) -> Location:
        """Return another location on this filesystem without copying the Hadoop configuration."""
        other = Location.__new__(Location)
        vars(other).update(vars(self), _path=path, uri=path.toString())
        return other

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location | None:
        parent_path = self._path.getParent()
        return None if parent_path is None else self._nearby(parent_path)

    @property
    def bucket(self) -> str | None:
        """The bucket name, or ``None`` if this path is not in an object store."""
        uri = self._path.toUri()
        return uri.getAuthority() if uri.getScheme() in OBJECT_STORE_SCHEMES else None

    @property
    def path_in_filesystem(self) -> str:
        """The path without its scheme and authority."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def has_entries(self) -> bool:
        return self.is_folder() and self._fs.listStatusIterator(self._path).hasNext()

    def bucket_is_missing(self) -> bool:
        """Check for a missing bucket by listing its first page; connecting does not verify it."""
        if self.bucket is None:
            return False
        try:
            self._fs.listStatusIterator(self._new_path("/")).hasNext()
        except Py4JJavaError as error:
            if _java_error_name(error) in _NO_SUCH_BUCKET:
                return True
            raise
        return False

    def count_matches(self, glob: str) -> int:
        """Count the files and folders on this filesystem that match a Hadoop glob."""
        matches = self._fs.globStatus(self._new_path(glob))
        return 0 if matches is None else len(matches)

    def entries(self, at_most: int) -> list[tuple[str, bool, int]] | None:
        """List entries as ``(name, is_folder, size)``, or return ``None`` if over ``at_most``.

        On an object store or HDFS this fetches one page of the listing, regardless of folder size.
        """
        if not self.is_folder():
            return []
        listing = self._fs.listStatusIterator(self._path)
        statuses = []
        while listing.hasNext():
            if len(statuses) == at_most:
                return None
            statuses.append(listing.next())
        return [(s.getPath().getName(), s.isDirectory(), s.getLen()) for s in statuses]

    def matching_names(self, glob: str) -> list[str]:
        """Return the names that match a glob. Intended for globs with few matches."""
        matches = self._fs.globStatus(self._new_path(glob))
        return [status.getPath().getName() for status in matches or []]

    def real_uri(self) -> str:
        """Return the URI with mount points and symlinks resolved. The path need not exist."""
        parent = self.parent
        if parent is not None and not self.exists():
            return f"{parent.real_uri().rstrip('/')}/{self.name}"
        resolved = self._fs.resolvePath(self._path).toString()
        if resolved.startswith("file:"):
            return "file:" + os.path.realpath(resolved.removeprefix("file:"))
        return resolved

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is at or under this location, by literal or resolved URI."""
        return is_within(other.uri, self.uri) or is_within(
            other.real_uri(), self.real_uri()
        )

    def holds_any(self, file_uris: Sequence[str]) -> bool:
        """Return whether any of the files is under this location.

        ``file_uris`` must be sorted and in the form Spark reports. Symlinks are resolved once per
        filesystem, at the deepest common folder of its files. Uses binary search, so only a few
        URIs are accessed.
        """
        own_uris = (self.uri, self.real_uri())
        lo = 0
        count = len(file_uris)
        while lo < count:
            filesystem = re.match(r"[^/]*(?://[^/]*)?", file_uris[lo])[0]
            # "0" sorts immediately after "/".
            hi = bisect_left(file_uris, f"{filesystem}0", lo + 1, count)
            bounds = [file_uris[lo], file_uris[hi - 1]]
            prefix = os.path.commonprefix(bounds).rpartition("/")[0]
            common_root = Location(self.spark, f"{unquote(prefix)}/")
            for base, own_uri in product(
                (common_root.uri, common_root.real_uri()), own_uris
            ):
                if is_within(base, own_uri):
                    return True
                if is_within(own_uri, base):
                    subpath = (
                        self._new_path(own_uri[len(base.rstrip("/")) :])
                        .toUri()
                        .getRawPath()
                    )
                    index = bisect_left(file_uris, f"{prefix}{subpath}/", lo, hi)
                    if index < hi and file_uris[index].startswith(
                        f"{prefix}{subpath}/"
                    ):
                        return True
            lo = hi
        return False

    def is_among(self, file_uris: Sequence[str]) -> bool:
        """Return whether this file is in ``file_uris`` (sorted, in the form Spark reports)."""
        uri = self._path.toUri()
        encoded_uri = (
            f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"
        )
        index = bisect_left(file_uris, encoded_uri)
        return index < len(file_uris) and file_uris[index] == encoded_uri

    def create_note(self, text: str) -> None:
        """Create a small metadata file. Fails if the path already exists."""
        stream = self._fs.create(self._path, False)
        stream.write(text.encode())
        stream.close()

    def read_note(self) -> str:
        if not self.is_file():
            raise FileNotFoundError(self.uri)
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode(errors="replace")
        finally:
            stream.close()

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def rename_to(self, target: Location) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def move_files(self, target: Location, extension: str) -> None:
        """If this folder exists, move its files to ``target`` and replace their extensions."""
        for status in self._fs.listStatus(self._path) if self.exists() else ():
            path = status.getPath()
            name = path.getName().rpartition(".")[0] + extension
            if not self._fs.rename(path, self._new_path(target._path, name)):
                raise OSError(f"could not move {name} to {target}")


class UniqueFolder(Location):
    """A uniquely named folder in ``parent``. This is the only kind of folder we ever delete."""

    def __init__(self, parent: Location, prefix: str):
        vars(self).update(vars(parent / f"{prefix}-{os.urandom(8).hex()}"))

    def discard(self) -> None:
        self._fs.delete(self._path, True)


class WorkFolder(UniqueFolder):
    """A hidden :class:`UniqueFolder` with the same parent as ``sibling``."""

    def __init__(self, sibling: Location, purpose: str):
        if (parent := sibling.parent) is None:
            raise ValueError(f"{sibling} has no parent folder to work in")
        super().__init__(parent, f".{sibling.name}.{purpose}")


def is_within(uri: str, folder_uri: str) -> bool:
    """Return whether ``uri`` is at or under ``folder_uri``; ``/a/bc`` is not under ``/a/b``."""
    return f"{uri}/".startswith(f"{folder_uri.rstrip('/')}/")
