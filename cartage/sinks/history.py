"""Versioned dataset writes, with rollback and restore.

See :mod:`cartage.sources.version_log` for the layout. This module never moves, modifies or deletes
a committed version, so neither a failure nor a rollback can lose one.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif

from cartage.errors import Refused
from cartage.sources.storage import Location, UniqueFolder, escape_glob
from cartage.sources.version_log import VERSIONS_FOLDER, Commit, VersionLog

_COMMIT_SCHEMA = (
    "number int, action string, version int, folder string, committed_at timestamp"
)


class NewVersion:
    """Context manager that commits data written to ``folder`` as the current version on success.

    After the commit, ``displaced`` is the previous version's folder. Files that were in the
    destination before it was versioned stay in place and are registered as its first version.
    """

    def __init__(self, destination: Location):
        self._log = VersionLog(destination)
        started_at = f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
        self.folder = UniqueFolder(destination / f"{VERSIONS_FOLDER}/data", started_at)
        self.displaced: Location | None = None
        self.version: int | None = None

    def __enter__(self) -> "NewVersion":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self.folder.discard()
            return
        previous_commit = self._log.current()
        if previous_commit is None and self._log.dataset.entries(at_most=1) is None:
            previous_commit = self._log.append("adopt", "")
        relative_path = f"{VERSIONS_FOLDER}/data/{self.folder.name}"
        self.version = self._log.append("write", relative_path).version
        self.displaced = previous_commit and self._log.folder_of(previous_commit)


def roll_back(spark: SparkSession, path: str) -> Commit:
    """Undo the last write or restore of a versioned dataset. Repeated calls roll back further.

    Raises :class:`~cartage.Refused` without modifying any files if there is no earlier version.
    """
    log = _get_version_log(spark, path)
    undo_to = log.current().undo_to
    if undo_to is None:
        raise Refused("no_earlier_version", log.dataset.uri)
    return _commit_existing_version(log, log.commit(undo_to), "rollback")


def restore(spark: SparkSession, path: str, version: int) -> Commit:
    """Make a retained version current again, without reading or writing any data files."""
    log = _get_version_log(spark, path)
    target_commit = log.commit(version)
    if target_commit is None or target_commit.version != version:
        raise Refused("unknown_version", f"{log.dataset} has no version {version}")
    return _commit_existing_version(log, target_commit, "restore")


def history(spark: SparkSession, path: str) -> DataFrame:
    """Return each commit's ``number``, ``action``, ``version``, data ``folder`` and timestamp.

    ``is_current`` flags commits that point to the current version. Other folders may have expired.
    """
    log = _get_version_log(spark, path)
    commits_df = spark.read.schema(_COMMIT_SCHEMA).json(
        escape_glob(log.folder.uri), mode="DROPMALFORMED"
    )
    folder_uri = concat_ws("/", lit(log.dataset.uri), nullif(col("folder"), lit("")))
    is_current = col("version") == log.current().version
    return commits_df.withColumns({"folder": folder_uri, "is_current": is_current})


def _get_version_log(spark: SparkSession, path: str) -> VersionLog:
    dataset = Location(spark, path)
    if dataset.bucket_is_missing():
        raise Refused("no_destination_bucket", dataset.bucket)
    if (log := VersionLog(dataset)).current() is None:
        raise Refused("not_versioned", f"{dataset} has no versions")
    return log


def _commit_existing_version(
    log: VersionLog, target_commit: Commit, action: str
) -> Commit:
    if not log.folder_of(target_commit).has_entries():
        raise Refused("version_expired", f"{log.folder_of(target_commit)} is gone")
    return log.append(action, target_commit.folder, like=target_commit)
