"""Byte-for-byte backups of a folder that is about to be replaced."""

from pyspark.sql import DataFrame, SparkSession

from cartage.errors import Refused
from cartage.sinks.checks import check_no_overlap, check_destination
from cartage.sinks.copying import copy_files
from cartage.sinks.staging import Replacement, renames_are_cheap
from cartage.sources.listing import list_files
from cartage.sources.storage import Location


def back_up(spark: SparkSession, folder: str, backup_folder: str) -> DataFrame:
    """Copy every file under ``folder`` to the same relative path under ``backup_folder``.

    Hidden and empty files are included, and a missing folder produces an empty backup. Blocks
    until the copy is complete, then returns a manifest with ``path``, ``size_bytes`` and ``md5``
    per file. On a filesystem, the backup folder only becomes visible once it is complete.
    """
    source = Location(spark, folder)
    backup = Location(spark, backup_folder)
    check_destination(backup)
    check_no_overlap(source, backup, "backup_overlaps")
    if backup.has_entries():
        raise Refused("backup_exists", f"{backup} is not empty")
    files_df = list_files(spark, folder)
    if not renames_are_cheap(backup):
        return copy_files(files_df, source, backup)
    with Replacement(backup) as replacement:
        return copy_files(files_df, source, replacement.folder)
