"""A common writer for all seven formats, with consistent save modes and safety checks."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cartage.errors import Refused, WriteFailed
from cartage.formats import PARQUET, find_format
from cartage.session import CASE_SENSITIVE_CONF, parsing_settings, settings
from cartage.sinks.backup import back_up
from cartage.sinks.checks import (
    check_no_overlap,
    check_destination,
    check_inputs_not_overwritten,
)
from cartage.sinks.history import NewVersion
from cartage.sinks.outputs import Output, TableOutput
from cartage.sinks.staging import KEEP_ALL, Replacement, recover_swap, renames_are_cheap
from cartage.sources.storage import Location
from cartage.sources.version_log import VersionLog

log = logging.getLogger(__name__)

SAVE_MODES = (
    "overwrite",
    "overwrite_partitions",
    "append",
    "error_if_exists",
    "ignore",
)

# Default folder for rejected rows. Readers skip it.
REJECTED_FOLDER = "_rejected"

_INCREMENTAL_MODES = ("append", "overwrite_partitions")


@dataclass(frozen=True)
class WriteReport:
    """The outcome and row counts of a write.

    Of the written rows, ``rows_carried`` counts corrupt records passed through as JSON, and
    ``rows_trimmed`` counts those that had JSON keys outside the caller's schema. ``displaced`` is
    the new location of the replaced data, ``version`` identifies a versioned write, and
    ``manifest`` lists the contents of the backup.
    """

    outcome: str
    rows_written: int = 0
    rows_carried: int = 0
    rows_rejected: int = 0
    displaced: str | None = None
    manifest: DataFrame | None = None
    rows_trimmed: int = 0
    version: int | None = None


def write(
    df: DataFrame,
    file_format: str,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    rejects_to: str | None = None,
    strict: bool = True,
    spark_options: Mapping[str, object] | None = None,
    **commit_options,
) -> WriteReport:
    """Write ``df`` as a folder of files. All checks run before any file is modified.

    :param mode: ``overwrite`` replaces the folder, and ``overwrite_partitions`` replaces only the
        ``partition_by`` partitions present in ``df``. ``append`` adds files. If the folder
        exists, ``error_if_exists`` raises an error and ``ignore`` skips the write.
    :param rejects_to: the Parquet folder for rejected rows, by default ``_rejected`` inside the
        destination. Rows are rejected if a Cartage reader flagged them as corrupt or if they
        cannot be represented in pipe-delimited output. JSON output passes corrupt records through
        instead, unless this folder is specified.
    :param strict: if false, pipes and line breaks in custom fields are written unchanged.
    :param spark_options: passed to Spark's writer, for example ``{"compression": "gzip"}``.
    :param commit_options: control how existing data is replaced; see :func:`commit`.
    """
    if mode == "overwrite_partitions" and not partition_by:
        raise ValueError("overwrite_partitions needs partition_by")
    output_format = find_format(file_format)
    allow_corrupt = rejects_to is None
    output = TableOutput(
        df, output_format, partition_by, strict, allow_corrupt, spark_options or {}
    )
    return commit(
        output, Location(df.sparkSession, path), mode, rejects_to, **commit_options
    )


def commit(
    output: Output,
    destination: Location,
    mode: str = "overwrite",
    rejects_to: str | None = None,
    *,
    backup_to: str | None = None,
    staged: bool | None = None,
    versioned: bool = False,
    keep_replaced: str = KEEP_ALL,
    confirm: Callable[[int, int], None] | None = None,
) -> WriteReport:
    """Validate the destination, save ``output`` and publish it to readers.

    :param backup_to: a new folder to back up the existing data to first. If the backup fails,
        nothing is written.
    :param staged: write to a staging folder and swap it in at the end, so that a failure leaves
        the destination intact; see :class:`~cartage.sinks.staging.Replacement`. This is the
        default except on object stores, where Spark's own overwrite clears the prefix first and
        nothing is renamed.
    :param versioned: add a version to the destination and make it current; see
        :mod:`cartage.sinks.history`. This is as safe as staging and needs no rename. Writes to an
        already versioned destination are always versioned.
    :param keep_replaced: whether a staged write keeps ``all`` old versions or only the ``last``.
    :param confirm: called with the total and rejected row counts before a staged or versioned
        write is committed; it may raise to abort the write.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}")
    spark = destination.spark
    check_destination(destination)
    recover_swap(destination)
    if mode in ("error_if_exists", "ignore") and destination.exists():
        if mode == "ignore":
            return WriteReport("skipped")
        raise Refused("destination_exists", destination.uri)

    staging = get_staging_target(destination, mode, staged, versioned, keep_replaced)
    folder = staging.folder if staging else destination
    if mode != "append":
        check_inputs_not_overwritten(output.df, folder)
    if rejects_to is not None:
        _check_rejects_folder(output.df, Location(spark, rejects_to), destination)
    manifest = None if backup_to is None else back_up(spark, destination.uri, backup_to)

    rejects_mode = "append" if mode in _INCREMENTAL_MODES else "overwrite"
    with (
        reporting_failure(destination),
        staging or nullcontext(),
        closing(output),
        parsing_settings(spark),
    ):
        counts = output.save(folder, mode)
        if confirm is not None:
            confirm(counts.rows, counts.rejected)
        if rejects_to is not None:
            options = {"mode": rejects_mode, "keep_replaced": keep_replaced}
            write(output.rejected_rows(), PARQUET.name, rejects_to, **options)
        elif counts.rejected:
            with settings(spark, CASE_SENSITIVE_CONF):
                output.rejected_rows().write.parquet(
                    (folder / REJECTED_FOLDER).uri, rejects_mode
                )

    version = staging.version if isinstance(staging, NewVersion) else None
    if counts.rejected:
        rejects_location = (
            rejects_to or (folder if version else destination) / REJECTED_FOLDER
        )
        log.warning("set %d rows aside in %s", counts.rejected, rejects_location)
    if counts.trimmed:
        log.warning("%d records had keys that the schema leaves out", counts.trimmed)
    return WriteReport(
        "written",
        rows_written=counts.rows - counts.rejected,
        rows_carried=counts.carried,
        rows_rejected=counts.rejected,
        rows_trimmed=counts.trimmed,
        displaced=staging.displaced.uri if staging and staging.displaced else None,
        manifest=manifest,
        version=version,
    )


def get_staging_target(
    destination: Location,
    mode: str = "overwrite",
    staged: bool | None = None,
    versioned: bool = False,
    keep_replaced: str = KEEP_ALL,
) -> NewVersion | Replacement | None:
    """Return the target that hides a write until commit, or ``None`` for an in-place write."""
    if versioned or VersionLog(destination).exists():
        if mode in _INCREMENTAL_MODES:
            raise Refused(
                "unsupported_mode", f"a version of {destination} is never added to"
            )
        return NewVersion(destination)
    staged = renames_are_cheap(destination) if staged is None else staged
    return (
        Replacement(destination, keep_replaced)
        if staged and mode not in _INCREMENTAL_MODES
        else None
    )


@contextmanager
def reporting_failure(destination: Location) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException, OSError) as error:
        raise WriteFailed(
            f"writing {destination} failed: {_root_cause(error)}"
        ) from error


def _check_rejects_folder(
    df: DataFrame, rejects_folder: Location, destination: Location
) -> None:
    check_no_overlap(rejects_folder, destination, "rejects_overlap")
    check_destination(rejects_folder)
    check_inputs_not_overwritten(df, rejects_folder)


def _root_cause(error: Exception) -> str:
    cause = getattr(error, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    return str(error if cause is None else cause.toString()).strip().partition("\n")[0]
