"""Pre-write validation of destinations."""

from pyspark.sql import DataFrame

from cartage.errors import Refused
from cartage.session import input_files
from cartage.sources.storage import Location


def check_destination(destination: Location) -> None:
    """Check that the destination is a folder or a path where one can be created."""
    if destination.bucket_is_missing():
        raise Refused("no_destination_bucket", destination.bucket)
    ancestor = destination
    while ancestor.parent is not None and not ancestor.exists():
        ancestor = ancestor.parent
    if ancestor.is_file():
        raise Refused("destination_is_file", ancestor.uri)


def check_inputs_not_overwritten(df: DataFrame, destination: Location) -> None:
    """Raise :class:`~cartage.Refused` if ``destination`` contains any input file of ``df``."""
    if destination.exists() and destination.holds_any(input_files(df)):
        raise Refused("destroys_source", f"{destination} holds input files")


def check_file_not_input(df: DataFrame, file: Location) -> None:
    """Raise :class:`~cartage.Refused` if ``file`` is an input file of ``df``."""
    if file.exists() and file.is_among(input_files(df)):
        raise Refused("destroys_source", f"{file} is an input file")


def check_no_overlap(first: Location, second: Location, reason: str) -> None:
    if first.contains(second) or second.contains(first):
        raise Refused(reason, f"{first} and {second} must lie apart")
