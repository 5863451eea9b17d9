"""A frequently rewritten Parquet table that stays readable during writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartage.sinks.writer import write
from cartage.sources.reader import read
from cartage.sources.storage import Location, escape_glob

_VERSION_MARKER_PREFIX = "_version-"


class DoubleBufferedTable:
    """A table whose current version alternates between two folders.

    Each write overwrites the inactive folder and is committed by creating a version marker. A
    failed write therefore leaves the current version intact, no renames are needed, and storage
    is at most twice the table size. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def _version(self) -> int:
        markers = self.root.matching_names(
            f"{escape_glob(self.root.uri)}/slot-[01]/{_VERSION_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_VERSION_MARKER_PREFIX)) for name in markers),
            default=0,
        )

    def _slot(self, version: int) -> Location:
        return self.root / f"slot-{version % 2}"

    def attachment(self, name: str) -> str:
        """Return the URI of a folder for sidecar files tied to the current version only."""
        return (self._slot(self._version()) / name).uri

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """Read the current version, or return ``None`` before the first write."""
        version = self._version()
        if version == 0:
            return None
        return read(self.root.spark, "parquet", self._slot(version).uri, schema=schema)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next version. It may be derived from the current version."""
        version = self._version() + 1
        write(df, "parquet", self._slot(version).uri, staged=False)
        (self._slot(version) / f"{_VERSION_MARKER_PREFIX}{version}").make_folder()
