"""The commit log of a versioned dataset, which tracks its current and previous versions.

A versioned dataset stores everything under ``_versions``. Each version is an immutable folder in
``data``. ``log`` has one small file per commit, numbered from 1, and the latest one points to the
current version. A commit only creates that file, so nothing is renamed and readers always see a
complete version.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from cartage.sources.storage import Location

VERSIONS_FOLDER = "_versions"


@dataclass(frozen=True)
class Commit:
    """An entry in the commit log.

    ``version`` is the ``number`` of the commit that wrote the data, and ``folder`` is relative to
    the dataset. Rolling back from this commit restores the version of commit ``undo_to``.
    """

    number: int
    action: str
    version: int
    folder: str
    undo_to: int | None
    committed_at: str


class VersionLog:
    def __init__(self, dataset: Location):
        self.dataset = dataset
        self.folder = dataset / f"{VERSIONS_FOLDER}/log"

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"

    def exists(self) -> bool:
        return self._file(1).exists()

    def _last_number(self) -> int:
        """Find the last commit number by exponential search.

        Commit numbers are contiguous, so the log folder does not need to be listed.
        """
        last_found, step = 0, 1
        while self._file(last_found + step).exists():
            last_found, step = last_found + step, 2 * step
        while step := step // 2:
            last_found += step * self._file(last_found + step).exists()
        return last_found

    def commit(self, number: int) -> Commit | None:
        """Read a commit, or return ``None`` if it is missing or partially written (uncommitted)."""
        try:
            return Commit(**json.loads(self._file(number).read_note()))
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def _newest_first(self, last_number: int) -> Iterator[Commit]:
        return filter(None, map(self.commit, range(last_number, 0, -1)))

    def current(self) -> Commit | None:
        return next(self._newest_first(self._last_number()), None)

    def folder_of(self, commit: Commit) -> Location:
        return self.dataset / commit.folder if commit.folder else self.dataset

    def append(self, action: str, folder: str, like: Commit | None = None) -> Commit:
        """Commit ``folder`` as a new version, or as the version of the earlier commit ``like``.

        If two writers pick the same commit number, the second fails without changing anything.
        """
        number = self._last_number() + 1
        previous = next(self._newest_first(number - 1), None)
        undo_to = like.undo_to if action == "rollback" else previous and previous.number
        now = datetime.now(UTC).isoformat()
        commit = Commit(
            number, action, like.version if like else number, folder, undo_to, now
        )
        self._file(number).create_note(json.dumps(asdict(commit)))
        return commit


def current_folder(dataset: Location) -> Location:
    """Return the folder of the dataset's current version, or ``dataset`` if it is unversioned."""
    log = VersionLog(dataset)
    return log.folder_of(commit) if (commit := log.current()) else dataset
