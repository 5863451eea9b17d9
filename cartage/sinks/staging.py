"""Staged writes that replace a folder only after the new data is complete."""

import uuid
from datetime import UTC, datetime

from cartage.sources.storage import Location, WorkFolder, escape_glob

# Retention policies for a destination's replaced versions.
KEEP_ALL, KEEP_LAST = "all", "last"

_REPLACED_MARKER_PREFIX = "_replaced-"


class Replacement:
    """Context manager that replaces the destination with the data staged in ``folder`` on success.

    The destination is untouched until then, so a failed or killed job is safe to rerun.
    Previous contents move to a sibling ``.NAME.replaced`` folder, hidden from readers, and
    ``displaced`` records their location. With ``KEEP_ALL``, each version gets its own folder, and
    expiry is left to the owner's retention policy. With ``KEEP_LAST``, two slots alternate: one
    preserves the last replaced version, even on failure, while the next write overwrites the older
    slot. This caps storage at three times the size of the data.
    """

    def __init__(self, destination: Location, retention: str = KEEP_ALL):
        if retention not in (KEEP_ALL, KEEP_LAST):
            raise ValueError(
                f"keep_replaced must be {KEEP_ALL} or {KEEP_LAST}, not {retention!r}"
            )
        self.destination = destination
        self._draft = (
            WorkFolder(destination, "staging") if retention == KEEP_ALL else None
        )
        self.folder = self._draft or min(_backup_slots(destination), key=_replaced_at)
        self.displaced: Location | None = None

    def __enter__(self) -> "Replacement":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._publish()
        finally:
            if self._draft is not None:
                self._draft.discard()

    def _publish(self) -> None:
        if not self.destination.exists():
            self.folder.rename_to(self.destination)
            return
        backup_root = _backup_folder(self.destination)
        backup_root.make_folder()
        self.destination.rename_to(backup_root / "swapping")
        try:
            self.folder.rename_to(self.destination)
        finally:
            backup = None if self._draft else self.folder
            self.displaced = recover_swap(self.destination, backup)


def recover_swap(
    destination: Location, backup: Location | None = None
) -> Location | None:
    """Restore or archive old data left by an unfinished swap, such as after a killed job.

    If the destination is missing, restore the data. Otherwise, archive it and return its location.
    """
    if (
        destination.parent is None
        or not (old := _backup_folder(destination) / "swapping").exists()
    ):
        return None
    if not destination.exists():
        old.rename_to(destination)
        return None
    backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    if backup is None:
        backup = old.parent / backup_id
    else:
        (old / f"{_REPLACED_MARKER_PREFIX}{backup_id}").make_folder()
    old.rename_to(backup)
    return backup


def _backup_slots(destination: Location) -> list[Location]:
    return [_backup_folder(destination) / f"slot-{index}" for index in (0, 1)]


def _replaced_at(slot: Location) -> str:
    """Return a sort key for the slot's backup time. Empty slots and failed writes sort first."""
    return max(
        slot.matching_names(f"{escape_glob(slot.uri)}/{_REPLACED_MARKER_PREFIX}*"),
        default="",
    )


def renames_are_cheap(location: Location) -> bool:
    """Return True for non-root filesystem paths. Object stores rename by copying all the data."""
    return location.bucket is None and location.parent is not None


def _backup_folder(destination: Location) -> Location:
    return destination.parent / f".{destination.name}.replaced"
