"""Exceptions for rejected requests and failed writes."""


class Refused(Exception):
    """Raised when a request is rejected before any file is modified.

    ``reason`` is a stable error code, such as ``missing_source`` or ``destroys_source``, that
    callers can branch on. The message includes the offending path or value.
    """

    def __init__(self, reason: str, detail: str):
        super().__init__(reason, detail)
        self.reason = reason
        self.detail = detail

    def __str__(self) -> str:
        return f"{self.reason}: {self.detail}"


class WriteFailed(Exception):
    """Raised when a write fails after it has started. ``__cause__`` holds the underlying error."""
