"""Custom exceptions raised by the jobs."""


class ReconciliationError(RuntimeError):
    """Raised when control totals do not reconcile. The result is not published."""


class IncompleteErasureError(RuntimeError):
    """Raised when members were erased from the current tables but remain in the `folders` of earlier versions."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"to finish the erasure, delete these obsolete folders: {', '.join(folders)}"
        )
        self.folders = folders
