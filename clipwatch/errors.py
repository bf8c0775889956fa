"""Row-level errors that must not fail the job."""


class RowError(ValueError):
    """Raised when a row cannot be processed. The message is stored as the rejection reason."""
