"""Custom exceptions raised by jobs."""


class InputError(Exception):
    """Raised when an input is missing or does not match its declared schema."""


class DataCheckError(Exception):
    """Raised when the data fails a quality check that the job's result depends on."""
