"""User-facing exceptions for missing or invalid job inputs."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, file or model does not exist or was not fully written."""


class InvalidInputError(ValueError):
    """Raised when an input or parameter is present but invalid."""
