"""Exceptions raised for invalid project configuration or inputs."""


class TierhouseError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(TierhouseError):
    """A setting is missing or conflicts with another setting."""


class UndeclaredSourceError(TierhouseError):
    """The requested source has not been declared."""


class MissingTableError(TierhouseError):
    """The table for a declared source or model does not exist in storage."""


class MissingColumnError(TierhouseError):
    """A referenced column is not in the table's schema (case-sensitive)."""


class AmbiguousMergeError(TierhouseError):
    """The merge source contains multiple rows for the same key."""


class ConcurrentWriteError(TierhouseError):
    """Another writer committed to the table while this write was in progress."""
