"""Exceptions raised when a copy cannot proceed."""


class SyncError(Exception):
    """Base class for this library's exceptions."""


class TableNotFound(SyncError):
    """A source or target table does not exist."""


class Unreachable(SyncError):
    """A database connection could not be established."""


class ColumnMismatch(SyncError):
    """The requested columns are unknown, or source columns cannot be mapped to target columns."""


class BadRows(SyncError):
    """Rows failed validation: missing or duplicate keys, or values incompatible with the target schema."""


class ConcurrentWrite(SyncError):
    """Another writer changed the same table or state first."""
