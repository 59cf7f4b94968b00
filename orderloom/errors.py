"""Exceptions for expected job failures."""


class LoadError(Exception):
    """Raised when a load cannot continue. The message is suitable for the run log."""


class HeaderError(LoadError):
    """Raised when a delivery is missing required columns or has ambiguous column names."""


class ColumnLimitError(LoadError):
    """Raised when a value does not fit the declared type or length of its warehouse column."""
