"""Exceptions raised when a job's input or environment is invalid."""


class StockflowError(Exception):
    """Base class for all errors raised explicitly by this library."""


class InputError(StockflowError):
    """A table is missing, unreadable or only partially written."""


class ValidationError(StockflowError):
    """A table is missing required columns, rows or dates."""


class ConfigurationError(StockflowError):
    """The settings, the session or a stored table are misconfigured for the requested operation."""


class ConvergenceError(StockflowError):
    """An iterative fit did not converge to the required tolerance within its iteration limit."""
