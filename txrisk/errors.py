"""Exceptions that fail a job before it writes incorrect output."""


class TxRiskError(Exception):
    """Base class for errors raised by this library."""


class MissingInputError(TxRiskError, FileNotFoundError):
    """An input table or report does not exist."""


class InvalidInputError(TxRiskError, ValueError):
    """An input exists, but its content is invalid for the job."""


class ModelError(TxRiskError):
    """A saved model is missing or malformed."""


class ModelTooLargeError(TxRiskError):
    """A saved model may be valid, but is too large to broadcast to the executors."""


class UnsafeOutputError(TxRiskError):
    """A write would overwrite data other than a previous output."""
