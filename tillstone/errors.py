"""Exceptions raised when a job cannot produce a correct result from its input."""


class TillstoneError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingInputError(TillstoneError):
    """A required table, file or folder is missing."""


class MissingColumnsError(TillstoneError):
    """A table is missing required columns."""


class DuplicateKeyError(TillstoneError):
    """A key that must be unique has duplicate values."""


class ValueDomainError(TillstoneError):
    """A column contains a value outside its allowed set."""


class ProductLookupError(TillstoneError):
    """A product name or id matches nothing, or matches several products where one is needed."""


class InsufficientHistoryError(TillstoneError):
    """A demand series does not cover the months that a forecast needs."""


class LoadError(TillstoneError):
    """A load cannot run, or its result does not reconcile with its input."""


class CommitConflictError(TillstoneError):
    """A concurrent writer modified the store after this writer opened it."""


class ConfigurationError(TillstoneError):
    """A required setting is missing from the session or the environment."""
