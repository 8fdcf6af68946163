"""Exceptions for expected job failures."""


class AislewiseError(Exception):
    """Base class for all errors raised by this package."""


class MissingDataError(AislewiseError):
    """A required file, table, mart or model is missing or empty."""


class InvalidDataError(AislewiseError):
    """The input has an unexpected schema or invalid values."""


class WriteConflictError(AislewiseError):
    """Another writer published the same batch or version first."""
