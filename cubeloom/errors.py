"""Exceptions for invalid job input, as opposed to cluster failures or bugs."""


class CubeloomError(Exception):
    """Base class for all cubeloom errors."""


class DefinitionError(CubeloomError, ValueError):
    """A cube definition is malformed or references something missing from its source."""


class ConditionError(CubeloomError, ValueError):
    """A condition is malformed or uses an unsupported operator."""


class BadLineError(CubeloomError, ValueError):
    """A strict import encountered a line that would otherwise have been quarantined."""


class StorageError(CubeloomError):
    """A folder or table is not in the state that a job requires."""
