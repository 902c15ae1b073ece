"""Exceptions raised when a job's input fails validation."""


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


class DataError(ValueError):
    """The data violates a constraint that the caller asked to enforce."""
