"""Exceptions that abort a job before it modifies any stored table."""


class QualityError(Exception):
    """Base class for the library's exceptions."""


class SchemaError(QualityError):
    """A table is missing a required column, or a declared type is unknown."""


class RuleError(QualityError):
    """The catalog has no usable rule, or a rule cannot be run as it stands."""


class KeyViolationError(QualityError):
    """Rows that require a unique key contain null or duplicate keys."""


class InvalidRunError(QualityError):
    """The run configuration is invalid."""


class StateError(QualityError):
    """The stored state is locked by another run, or does not contain the requested data."""
