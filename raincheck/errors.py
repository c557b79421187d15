"""Exceptions that fail a job."""


class RaincheckError(Exception):
    """Base class for this library's exceptions."""


class EmptyInputError(RaincheckError):
    """A step that requires data received empty input."""


class FetchError(RaincheckError):
    """The provider returned no valid response for one or more grid cells."""


class SchemaError(RaincheckError):
    """A required column is missing, or a stored table does not match its spec."""


class ModelError(RaincheckError):
    """A model is missing, has the wrong type, or predicts differently after being saved."""
