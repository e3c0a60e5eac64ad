"""Exceptions for job failures that users can act on."""


class MeterflowError(Exception):
    """Base class for all meterflow errors."""


class MissingInputError(MeterflowError):
    """A required input table or column does not exist."""


class MissingModelError(MeterflowError):
    """No fully saved model exists at the given path."""


class InvalidModelError(MeterflowError):
    """A saved model has the wrong type or is too large to send to the executors."""


class BadDataError(MeterflowError):
    """A strict data quality check failed."""


class NotEnoughDataError(MeterflowError):
    """No data is available to train or evaluate a model."""
