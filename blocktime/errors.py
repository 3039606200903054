"""The failures that a job reports instead of carrying on with wrong data."""


class BlocktimeError(Exception):
    """Base of all errors raised by this library."""


class UsageError(BlocktimeError, ValueError):
    """A job was given arguments that it cannot work with."""


class ConfigurationError(BlocktimeError):
    """The session lacks a setting that the job needs."""


class MissingSourceError(BlocktimeError, FileNotFoundError):
    """A source path or a table does not exist."""


class SchemaMismatchError(BlocktimeError):
    """Rows do not have the columns and types that their target expects."""


class VerificationError(BlocktimeError):
    """What was read back differs from what was written."""


class TrainingDataError(BlocktimeError):
    """A model cannot be trained on the given rows."""


class MissingModelError(BlocktimeError):
    """A model is not registered under the requested alias, or its files are gone."""
