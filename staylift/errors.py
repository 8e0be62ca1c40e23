"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """The job's input is invalid: a table, a column or an entire class of members is missing."""


class MissingInputError(InputError, FileNotFoundError):
    """A required file or directory does not exist."""
