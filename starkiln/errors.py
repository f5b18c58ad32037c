"""User-facing exceptions raised by jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class JobError(Exception):
    """Base class for fatal job errors. The message explains what to fix."""


class MissingInputError(JobError, FileNotFoundError):
    """A required input file or table does not exist yet."""


class SchemaError(JobError, ValueError):
    """A column is missing, unknown or of the wrong type."""


class BadDataError(JobError, ValueError):
    """Rows violate a required constraint, such as key uniqueness."""


class ConcurrentWriteError(JobError):
    """Another job published to the same layer while this one was running."""


@contextmanager
def naming_missing_input(message: str) -> Iterator[None]:
    """Re-raise Spark's ``PATH_NOT_FOUND`` error as a :class:`MissingInputError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(message) from error
