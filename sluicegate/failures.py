"""Classify failures as retriable or non-retriable."""

import re

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, IllegalArgumentException, PySparkException

from sluicegate.functions.causes import NON_RETRIABLE_CLASSES
from sluicegate.settings import SettingsError


class NonRetriableError(Exception):
    """A failure that retrying cannot fix, such as a missing table or a schema mismatch."""


# Errors a write can raise, followed by the permanent ones: schema, settings or permission errors.
WRITE_ERRORS = (PySparkException, Py4JError, OSError, NonRetriableError)
PERMANENT_ERRORS = (
    NonRetriableError,
    SettingsError,
    AnalysisException,
    IllegalArgumentException,
    PermissionError,
)
PERMANENT_JVM_ERRORS = ("AccessControlException", "AccessDeniedException")

# Errors that propagate through the JVM or a streaming query are wrapped, so match on the message.
_PERMANENT_CAUSE_PATTERN = re.compile(
    rf"\b(?:{'|'.join([*(e.__name__ for e in PERMANENT_ERRORS), *PERMANENT_JVM_ERRORS])}):"
    r"|\(Permission denied\)"
)


def is_retriable(error: BaseException) -> bool:
    """Return False if ``error`` or one of its causes is permanent. Unknown errors are retriable."""
    return not (
        isinstance(error, PERMANENT_ERRORS)
        or _PERMANENT_CAUSE_PATTERN.search(str(error))
    )


def get_cause_chain(error: BaseException) -> list[dict[str, str]]:
    """Return an error and its causes, outermost first, in the delivery log format.

    For a permanent error, prepend an entry with the error class that delivery reports treat as
    non-retriable.
    """
    chain = [error]
    while (cause := chain[-1].__cause__) and cause not in chain:
        chain.append(cause)
    causes = [
        {
            "error_class": type(exc).__name__,
            "message": str(exc).strip().partition("\n")[0],
        }
        for exc in chain
    ]
    if is_retriable(error):
        return causes
    return [causes[0] | {"error_class": NON_RETRIABLE_CLASSES[0]}, *causes]
