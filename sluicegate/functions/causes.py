"""Column expressions for the cause chain of a logged error, ordered outermost first."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error classes that only wrap another error, and those that retrying cannot fix.
WRAPPER_CLASSES = ("CompletionException",)
NON_RETRIABLE_CLASSES = ("NonRetriableException",)


def count_leading_wrappers(
    causes: Column, wrappers: Sequence[str] = WRAPPER_CLASSES
) -> Column:
    """Count the wrapper exceptions at the start of the chain. The last cause is never counted."""
    is_wrapper = F.transform(
        causes["error_class"],
        lambda name: F.coalesce(name.isin(*wrappers), F.lit(False)),
    )
    first_non_wrapper = F.array_position(is_wrapper, False)
    root_position = F.when(first_non_wrapper > 0, first_non_wrapper).otherwise(
        F.array_size(causes)
    )
    return F.greatest(root_position - 1, F.lit(0)).cast("int")


def root_cause(causes: Column, wrappers: Sequence[str] = WRAPPER_CLASSES) -> Column:
    """Return the first cause after the leading wrappers, or null if there are no causes."""
    return F.get(causes, count_leading_wrappers(causes, wrappers))


def is_non_retriable(
    cause: Column, classes: Sequence[str] = NON_RETRIABLE_CLASSES
) -> Column:
    """Return True if a root cause is permanent. An unknown or missing class is retriable."""
    return F.coalesce(cause["error_class"].isin(*classes), F.lit(False))


def format_background_error(offset: Column, causes: Column) -> Column:
    """Format a background error as ``offset=N: message``."""
    return F.concat(
        F.lit("offset="),
        F.coalesce(offset.cast("string"), F.lit("null")),
        F.lit(": "),
        F.coalesce(F.get(causes, 0)["message"], F.lit("null")),
    )
