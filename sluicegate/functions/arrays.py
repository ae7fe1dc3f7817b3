"""Helpers for expressions built on higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return F.transform(F.array(value), body)[0]
