"""Arithmetic helpers that the Column operators do not provide."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact 64-bit integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", dividend, F.lit(divisor))
