"""Chains of projections whose expressions are built once and reused.

Building a large expression takes thousands of JVM calls, which is slower than evaluating it on a
small batch. Operators with such expressions cache them as steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Projections applied in order, each a mapping of the columns to add or replace.
Steps = tuple[dict[str, Column], ...]


def apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    for columns in steps:
        df = df.withColumns(columns)
    return df


def pushdown_barrier(column_name: str) -> dict[str, Column]:
    """Return a step that blocks predicate pushdown for downstream filters on a column.

    The optimizer pushes a filter down by inlining its columns' expressions, which would re-parse
    every message once per reference. It cannot push a filter on a generator's output below it.
    """
    return {column_name: F.explode(F.array(column_name))}
