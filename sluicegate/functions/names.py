"""Helpers for safely referencing column names from external schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains a dot or a backtick."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_columns(df: DataFrame) -> list[Column]:
    return [quoted_col(name) for name in df.columns]
