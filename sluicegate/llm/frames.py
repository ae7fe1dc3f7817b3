"""Shared DataFrame and Column helpers."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.session import configured, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with an operator's internal columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def temp_column_name(label: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def materialize_precompressed(df: DataFrame, label: str) -> DataFrame:
    """Materialize rows of large, already compressed values with Parquet compression disabled.

    Such values produce multi-megabyte Parquet pages, and decompressing those with Snappy uses many
    times their size in off-heap memory.
    """
    with configured(df.sparkSession, {"spark.sql.parquet.compression.codec": "none"}):
        return materialize(df, label)


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing AQE to split skewed partitions.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would skip that shuffle, so a rebalance hint forces one.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, using a null-safe anti join."""
    id_col = temp_column_name("id")
    excluded_ids = ids.select(F.col("doc_id").alias(id_col))
    return docs.join(
        excluded_ids, F.col("doc_id").eqNullSafe(F.col(id_col)), "left_anti"
    )
