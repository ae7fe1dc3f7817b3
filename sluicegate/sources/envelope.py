"""The message envelope schema shared by all sources."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = (
    "record_id",
    "stream_id",
    "arrived_at",
    "content",
    "attributes",
    "attempt",
)


def as_messages(
    df: DataFrame,
    *extra_cols: str | Column,
    record_id: Column,
    stream_id: Column,
    arrived_at: Column,
    content: Column,
    attributes: Column | None = None,
) -> DataFrame:
    """Select the envelope columns, with ``attempt`` set to 1, followed by ``extra_cols``.

    ``record_id`` must be derived from the data, so that it is stable across reads.
    """
    if attributes is None:
        attributes = F.expr("cast(null as map<string,string>)")
    return df.select(
        record_id.alias("record_id"),
        stream_id.alias("stream_id"),
        arrived_at.alias("arrived_at"),
        content.cast("binary").alias("content"),
        attributes.alias("attributes"),
        F.lit(1).alias("attempt"),
        *extra_cols,
    )


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union the sources, adding each argument's name as ``source`` and casting IDs to strings."""
    string_ids = {
        name: F.col(name).cast("string") for name in ("record_id", "stream_id")
    }
    labelled = (
        messages.select(F.lit(source).alias("source"), *ENVELOPE_COLUMNS).withColumns(
            string_ids
        )
        for source, messages in sources.items()
    )
    return reduce(DataFrame.unionByName, labelled)
