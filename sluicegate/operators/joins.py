"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``join_keys``. Null keys never match.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which is not the case when ``lookup_df`` was just grouped by the same keys. Packing the
    keys into a struct forces a separate shuffle on each side. The optimizer still broadcasts a
    small lookup table.
    """
    keyed_lookup_df = (
        lookup_df.dropna(subset=list(join_keys))
        .withColumn("_key", F.struct(*join_keys))
        .drop(*join_keys)
    )
    return df.join(keyed_lookup_df, F.struct(*join_keys) == F.col("_key"), how).drop(
        "_key"
    )
