"""Message screening: cheap size and shape checks that run before parsing.

A message is a row with a binary or string ``content`` column. All other columns pass through.
These operators are stateless and do not shuffle, so they also work on streaming DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.content import content_size, decode_content, is_json_shaped
from sluicegate.outcomes import Reason
from sluicegate.settings import DEFAULT_SETTINGS


def ensure_reason_column(messages: DataFrame) -> DataFrame:
    """Add a null ``reason`` column if missing. Checks never overwrite an existing reason."""
    if "reason" in messages.columns:
        return messages
    return messages.selectExpr("*", "cast(null as string) as reason")


def ensure_size_column(messages: DataFrame) -> DataFrame:
    """Add ``size_bytes`` if missing. File sources set it themselves for files too large to read."""
    if "size_bytes" in messages.columns:
        return messages
    return messages.withColumn("size_bytes", content_size(F.col("content")))


@cache
def _content_is_json_shaped() -> Column:
    return is_json_shaped(F.col("content"))


def size_guard(
    messages: DataFrame, max_bytes: int | Column = DEFAULT_SETTINGS.max_bytes
) -> DataFrame:
    """Add ``size_bytes`` and ``oversize``. The limit is inclusive and applies to raw bytes."""
    return ensure_size_column(messages).withColumn(
        "oversize", F.col("size_bytes") > max_bytes
    )


def decode_utf8(messages: DataFrame) -> DataFrame:
    """Add ``text``, with invalid bytes replaced by U+FFFD, and a ``valid_utf8`` flag."""
    content = F.col("content")
    return messages.withColumns(
        {
            "text": decode_content(content),
            "valid_utf8": F.is_valid_utf8(content.cast("string")),
        }
    )


def json_shape_gate(messages: DataFrame) -> DataFrame:
    """Add ``json_shaped``: whether the trimmed content looks like ``{...}`` or ``[...]``."""
    return messages.withColumn("json_shaped", _content_is_json_shaped())


def with_screen_reason(
    messages: DataFrame, max_bytes: int | Column = DEFAULT_SETTINGS.max_bytes
) -> DataFrame:
    """Add ``size_bytes`` and ``reason``: ``oversize``, ``not_json`` or null, in that precedence."""
    is_oversize = F.col("size_bytes") > max_bytes
    screen_reason = F.when(is_oversize, Reason.OVERSIZE).when(
        ~_content_is_json_shaped(), Reason.NOT_JSON
    )
    sized_df = ensure_reason_column(ensure_size_column(messages))
    return sized_df.withColumn("reason", F.coalesce("reason", screen_reason))


def screen(
    messages: DataFrame, max_bytes: int | Column = DEFAULT_SETTINGS.max_bytes
) -> tuple[DataFrame, DataFrame]:
    """Split messages into disjoint ``(accepted, rejected)`` DataFrames, with content unchanged."""
    screened_df = with_screen_reason(messages, max_bytes)
    is_accepted = F.col("reason").isNull()
    return screened_df.filter(is_accepted), screened_df.filter(~is_accepted)
