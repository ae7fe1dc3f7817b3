"""Rebuild conversations from an event log and render them as training text with a loss mask.

The chat template is ``<turn>role<sep>text</turn>`` followed by a newline. Roles and texts are
escaped to prevent markup injection: backslashes are doubled, and a backslash is inserted after the
``<`` of each control token.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.llm.batches import iter_rows

# Event kinds: set a message's text, append to it, clear it for a retry, or delete the message.
START = "start"
EDIT = "edit"
DELTA = "delta"
REGENERATE = "regenerate"
DELETE = "delete"
TRAINED_ROLE = "assistant"

_OPEN = "<turn>"
_SEPARATOR = "<sep>"
_CLOSE = "</turn>\n"
_TURN_PATTERN = r"(?s)<turn>(.*?)<sep>(.*?)</turn>\n"
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


def apply_message_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final state of each message.

    ``events`` has columns ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``.
    A conversation's events are applied in ``seq`` order. ``start`` and ``edit`` set a message's
    text, ``delta`` appends to it, ``regenerate`` clears it, and ``delete`` removes the message
    until a later event sets it again. Returns ``conv_id``, ``position`` (the ``seq`` of the
    message's first event), ``message_id``, ``role`` (the latest non-null value) and ``text``.

    The log is partitioned by conversation and message, so a very large conversation is spread
    across many tasks. Events are deduplicated. Ties on ``seq`` are ordered with deltas last, then
    by kind and text; a null ``seq`` is treated as 0. Null texts and roles become empty strings,
    and null ids are grouped like any other id. Unknown event kinds and extra columns are ignored.
    An empty log produces no messages.
    """
    valid_events = events.filter(
        F.col("kind").isin(START, EDIT, DELTA, REGENERATE, DELETE)
    ).select(
        F.col("conv_id").cast("long"),
        "message_id",
        F.coalesce(F.col("seq").cast("long"), F.lit(0)).alias("seq"),
        (F.col("kind") == DELTA).alias("adds"),
        "kind",
        F.when(F.col("kind").isin(START, EDIT, DELTA), F.col("text")).alias("text"),
        "role",
    )
    key_cols = ("conv_id", "message_id")
    sort_cols = ("seq", "adds", "kind", "text", "role")
    event = F.struct(*sort_cols)
    last_reset = F.max(F.when(~F.col("adds"), event)).over(
        Window.partitionBy(*key_cols)
    )
    is_active = F.coalesce(event >= F.col("last_reset"), F.lit(True))
    messages = (
        valid_events.distinct()
        .withColumn("last_reset", last_reset)
        .groupBy(*key_cols)
        .agg(
            F.min("seq").alias("position"),
            F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
                "role"
            ].alias("role"),
            F.array_sort(F.collect_list(F.when(is_active, event))).alias("live"),
        )
    )
    return messages.filter(F.col("live")[0]["kind"] != DELETE).select(
        "conv_id",
        "position",
        "message_id",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join("live.text", "").alias("text"),
    )


def render_conversations(messages: DataFrame, part_span: int = 512) -> DataFrame:
    """Render the output of ``apply_message_events`` with the chat template.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``. A conversation's full text is its
    parts concatenated in ascending order. Each part contains the complete turns that start within
    one bucket of ``part_span`` sequence numbers, so no row or task has to hold a very large
    conversation, while a typical one fits in a single row. ``loss_spans`` holds the ``start`` and
    ``end`` code point offsets of the assistant's texts within the part. Ties on ``position`` are
    broken by ``message_id``.
    """
    header = F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_SEPARATOR))
    turns = messages.select(
        "conv_id",
        F.floor(F.col("position") / part_span).alias("part"),
        "position",
        "message_id",
        (F.col("role") == TRAINED_ROLE).alias("trained"),
        F.length(header).alias("lead"),
        F.concat(header, escape(F.col("text")), F.lit(_CLOSE)).alias("turn"),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "position", "message_id"
    )
    turns = turns.withColumn("end", F.sum(F.length("turn")).over(part_window))
    span = F.struct(
        (F.col("end") - F.length("turn") + F.col("lead")).alias("start"),
        (F.col("end") - len(_CLOSE)).alias("end"),
    )
    sorted_turns = F.array_sort(F.collect_list(F.struct("end", "turn")))["turn"]
    return turns.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns, "").alias("text"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), span))).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|<(?=/?turn>|sep>)", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|<(?=\\(?:/?turn>|sep>)))\\", "$1")


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of ``role`` and ``text`` structs."""
    roles, texts = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of the training text from ``render_conversations``.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text covered by the loss mask. Hashing is order-dependent,
    so a conversation's parts are streamed through a single task, one part at a time.
    """
    text = F.col("text")
    turn_lines = F.transform(
        parse_turns(text), lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"])),
    )
    parsed_parts = parts.select(
        "conv_id",
        "part",
        F.regexp_count(text, F.lit(_OPEN)).alias("n_turns"),
        F.array_join(turn_lines, "").alias("turns"),
        F.array_join(loss_texts, "").alias("loss"),
        F.length(text).alias("n_chars"),
    ).withColumn("loss_chars", F.length("loss"))
    sorted_parts = parsed_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(_digest_batches, _DIGEST_SCHEMA)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        iter_rows(batches), key=lambda part: part["conv_id"].as_py()
    )
    digests = (_digest_conversation(conv_id, parts) for conv_id, parts in conversations)
    while rows := list(islice(digests, 10_000)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].as_buffer())
        loss_hash.update(part["loss"].as_buffer())
        n_turns += part["n_turns"].as_py()
        loss_chars += part["loss_chars"].as_py()
        formatted_chars += part["n_chars"].as_py()
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
