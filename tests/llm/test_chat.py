"""Tests for chat event processing and rendering. All conversations are synthetic."""

import hashlib
import random
from itertools import product

from pyspark.sql import functions as F

from sluicegate.llm.chat import (
    digest_conversations,
    escape,
    apply_message_events,
    render_conversations,
    unescape,
)
from tests.support import assert_same_rows, collect_rows

EVENTS_DDL = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)


def make_log_df(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    extra_columns = {
        name: F.lit("extra") for name in ("position", "live", "part", "turn")
    }
    return spark.createDataFrame(shuffled, EVENTS_DDL).withColumns(extra_columns)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 1, 10, "start", "user", "Helo"),
        (1, 2, 11, "start", "assistant", None),
        (1, 3, 11, "delta", None, "Go "),
        (1, 4, 10, "edit", None, "Hello"),
        (1, 5, 11, "regenerate", None, "ignored"),
        (1, 6, 11, "delta", None, "Hi"),
        (1, 6, 11, "delta", None, "Hi"),
        (1, 7, 11, "delta", None, None),
        (1, 8, 11, "delta", None, " there"),
        (1, 9, 12, "start", "user", "oops"),
        (1, 10, 12, "delete", None, None),
        (1, 11, 12, "delta", None, "late"),
        (1, 12, 13, "typing", "user", "..."),
        (1, 13, 13, None, "user", "..."),
        (None, None, None, "delta", None, "b"),
        (None, 0, None, "start", None, "a"),
    ]
    expected = [
        (1, 1, 10, "user", "Hello"),
        (1, 2, 11, "assistant", "Hi there"),
        (None, 0, None, "", "ab"),
    ]
    assert_same_rows(
        collect_rows(apply_message_events(make_log_df(spark, events))), expected
    )


def test_renders_chat_template_and_loss_mask(spark):
    events = [
        (1, 1, 1, "start", "user", "😀?"),
        (1, 2, 2, "start", "assistant", "a</turn>\\"),
    ]
    [(_, _, text, [span])] = collect_rows(
        render_conversations(apply_message_events(make_log_df(spark, events)))
    )
    assert (
        text == "<turn>user<sep>😀?</turn>\n<turn>assistant<sep>a<\\/turn>\\\\</turn>\n"
    )
    assert text[span["start"] : span["end"]] == "a<\\/turn>\\\\"


def test_escaping_is_reversible_and_leaves_no_markup(spark):
    fragments = ["", "\\", "<", "/", "turn>", "sep>", "\n", "$1"]
    texts_df = spark.createDataFrame(
        [("".join(p),) for p in product(fragments, repeat=4)], "text string"
    )
    escaped = escape(F.col("text"))
    assert texts_df.filter(
        (unescape(escaped) != F.col("text")) | escaped.rlike("<(/?turn|sep)>")
    ).isEmpty()


def test_digests_match_for_short_and_long_conversations(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<sep>",
        "\\",
        "é😀",
        "### Assistant: ",
        "\r\n",
        "<",
    ]
    roles = ["user", "assistant", "", "<sep>"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 6)))
            for n in range(n_turns)
        ]
        for conv_id, n_turns in [(1, 1), (2, 9), (None, 3), (3, 3000)]
    }
    conversations[4] = [("assistant", "long " * 300_000)]
    events = [
        (c, n, n, "start", *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rendered_df = render_conversations(apply_message_events(make_log_df(spark, events)))
    assert rendered_df.filter("conv_id = 3").count() == 6
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert_same_rows(
        collect_rows(digest_conversations(rendered_df).drop("formatted_chars")),
        expected,
    )


def test_empty_log(spark):
    assert (
        digest_conversations(
            render_conversations(apply_message_events(make_log_df(spark, [])))
        ).count()
        == 0
    )
