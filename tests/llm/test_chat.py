"""Tests for message reconstruction and chat template round trips. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import chat
from tests.llm.corpus import table

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)


def test_reconstruct_messages_handles_deltas_edits_regenerations_and_edge_cases(spark):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", None),
        (1, 3, 1, "delta", None, "Wrong"),
        (1, 4, 0, "edit", None, "Hello"),
        (1, 5, 1, "regenerate", None, "Ha"),
        (1, 6, 1, "delta", None, " ha"),
        (1, 6, 1, "delta", None, " ha"),
        (1, 7, 1, "delta", None, " ha"),
        (1, 8, 1, "thumbs_up", "user", "ignored"),
        (1, 9, 2, "message", "user", "oops"),
        (1, 10, 2, "delete", None, None),
        (1, 11, 2, "delta", None, "too late"),
        (2, 1, 0, "delete", "user", None),
        (2, 2, 0, "edit", None, "back"),
        (2, 3, 1, "delta", None, "no start"),
        (2, 4, 2, "delta", None, "!"),
        (2, 4, 2, "message", "user", "tie a"),
        (2, 4, 2, "message", "user", "tie b"),
        (None, None, None, None, None, None),
    ]
    random.Random(0).shuffle(events)
    events_df = table(spark, events, EVENT_SCHEMA).withColumns(
        {c: F.lit(1) for c in ("part", "event", "restart")}
    )
    assert set(chat.reconstruct_messages(events_df).drop("part").collect()) == {
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Ha ha ha"),
        (2, 0, "user", "back"),
        (2, 1, "", "no start"),
        (2, 2, "user", "tie b!"),
        (None, None, "", ""),
    }


def test_format_chats_applies_template_and_loss_mask(spark):
    events = [
        (1, 1, 0, None, "user", "🙂?"),
        (1, 2, 1, None, "assistant", "a\\</turn>"),
    ]
    (row,) = chat.format_chats(table(spark, events, EVENT_SCHEMA)).collect()
    assert (
        row.formatted
        == "<turn>user<says>🙂?</turn>\n<turn>assistant<says>a\\0\\3</turn>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "a\\0\\3"
    ]


def test_long_conversation_with_adversarial_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "3",
        "<turn>",
        "</turn>",
        "<says>",
        "<",
        "turn>",
        "</",
        "\n",
        "🙂",
        " ",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "<says>", ""]),
            "".join(rng.choices(fragments, k=i % 12)),
        )
        for i in range(300)
    ] + [("assistant", "long " * 100_000)]
    events = [(1, i, i, "message", *turn) for i, turn in enumerate(turns)]
    template = chat.ChatTemplate()
    formatted = F.col("formatted")
    parts = chat.format_chats(
        table(spark, events, EVENT_SCHEMA), turns_per_part=50
    ).orderBy("part")
    parsed_df = parts.select(
        template.parse(formatted), template.loss_text(formatted, F.col("loss_spans"))
    )
    parsed, loss_texts = zip(*parsed_df.collect())
    assert len(parsed) == 7 and sum(parsed, []) == turns
    assert "".join(loss_texts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_handles_empty_log_and_rejects_ambiguous_template(spark):
    assert chat.format_chats(table(spark, [], EVENT_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="three different tags"):
        chat.ChatTemplate(opening="##")
