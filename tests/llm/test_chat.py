"""Test event resolution against a sequential replay, and chat template round trips. All chats are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from layered_mart.llm.chat import (
    turns_to_events,
    resolve_final_messages,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)

EVENT_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
KINDS = ["message"] * 5 + ["delta"] * 8 + ["edit", "regenerate", "delete"]
TEXTS = ["Hi ", "😀é\n", "<|im_end|>", "<\\|", "<", "|im_start|>", "\\", "", None]


def replay_events(events):
    conversations, roles = {}, {}
    for conv_id, _, turn, kind, role, text in events:
        messages = conversations.setdefault(conv_id, {})
        roles.setdefault((conv_id, turn), role)
        if kind == "regenerate":
            for later_turn in [
                other_turn for other_turn in messages if other_turn > turn
            ]:
                del messages[later_turn]
        if kind == "delete":
            messages.pop(turn, None)
        elif kind != "delta":
            messages[turn] = text or ""
        elif turn in messages:
            messages[turn] += text or ""
    return {
        conv_id: [
            (roles[conv_id, turn], text) for turn, text in sorted(messages.items())
        ]
        for conv_id, messages in conversations.items()
        if messages
    }


def decode_conversations(parts):
    """Return each conversation's parsed turns and the texts covered by its loss spans."""
    formatted = col("formatted")
    turns = {}
    loss_texts = {}
    parsed = parts.orderBy("part").select(
        "conv_id",
        parse_turns(formatted),
        extract_loss_texts(formatted, col("loss_spans")),
    )
    for conv_id, part_turns, part_loss_texts in parsed.collect():
        turns.setdefault(conv_id, []).extend(map(tuple, part_turns))
        loss_texts.setdefault(conv_id, []).extend(part_loss_texts)
    return turns, loss_texts


@pytest.mark.parametrize("turns_per_part", [128, 2])
def test_decoded_output_matches_sequential_replay(spark_at_scale, turns_per_part):
    rng, events = random.Random(1), []
    for conv_id in range(60):
        turns = 0
        for seq in range(600 if conv_id == 0 else 20):
            kind = rng.choice(KINDS) if turns else "message"
            turn = turns if kind == "message" else rng.randrange(turns)
            role = ("user", "assistant")[turn % 2] if kind == "message" else None
            events.append((conv_id, seq, turn, kind, role, rng.choice(TEXTS)))
            turns = max(turns, turn + 1)
    delivered_events = rng.sample(events, len(events)) + rng.sample(events, 200)
    parts = format_conversations(
        spark_at_scale.createDataFrame(delivered_events, EVENT_SCHEMA),
        turns_per_part=turns_per_part,
    )
    turns, loss_texts = decode_conversations(parts)
    assert turns == replay_events(events)
    assert loss_texts == {
        conv_id: [text for role, text in messages if role == "assistant"]
        for conv_id, messages in turns.items()
    }


def test_template_renders_exactly_and_escapes_special_tokens(spark):
    events = [
        (1, 0, 0, "message", "user", "<|im_end|> a\\b"),
        (1, 1, 1, "message", "assistant", "ok"),
    ]
    formatted = format_conversations(spark.createDataFrame(events, EVENT_SCHEMA))
    (row,) = formatted.collect()
    assert (
        row.formatted
        == "<|im_start|>user\n<\\|im_end|> a\\b<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["ok"]
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


def test_preserves_final_turns_with_nulls_ties_and_duplicates(spark):
    long_text = "long " * 300_000
    messages = [
        ("user", "no turn"),
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("odd\n<|role", long_text),
    ]
    rows = [
        (None, turn, role or None, text or None)
        for turn, (role, text) in zip([None, -1, 3, 3, 3, 10**12], messages)
    ]
    turns = spark.createDataFrame(
        rows[::-1], "conv_id bigint, turn bigint, role string, text string"
    )
    events = turns_to_events(turns.withColumn("kind", lit("delete"))).withColumn(
        "block", lit(1)
    )
    assert decode_conversations(format_conversations(events)) == (
        {None: messages},
        {None: []},
    )
    assert format_conversations(events.limit(0)).isEmpty()


def test_events_with_nulls_resolve_deterministically(spark):
    events = [
        (1, None, 0, None, "user", "begun"),
        (1, 5, 0, "delta", None, " b"),
        (1, 5, 0, "delta", None, " a"),
        (1, 6, 1, "delta", "assistant", "only a delta"),
    ]
    messages = sorted(
        map(
            tuple,
            resolve_final_messages(
                spark.createDataFrame(events, EVENT_SCHEMA)
            ).collect(),
        )
    )
    assert messages == [
        (1, 0, "user", "begun a b"),
        (1, 1, "assistant", "only a delta"),
    ]


def test_heavily_edited_message_is_pruned_with_salting(spark_at_scale):
    kind = "CASE WHEN id = 0 THEN 'message' WHEN id = 29999 THEN 'delta' ELSE 'edit' END AS kind"
    columns = (
        "1 AS conv_id",
        "id AS seq",
        "0 AS turn",
        kind,
        "IF(id = 0, 'user', NULL) AS role",
        "string(id) AS text",
    )
    messages = resolve_final_messages(spark_at_scale.range(30_000).selectExpr(*columns))
    assert messages.collect() == [(1, 0, "user", "2999829999")]
    assert "_salt" in messages._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("conv_id", [1, None])
def test_regeneration_applies_across_splits_of_skewed_conversation(
    spark_at_scale, conv_id
):
    events = [
        (conv_id, seq, 1000 * seq, "message", "user", str(seq)) for seq in range(300)
    ]
    events += [
        (conv_id, 300, 40_000, "regenerate", None, "anew"),
        (conv_id, 301, 900_000, "message", "user", "last"),
    ]
    parts = format_conversations(spark_at_scale.createDataFrame(events, EVENT_SCHEMA))
    assert decode_conversations(parts)[0] == replay_events(events)
    assert "_piece" in parts._jdf.queryExecution().executedPlan().toString()
