"""Tests for chat formatting. All conversations and turn injection attempts are synthetic."""

from dataclasses import replace

import pytest

from tests.helpers import make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from viewtide.llm import chat_format
from viewtide.llm.chat_format import (
    CHAT_ML,
    ChatTemplate,
    check_conversations,
    format_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def segments(spark, turns, template=CHAT_ML):
    formatted = format_turns(make_df(spark, turns, SCHEMA).repartition(3), template)
    return [
        tuple(part)
        for row in formatted.orderBy("position").collect()
        for part in row.segments
    ]


@pytest.mark.parametrize("on_closing", [False, True])
def test_loss_mask_includes_only_assistant_content(spark, on_closing):
    turns = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    assert segments(spark, turns, replace(CHAT_ML, loss_on_closing=on_closing)) == [
        ("<|im_start|>user\n", False),
        ("Hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hello", True),
        ("<|im_end|>\n", on_closing),
    ]


def test_escaping_prevents_turn_injection_via_role_or_text(spark, rng):
    parts = [*CHAT_ML.control_strings, "<", "|im_end|>", "\\", "\n", "$1", "user"]
    messages = [
        tuple("".join(rng.choices(parts, k=size)) for size in (3, 8))
        for _ in range(200)
    ]
    messages += [("user", text) for text in [*EDGE_CASE_TEXTS, "long " * 100_000]]
    text = "".join(
        part
        for part, _ in segments(spark, [(1, i, *m) for i, m in enumerate(messages)])
    )
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(messages)
    assert "<|endoftext|>" not in text
    assert CHAT_ML.parse(text) == [(role, content or "") for role, content in messages]


@pytest.mark.parametrize("block_turns", [1, 4, 1024])
def test_validates_role_order_across_blocks(spark, monkeypatch, block_turns):
    monkeypatch.setattr(chat_format, "BLOCK_TURNS", block_turns)
    expected = {
        "suaua": (None, True),
        "uatta": (None, True),
        "uau": (None, False),
        "aua": (0, False),
        "uuua": (1, False),
        "uasua": (2, False),
        "ua?a": (2, False),
    }
    turns = [
        (conv_id, 3 * turn - 5, ROLES[role], "")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    result_df = check_conversations(format_turns(make_df(spark, turns, SCHEMA)))
    assert [row[1:] for row in rows(result_df)] == [
        (len(k), *v) for k, v in expected.items()
    ]


def test_preserves_turns_with_nulls_ties_and_duplicates(spark):
    turns = [
        (0, None, "x"),
        (0, "user", None),
        *[(0, "user", "b")] * 2,
        (None, "a", ""),
    ]
    text = "".join(
        part for part, _ in segments(spark, [(None, *row) for row in turns[::-1]])
    )
    assert CHAT_ML.parse(text) == [
        (role or "", content or "") for _, role, content in turns
    ]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert segments(spark, []) == []
    turns_df = make_df(spark, [(1, 0, "user", "Hi")], SCHEMA)
    conflicting_df = turns_df.selectExpr(
        "*", "'x' AS block", "'x' AS state", "'x' AS position"
    )
    assert format_turns(conflicting_df).collect() == format_turns(turns_df).collect()


def test_custom_template_round_trip(spark):
    markers = ["[T]", "[/T]"]
    transitions = {"q": ["a"], "a": []}
    template = ChatTemplate(
        markers[0], ": ", markers[1], markers, ["q"], transitions, ["a"], ["a"]
    )
    messages = [("q", "[/T][T]a: 1"), ("a:", "[/T")]
    turns = [(1, i, *message) for i, message in enumerate(messages)]
    text = "".join(part for part, _ in segments(spark, turns, template))
    assert template.parse(text) == messages


@pytest.mark.parametrize(
    "change",
    [
        {"opening": "###"},
        {"control_strings": ["<"]},
        {"separator": ""},
        {"separator": "<|"},
        {"loss_roles": ["x"]},
    ],
)
def test_rejects_unsafe_templates(change):
    with pytest.raises(ValueError):
        replace(CHAT_ML, **change)
