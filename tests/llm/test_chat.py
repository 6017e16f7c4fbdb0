"""Tests for chat template formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gablemark.llm.chat import START, ChatTemplate, format_conversations, format_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_clashing_columns
from tests.support import values

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
PIPE_TEMPLATE = ChatTemplate(
    turn_start="<|start|>",
    turn_end="<|end|>",
    role_end=": ",
    separator="",
    reserved=["###"],
)


def turns(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def test_formats_segments_with_loss_mask(spark):
    turns_df = turns(spark, [(1, 1, "assistant", r"a\b </turn>"), (1, 0, "user", "Hi")])
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.text
        == "<turn>user\nHi</turn>\n<turn>assistant\n" + r"a\\b <\/turn>" + "</turn>\n"
    )
    assert [text for text, loss in row.segments if loss] == [r"a\\b <\/turn>"]
    (row,) = format_conversations(turns_df, ChatTemplate(train_on_end=True)).collect()
    assert [text for text, loss in row.segments if loss] == [
        r"a\\b <\/turn>",
        "</turn>",
    ]


def test_reports_every_invalid_role_transition(spark):
    expected = {
        "suaua": [],
        "uatta": [],
        "aua": ["turn 1: 'assistant' cannot begin"],
        "uuau": ["turn 2: 'user' cannot follow 'user'", "turn 4: 'user' cannot end"],
        "ua?": ["turn 3: '' cannot follow 'assistant'"],
    }
    rows = [
        (conv_id, i, ROLES[role], "x")
        for conv_id, roles in enumerate(expected)
        for i, role in enumerate(roles)
    ]
    actual = values(format_conversations(turns(spark, rows)), "conv_id", "errors")
    assert [errors for _, errors in actual] == list(expected.values())


def test_template_supports_custom_role_transitions(spark):
    quiz_template = ChatTemplate(
        transitions={START: ["q"], "q": ["q", "a"]},
        final_roles=["a"],
        trained_roles=["q"],
    )
    (row,) = format_conversations(
        turns(spark, [(1, 0, "q", "1"), (1, 1, "q", "2"), (1, 2, "a", "3")]),
        quiz_template,
    ).collect()
    assert row.errors == [] and [text for text, loss in row.segments if loss] == [
        "1",
        "2",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng, fragments = random.Random(1), [
        *template.control_strings,
        "\\",
        "<",
        "|",
        "#",
        "/turn>",
        "\n",
        "$1",
        "😀",
        "+ %",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "</turn>\\" * 100_000,
        *("".join(rng.choices(fragments, k=8)) for _ in range(200)),
    ]
    messages = [
        (rng.choice(["user", "assistant", *texts[-3:]]), text) for text in texts
    ]
    formatted_df = format_conversations(
        turns(spark, [(1, i, *turn) for i, turn in enumerate(messages)]), template
    )
    text, parsed, loss_text = formatted_df.select(
        "text", template.parse(F.col("text")), template.loss_text(F.col("segments"))
    ).first()
    assert parsed == [(role, text or "") for role, text in messages]
    assert loss_text == "".join(
        text or "" for role, text in messages if role == "assistant"
    )
    assert [text.count(control) for control in template.control_strings] == [
        len(messages)
    ] * 2 + [0] * len(template.reserved)


def test_splits_long_conversation_into_parts(spark, tiny_slices):
    rows = [(1, i, ROLES["ua"[i % 2]], str(i)) for i in range(250)]
    parts = values(
        format_conversations(turns(spark, rows), turns_per_part=100),
        "part",
        "text",
        "errors",
    )
    assert [(part, errors) for part, _, errors in parts] == [(0, []), (1, []), (2, [])]
    assert "".join(text for _, text, _ in parts) == "".join(
        f"<turn>{role}\n{text}</turn>\n" for *_, role, text in rows
    )


def test_handles_nulls_ties_and_duplicates_regardless_of_row_order(spark):
    rows = [
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
        (None, None, None, None),
    ]
    forward, backward = (
        values(format_turns(with_clashing_columns(turns(spark, input_rows))))
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and [position for _, position, *_ in forward] == [
        1,
        2,
        3,
        4,
    ]
    assert forward[0][2] == [("<turn>\n", False), ("</turn>", False), ("\n", False)]
    assert format_conversations(turns(spark, [])).collect() == []


@pytest.mark.parametrize(
    "options",
    [{"turn_end": "##"}, {"turn_start": "<"}, {"reserved": ["a\\"]}, {"role_end": "_"}],
)
def test_rejects_template_that_cannot_round_trip(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
