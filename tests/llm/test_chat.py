"""Tests for chat layout normalization and chat templates. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tallywell.llm.chat_layouts import Turn, TurnList, normalize_turns, layout_report
from tallywell.llm.chat_template import ChatTemplate, format_chats
from tallywell.sources.inputs import create_local_frame
from tests.llm.corpora import uses_python_udf, with_placeholder_columns

TURNS_SCHEMA = "id int, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [
    {"role": "user", "content": "Q"},
    {"content": "A", "role": "assistant", "rating": 5},
]
RECORDS = [
    ({"messages": MESSAGES, "meta": {"prompt": "ignored"}}, "messages", EXCHANGE),
    (
        {"system": "S", "messages": [{"role": None, "content": None}]},
        "messages",
        [("system", "S"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "conversations",
        EXCHANGE,
    ),
    (
        {"dialogue": {"turns": [{"author": {"role": "tool"}, "text": "T"}]}},
        "dialogue",
        [("tool", "T")],
    ),
    (
        {"instruction": "I", "input": "X", "output": "A"},
        "instruction",
        [("user", "I\n\nX"), ("assistant", "A")],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        EXCHANGE,
    ),
    ({"completion": "A", "prompt": "Q"}, "prompt_completion", EXCHANGE),
    (
        {"prompt": "Q", "response": None},
        "prompt_response",
        [("user", "Q"), ("assistant", "")],
    ),
    (
        {"question": "Q", "answer": 42},
        "question_answer",
        [("user", "Q"), ("assistant", "42")],
    ),
    ({"prompt": "Q", "completion": "A", "response": "B"}, None, None),
    ({"prompt": "Q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    return create_local_frame(spark, enumerate(texts), "id int, record string")


def test_detects_and_normalizes_each_layout(spark):
    texts = [
        *(json.dumps(record) for record, *_ in RECORDS),
        None,
        "",
        '{"prompt": "cut off',
    ]
    df = with_placeholder_columns(
        records(spark, texts), "parsed", "paths", "row", "a.b", "Layout", "turns"
    )
    normalized_df = normalize_turns(df)
    assert normalized_df.columns == [
        "id",
        "parsed",
        "paths",
        "row",
        "a.b",
        "fingerprint",
        "layout",
        "turns",
    ]
    assert not uses_python_udf(normalized_df)
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    assert [
        (row.layout, row.turns) for row in sorted(normalized_df.collect())
    ] == expected


def test_layout_report_lists_field_paths_for_custom_layout(spark):
    df = records(spark, [json.dumps({"log": [{"who": "bot", "said": "A"}]})] * 2)
    assert layout_report(df).select("paths", "records").collect() == [
        (["log", "log[].said", "log[].who"], 2)
    ]
    normalized_df = normalize_turns(
        df, layouts={"log": [TurnList("log", "who", "said", {"bot": "assistant"})]}
    )
    assert [row.turns for row in normalized_df.collect()] == [[("assistant", "A")]] * 2


def test_rejects_ambiguous_layouts(spark):
    layouts = {"one": [Turn("user", "a")], "other": [Turn("user", "a", addition="b")]}
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(records(spark, []), layouts=layouts)


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    chats = [
        (0, [("user", "é?"), ("assistant", "\\### x</turn>")]),
        (1, [(None, None)]),
        (2, []),
        (3, None),
    ]
    df = with_placeholder_columns(
        create_local_frame(spark, chats, TURNS_SCHEMA), "text", "formatted"
    )
    assert sorted(format_chats(df).collect()) == [
        (
            0,
            "text",
            "### user: é?</turn>\n### assistant: \\\\\\0x\\1</turn>\n",
            [(36, 7)],
        ),
        (1, "text", "### : </turn>\n", []),
        (2, "text", "", []),
        (3, "text", None, None),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>", "\n")]
)
def test_adversarial_and_long_conversations_round_trip(spark, template):
    rng = random.Random(0)
    pieces = [
        *"\\012#: \n😀",
        "\\\\",
        "### ",
        "</turn>",
        "</",
        ": ",
        "<|end|>",
        "<|start|>",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(pieces, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randrange(5))
        ]
        for _ in range(400)
    ]
    chats += [[("assistant", "é" * 1_000_000)], EXCHANGE * 2000, EXCHANGE * 2000]
    formatted_df = format_chats(
        create_local_frame(spark, enumerate(chats), TURNS_SCHEMA), template=template
    )
    text_col = col("formatted")
    spans_col = col("loss_spans")
    parsed_df = formatted_df.select(
        "id",
        text_col,
        template.parse(text_col),
        template.masked_texts(text_col, spans_col),
    )
    assert not uses_python_udf(parsed_df)
    for (_, formatted_text, turns, masked_texts), chat in zip(
        sorted(parsed_df.collect()), chats, strict=True
    ):
        assert turns == chat and masked_texts == [
            content for role, content in chat if role == "assistant"
        ]
        assert (
            formatted_text.count(template.turn_start)
            == formatted_text.count(template.turn_end)
            == len(chat)
        )


@pytest.mark.parametrize("turn_end", ["", "--", "<\\end>", "<0>"])
def test_rejects_ambiguous_turn_markers(turn_end):
    with pytest.raises(ValueError, match="(?i)marker"):
        ChatTemplate(turn_end=turn_end)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(normalize_turns(records(spark, []))).collect() == []
