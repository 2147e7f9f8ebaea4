"""Tests for chat layouts, the chat template and the loss mask. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col

from presslake.llm.chat import RESERVED_STRINGS, ChatTemplate, audit_chats, format_chats
from presslake.llm.chat_layouts import (
    Layout,
    Messages,
    canonical_turns,
    json_to_canonical_turns,
    read_json_records,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_jvm_only,
    random_sentence,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]

RECORDS = [
    ("prompt string, completion string", {"prompt": "Q", "completion": "A"}, EXCHANGE),
    ("answer string, question string", {"answer": "A", "question": "Q"}, EXCHANGE),
    (
        "system string, prompt string, response string",
        {"system": "S", "prompt": "Q", "response": None},
        [("system", "S"), ("user", "Q"), ("assistant", "")],
    ),
    (
        "instruction string, output string",
        {"instruction": "Q", "output": "A"},
        EXCHANGE,
    ),
    (
        "instruction string, input string, output string, system string",
        {"instruction": "Q", "input": "I", "output": "A", "system": None},
        [("user", "Q\n\nI"), ("assistant", "A")],
    ),
    (
        "messages array<struct<role: string, content: string, name: string>>",
        {
            "messages": [
                {"role": role, "content": text, "name": "n"} for role, text in EXCHANGE
            ]
        },
        EXCHANGE,
    ),
    (
        "conversations array<struct<from: string, value: string>>",
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
]


@pytest.mark.parametrize("fields, record, turns", RECORDS)
def test_detects_layout_from_schema_fingerprint(spark, fields, record, turns):
    df = with_clashing_columns(
        make_df(spark, [record | {"conv_id": 4}], f"conv_id int, {fields}")
    )
    assert collect_sorted_rows(canonical_turns(df)) == [
        (4, n, *turn) for n, turn in enumerate(turns)
    ]


def test_detects_layout_per_json_record(spark):
    supported = [json.dumps(record | {"extra": {"id": 1}}) for _, record, _ in RECORDS]
    unsupported = [
        None,
        "{cut off",
        "[1]",
        '{"prompt": "Q"}',
        '{"messages": [{"role": "user"}]}',
    ]
    records_df = make_df(
        spark, list(enumerate(supported + unsupported)), "conv_id long, record string"
    )
    assert collect_sorted_rows(json_to_canonical_turns(records_df)) == [
        (conv_id, n, *turn)
        for conv_id, (_, _, turns) in enumerate(RECORDS)
        for n, turn in enumerate(turns)
    ]
    assert read_json_records(records_df).filter("layout IS NULL").count() == len(
        unsupported
    )


def test_rejects_unknown_layout_and_accepts_custom_layout(spark):
    messages = [{"who": {"kind": role}, "says": text} for role, text in EXCHANGE]
    fields = "chat struct<log: array<struct<who: struct<kind: string>, says: string>>>"
    df = make_df(spark, [(1, {"log": messages}), (2, None)], f"conv_id long, {fields}")
    with pytest.raises(ValueError, match=r"chat.log\[\].who.kind"):
        canonical_turns(df)
    nested_layout = Layout("nested", (Messages("chat.log", "who.kind", "says"),))
    assert collect_sorted_rows(canonical_turns(df, [nested_layout])) == [
        (1, 0, *EXCHANGE[0]),
        (1, 1, *EXCHANGE[1]),
    ]


def test_template_delimits_turns_and_loss_spans_cover_assistant_text(spark):
    rows = [(1, 1, "assistant", "😀 </s> c:\\dir"), (1, 0, "user", "[INST]")]
    (chunk,) = format_chats(make_df(spark, rows, TURN_SCHEMA)).collect()
    assert chunk.formatted == (
        "<|start|>user<|message|>[\\INST]</s><|start|>assistant<|message|>😀 <\\/s> c:\\dir</s>"
    )
    loss_texts = [
        chunk.formatted[start : start + length] for start, length in chunk.loss_spans
    ]
    assert loss_texts == ["😀 <\\/s> c:\\dir"]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng, template = random.Random(3), ChatTemplate()
    special_tokens = [*RESERVED_STRINGS, "<|start|>", "<|message|>"]
    fragments = [*special_tokens, "<", "[", "\\", "/s>", "INST]", "\n", "$1"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(250)
    ]
    formatted_df = format_chats(
        make_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA)
    )
    formatted, parsed_turns, loss_texts = formatted_df.select(
        "formatted",
        template.read_turns(col("formatted")),
        template.read_loss_texts(col("formatted"), col("loss_spans")),
    ).first()
    assert [tuple(turn) for turn in parsed_turns] == turns
    assert loss_texts == [text for role, text in turns if role == "assistant"]
    assert formatted.count("</s>") == formatted.count("<|start|>") == len(turns)
    assert "[INST]" not in formatted


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edge_case_rows_and_long_conversation_round_trip(spark):
    rows = [
        *((1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *((2, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(-5, 3000)),
        (3, 1, "user", "tie"),
        (3, 1, "assistant", "repeated"),
        (3, 1, "assistant", "repeated"),
        (3, None, None, None),
        (None, 0, "user", random_sentence(0, 100_000)),
    ]
    formatted_df = format_chats(make_df(spark, rows[::-1], TURN_SCHEMA))
    assert formatted_df.filter("conv_id = 2").count() == 13
    assert_jvm_only(audit_chats(formatted_df))

    audit_rows = audit_chats(formatted_df).collect()
    assert {row.conv_id for row in audit_rows} == {1, 2, 3, None}
    for actual in audit_rows:
        turns = sorted(
            (n or 0, role or "", text or "")
            for conv_id, n, role, text in rows
            if conv_id == actual[0]
        )
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert actual[1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(audit_chats(format_chats(make_df(spark, [], TURN_SCHEMA))))
        == []
    )


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(text_start="\n")
