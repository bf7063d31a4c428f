"""Tests for chat layout parsing and formatting. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm.chat.formatting import format_conversations, parse_and_digest
from tapehouse.llm.chat.layouts import (
    Layout,
    TurnSource,
    to_canonical_turns,
    parse_records,
    extract_table_turns,
)
from tapehouse.llm.chat.template import ChatTemplate
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples

TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = st.sampled_from([*TEMPLATE.controls, *"<[\\\nx", "/s>", "|im_end|>"])
ADVERSARIAL_TEXT = st.lists(TEXT_FRAGMENTS).map("".join)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_CONVERSATION = [("system", "S"), ("user", "Q"), ("assistant", "A")]
RECORDS = {
    "messages": {
        "id": 1,
        "messages": [
            {"role": "system", "content": "S"},
            {
                "role": "user",
                "content": [{"type": "text", "text": "Q"}, {"type": "image"}],
            },
            {"role": "assistant", "content": "A"},
        ],
    },
    "conversations": {
        "system": "S",
        "conversations": [
            {"from": "human", "value": "Q"},
            {"from": "gpt", "value": "A"},
        ],
    },
    "instruction_output": {
        "system": "S",
        "instruction": "Q",
        "input": "",
        "output": "A",
    },
    "prompt_completion": {"completion": "A", "prompt": "Q", "system_prompt": "S"},
}


def records(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, record string")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_turns_round_trip_and_escaped_text_has_no_control_strings(turns):
    assert (
        TEMPLATE.parse("".join("".join(TEMPLATE.render(*turn)) for turn in turns))
        == turns
    )
    assert not any(
        control in TEMPLATE.escape(text)
        for _, text in turns
        for control in TEMPLATE.controls
    )


def test_only_control_strings_are_escaped():
    assert (
        TEMPLATE.escape(r"a\b <i> </s> <\/s> [INST]") == r"a\b <i> <\/s> <\\/s> [\INST]"
    )
    with pytest.raises(ValueError, match="mistaken"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_all_layouts_normalize_to_same_turns(spark):
    parsed_df = parse_records(records(spark, map(json.dumps, RECORDS.values())))
    assert collect_sorted_tuples(parsed_df, "id", "layout") == list(enumerate(RECORDS))
    assert collect_sorted_tuples(
        to_canonical_turns(parsed_df, "id"), "conv_id", "turn", "role", "text"
    ) == [
        (conv_id, turn_index, *turn)
        for conv_id in range(4)
        for turn_index, turn in enumerate(SAMPLE_CONVERSATION)
    ]


def test_schema_fingerprint_uses_field_paths_and_malformed_records_are_kept(spark):
    texts = [
        '{"prompt": "a", "response": 1.50, "history": [["b", "c"]], "system": null}',
        '{"system": "", "history": [], "response": "\\ud800", "prompt": "d"}',
        '{"log": [{"who": "me", "said": "e"}]}',
        '{"prompt": "cut',
        "[" * 100_000,
        "",
        None,
    ]
    records_df = with_clashing_columns(records(spark, texts), "turns", "layout")
    actual = collect_rows(parse_records(records_df).orderBy("id"))
    fingerprints = [row["schema_fingerprint"] for row in actual]
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2]
        and fingerprints[3:] == [None] * 4
    )
    assert [turn["text"] for turn in actual[0]["turns"]] == ["b", "c", "a", "1.50"]
    assert [(row["layout"], row["turns"]) for row in actual[2:]] == [(None, [])] * 5
    assert_clashing_columns_passed_through(actual)

    custom_layout = Layout(
        "log", ("log[].who",), (TurnSource(("said",), role_at="who", each="log[]"),)
    )
    turns_df = to_canonical_turns(
        parse_records(records_df, layouts=[custom_layout]), "id"
    )
    assert collect_sorted_tuples(turns_df, "conv_id", "role", "text") == [
        (2, "me", "e")
    ]


def test_text_is_never_silently_dropped(spark):
    user_message, assistant_message = (
        {"role": role, "content": text} for role, text in SAMPLE_CONVERSATION[1:]
    )
    tool_calls = [{"function": {"name": "é", "arguments": {"n": 1.5, "all": True}}}]
    cases = [
        (
            {
                "messages": [
                    {"role": role, "text": text} for role, text in SAMPLE_CONVERSATION
                ]
            },
            ["S", "Q", "A"],
        ),
        ({"prompt": [user_message], "completion": [assistant_message]}, ["Q", "A"]),
        (
            {
                "messages": [
                    user_message,
                    {"role": "assistant", "content": None, "tool_calls": tool_calls},
                ]
            },
            ["Q", json.dumps(tool_calls, ensure_ascii=False)],
        ),
        (
            {"messages": [user_message, {"role": "assistant", "content": None}]},
            ["Q", ""],
        ),
        ({"messages": [user_message, {"role": "assistant", "body": "A"}]}, []),
        (
            {
                "messages": [
                    user_message,
                    {"role": "assistant", "content": {"parts": ["A"]}},
                ]
            },
            [],
        ),
        ({"prompt": [user_message], "completion": "A"}, []),
        ({"question": "Q", "answer": {"text": "A"}}, []),
    ]
    parsed_df = parse_records(
        records(spark, [json.dumps(record) for record, _ in cases])
    )
    for row in collect_rows(parsed_df):
        expected_texts = cases[row["id"]][1]
        assert [turn["text"] for turn in row["turns"]] == expected_texts
        assert (row["layout"] is None) == (not expected_texts)


def test_extra_columns_do_not_override_role_and_text(spark):
    input_df = spark.createDataFrame([(1, 0, "user", "Hi")], TURN_SCHEMA)
    turns_df = extract_table_turns(
        with_clashing_columns(input_df, "question", "answer"), "conv_id", "turn"
    )
    assert collect_sorted_tuples(turns_df, "role", "text") == [("user", "Hi")]


def test_loss_mask_covers_only_assistant_text(spark):
    input_df = spark.createDataFrame(
        [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "Hi")], TURN_SCHEMA
    )
    (row,) = collect_rows(
        format_conversations(extract_table_turns(input_df, "conv_id", "turn"))
    )
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>😀<\\/s><|im_end|>"
    )
    assert [row["formatted"][s["start"] : s["end"]] for s in row["loss_spans"]] == [
        "😀<\\/s>"
    ]


@pytest.mark.parametrize("limits", [{}, {"block_turns": 2, "segment_chars": 10}])
def test_edge_case_turns_round_trip_regardless_of_split_limits(spark, limits):
    turns = [
        (-1, "user", None),
        (0, None, "<|im_end|>"),
        (3, "assistant", "a"),
        (3, "assistant", "a"),
        (3, "assistant", "b"),
        (4, "assistant", random_text(1, 300_000)),
        (None, "user", "last"),
    ]
    rows = [(conv_id, *turn) for turn in reversed(turns) for conv_id in (None, 1)]
    input_df = with_clashing_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "record", "part", "block"
    )
    digests_df = parse_and_digest(
        format_conversations(extract_table_turns(input_df, "conv_id", "turn"), **limits)
    )
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    assert collect_sorted_tuples(digests_df.drop("formatted_chars")) == [
        (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        for conv_id in (None, 1)
    ]


def test_is_whole_is_set_only_for_single_row_conversations(spark):
    turn_numbers = {
        1: [0, 1],
        2: [0, 9],
        3: [-1, 0],
        4: [0, None],
        5: [0, 1, 2],
        6: [9],
        7: [3],
    }
    rows = [
        (conv_id, turn, "user", "Hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    turns_df = extract_table_turns(
        spark.createDataFrame(rows, TURN_SCHEMA), "conv_id", "turn"
    )
    formatted_df = format_conversations(turns_df, block_turns=4, segment_chars=50)
    assert collect_sorted_tuples(formatted_df.filter("is_whole"), "conv_id") == [
        (1,),
        (7,),
    ]
    assert collect_sorted_tuples(
        parse_and_digest(formatted_df), "conv_id", "n_turns"
    ) == [(conv_id, len(turns)) for conv_id, turns in turn_numbers.items()]


def test_empty_input_returns_no_conversations(spark):
    turns_df = extract_table_turns(
        spark.createDataFrame([], TURN_SCHEMA), "conv_id", "turn"
    )
    assert collect_rows(parse_and_digest(format_conversations(turns_df))) == []
