"""Tests for chat layouts and templates, using synthetic conversations."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, collect_sorted_rows, create_df_from_columns
from tillstone.llm import chat
from tillstone.llm.chat_layouts import (
    Layout,
    TurnMapping,
    normalize_record,
    schema_fingerprint,
)

ASKED = ("user", "q")
ANSWERED = ("assistant", "a")
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"role": "assistant", "content": [{"text": "a"}]},
            ]
        },
        [ASKED, ANSWERED],
    ),
    (
        {
            "system": "s",
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": None},
            ],
        },
        [("system", "s"), ASKED, ("assistant", "")],
    ),
    ({"dialogue": [{"user": "q", "assistant": "a"}] * 2}, [ASKED, ANSWERED] * 2),
    (
        {"instruction": "q", "input": "more", "output": "a", "meta": {"id": 1}},
        [("user", "q\n\nmore"), ANSWERED],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, [ASKED, ANSWERED]),
    ({"completion": "a", "prompt": "q"}, [ASKED, ANSWERED]),
    ({"prompt": "\ud800", "completion": 4}, [("user", "?"), ("assistant", "4")]),
    ({"said": {"by_me": "q"}}, [ASKED]),
    ({"unheard": "of"}, None),
]


def test_schema_fingerprint_selects_record_mapping(spark):
    pinned = {
        schema_fingerprint(["said.by_me"]): Layout(
            "own", [], [TurnMapping(["said.by_me"], "user")]
        )
    }
    sources = [
        *(json.dumps(record) for record, _ in RECORDS),
        None,
        "",
        "{broken",
        "[" * 100_000,
    ]
    normalized_df = create_df_from_columns(spark, source=sources).select(
        normalize_record("source", pinned=pinned).alias("record")
    )
    actual = [row.record for row in normalized_df.collect()]
    assert [row.turns and list(map(tuple, row.turns)) for row in actual] == [
        turns for _, turns in RECORDS
    ] + [None] * 4
    assert actual[5].fingerprint == actual[6].fingerprint != actual[4].fingerprint
    assert (actual[5].layout, actual[8].layout) == ("prompt_completion", None)
    assert actual[8].fingerprint and not actual[9].fingerprint


SPECIAL_TOKEN_TEXTS = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<text>", "\\", "<", "turn>", "/", "\n", "🌊"]
    )
).map("".join)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | SPECIAL_TOKEN_TEXTS, SPECIAL_TOKEN_TEXTS),
        max_size=5,
    )
)
def test_special_token_escaping_round_trips_and_loss_mask_covers_assistant_turns(turns):
    template = chat.ChatTemplate()
    text, spans = template.render(turns)
    assert list(template.parse(text)) == turns
    assert [
        text.count(marker)
        for marker in (template.start, template.divider, template.end)
    ] == [len(turns)] * 3
    masked_texts = [
        template.unescape(text[start : start + length]) for start, length in spans
    ]
    assert masked_texts == [content for role, content in turns if role == "assistant"]


def test_template_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError):
        chat.ChatTemplate(start="###")


def compute_expected_digests(conv_id, turns) -> tuple:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        len(chat.ChatTemplate().render(turns)[0]),
    )


@pytest.mark.parametrize("records_per_part", [3, 1_000])
def test_conversations_round_trip_with_and_without_splitting(spark, records_per_part):
    long_conversation = [
        (["user", "assistant"][turn % 2], f"</turn> {turn} " * turn)
        for turn in range(200)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(long_conversation)]
    rows += [
        (2, None, *ASKED),
        (2, 5, None, None),
        (2, 9, *ASKED),
        (2, 9, *ANSWERED),
        (2, 9, *ANSWERED),
    ]
    rows += [(None, turn, *ANSWERED) for turn in range(4)] + [
        (3, 0, "assistant", "é" * 500_000)
    ]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    records_df = chat.turn_rows_to_records(
        turns_df.selectExpr("*", "1 AS position", "1 AS turns", "1 AS part")
    )
    formatted_df = chat.format_conversations(
        records_df, records_per_part=records_per_part
    )
    expected = {
        1: long_conversation,
        2: [("", ""), ANSWERED, ANSWERED, ASKED, ASKED],
        None: [ANSWERED] * 4,
        3: [rows[-1][2:]],
    }
    assert_rows_equal(
        chat.compute_round_trip_digests(formatted_df),
        [compute_expected_digests(*conversation) for conversation in expected.items()],
    )
    assert max(
        text.count("<turn>") for (text,) in collect_sorted_rows(formatted_df, "text")
    ) == min(records_per_part, 200)
    assert chat.compute_round_trip_digests(
        chat.format_conversations(records_df.limit(0))
    ).isEmpty()
