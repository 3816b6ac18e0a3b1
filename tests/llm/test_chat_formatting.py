"""Tests for chat layout normalization and chat template round trips. All chats are synthetic."""

import json
import random
from collections import defaultdict
from hashlib import sha256

from daybook.llm.chat_layouts import LAYOUTS, Layout, TurnMapping, canonical_turns
from daybook.llm.chat_template import (
    digest_chats,
    escape,
    format_chats,
    parse_turns,
    unescape,
)
from daybook.sources.scratch import create_small_df
from tests.support import collect_rows

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]

# Fragments used to simulate control token injection in turn text.
INJECTION_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "🎁",
    "%0A",
]


def create_records_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, position long, record string"
    ).repartition(3)


def convert_records(spark, records, layouts=LAYOUTS):
    input_rows = [(1, position, record) for position, record in enumerate(records)]
    return (
        canonical_turns(create_records_df(spark, input_rows), layouts)
        .orderBy("position")
        .collect()
    )


def test_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "Hello"}]
    records = [
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": parts},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        {"instruction": "Hi", "input": "", "output": "Hello"},
        {"prompt": "Hi", "completion": "Hello", "system": None},
        {"question": "Hi", "answer": "Hello", "meta": {"votes": [1]}},
    ]
    actual = convert_records(spark, map(json.dumps, records))
    assert [row.layout for row in actual] == [layout.name for layout in LAYOUTS[:5]]
    assert [row.turns for row in actual] == [SAMPLE_TURNS] * 5


def test_fingerprint_depends_on_json_paths_not_values(spark):
    records = [{"a": [{"b": 1}], "c": "x"}, {"c": None, "a": [{"b": "y"}, {"b": 2}]}]
    records.append({"a": {"b": 1}, "c": "x"})
    baseline, same_paths, different_paths = (
        row.fingerprint for row in convert_records(spark, map(json.dumps, records))
    )
    assert baseline == same_paths != different_paths


def test_unknown_layout_is_parsed_with_custom_mapping(spark):
    # The last four records are intentionally malformed.
    records = [
        '{"q": {"said": "Hi"}, "a": ["Hello"]}',
        None,
        "",
        '{"prompt": "cut',
        "[" * 100_000,
    ]
    assert {
        (row.layout, len(row.turns)) for row in convert_records(spark, records)
    } == {(None, 0)}
    custom_layout = Layout(
        "nested", (TurnMapping(("q.said",), "user"), TurnMapping(("a[]",), "assistant"))
    )
    assert convert_records(spark, records, [custom_layout])[0].turns == SAMPLE_TURNS


def test_escaping_is_reversible_and_leaves_no_control_tokens():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randint(0, 8)))
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_loss_mask_covers_only_assistant_content(spark):
    record = json.dumps(
        {"system": "Be kind", "prompt": "Hi", "completion": "🎁 <|im_end|>"}
    )
    ((text, spans),) = collect_rows(
        format_chats(create_records_df(spark, [(1, 0, record)])), "text", "loss_spans"
    )
    assert text.startswith(
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi<|im_end|>"
    )
    assert [text[start:end] for start, end in spans] == ["🎁 <\\|im_end|>"]


def test_round_trip_preserves_edge_case_and_large_conversations(spark):
    rng = random.Random(1)
    turns = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 8)]),
            rng.choice([None, *range(-3, 40)]),
            rng.choice(["user", "assistant", "assistant", None, "user\n<|im_end|>"]),
            rng.choice([None, "".join(rng.choices(INJECTION_FRAGMENTS, k=6))]),
        )
        for _ in range(400)
    ]
    turns += [*turns[:20], (9, 0, "assistant", "long " * 400_000)]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda turn: (turn[1] is None, turn[1], turn[2] or "", turn[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    input_rows = [
        (*turn_key, json.dumps({"role": role, "text": text}))
        for *turn_key, role, text in turns
    ]
    parts_df = format_chats(
        create_records_df(spark, input_rows), section_turns=10, part_chars=300
    )
    actual = defaultdict(list)
    for part in parts_df.orderBy(parts_df.section.asc_nulls_last(), "part").collect():
        actual[part.conv_id] += parse_turns(part.text)
    assert actual == expected
    assert collect_rows(parts_df.where("is_whole"), "conv_id") == [(9,)]

    for digest in digest_chats(parts_df).collect():
        expected_turns = expected.pop(digest.conv_id)
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        assistant_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert digest[1:5] == (
            len(expected_turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
    assert not expected
