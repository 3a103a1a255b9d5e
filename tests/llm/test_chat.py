"""Tests for chat layout detection and chat template round trips. All turns are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tabloom.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tabloom.llm.chat_layouts import normalize_turns, detect_layouts, parse_records
from tests.llm.support import plan_uses_python, table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def round_trip_turns(turns_df):
    formatted_df = format_conversations(turns_df)
    assert not plan_uses_python(formatted_df)
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = formatted_df.withColumns(
        {"turns": parse_turns(text), "loss": extract_loss_texts(text, spans)}
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_template_and_loss_mask_match_expected_output(spark):
    rows = [
        (1, 2, "assistant", "é</s>\\"),
        (1, 0, "system", "😀"),
        (1, 1, "user", "[INST] [x]"),
    ]
    row = round_trip_turns(
        normalize_turns(table(spark, [*rows, (1, 3, "tool", None)], TURN_SCHEMA))
    )[1]
    assert row.formatted == (
        r"<s>[SYS]😀[/SYS][INST][\INST] [x][/INST][BOT]é<\/s>\\</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        r"é<\/s>\\"
    ]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "\r",
        "😀",
        " ",
        "$1",
        "\x00",
    ]

    def random_content():
        return (
            "".join(rng.choices(fragments, k=rng.randrange(8)))
            if rng.random() < 0.9
            else None
        )

    def random_role():
        return rng.choice(
            ["user", "assistant", "assistant", "system", random_content()]
        )

    rows = [
        (i % 60, rng.choice([*range(6), None]), random_role(), random_content())
        for i in range(600)
    ]
    rows += [
        *rows[:30],
        (None, 0, "user", "no id"),
        (61, 0, "assistant", "</s>é" * 300_000),
    ]
    rows += [(62, turn, "assistant", random_content()) for turn in range(5000)]

    actual = round_trip_turns(normalize_turns(table(spark, rows, TURN_SCHEMA)))

    assert set(actual) == {row[0] for row in rows} - {None}
    for conv_id, row in actual.items():
        conv_turns = [
            (pos is None, pos or 0, role or "", text or "")
            for cid, pos, role, text in rows
            if cid == conv_id
        ]
        expected_turns = [turn[2:] for turn in sorted(conv_turns)]
        assert row.turns == expected_turns
        assert row.loss == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_detects_record_layout_from_schema_fingerprint(spark):
    records = [
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": "A"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {"instruction": "Q", "input": "", "output": "A", "rating": 5},
        {"prompt": "Q", "completion": "A"},
        {"response": "A", "prompt": "Q"},
        {"question": {"text": "Q"}, "answer": {"text": "A"}},
        {"system": "S", "instruction": "Q", "context": "C", "response": "A"},
        {"prompt": "repeated below", "messages": [{"role": "user"}]},
        {"unknown": "layout"},
    ]
    lines = [*enumerate(map(json.dumps, records)), (9, "{broken"), (10, None)]
    parsed_df = table(spark, lines, "id bigint, line string").select(
        "id", F.inline(F.array(parse_records(F.col("line"))))
    )

    actual = {
        i: row.turns
        for i, row in round_trip_turns(normalize_turns(parsed_df, "id")).items()
    }

    assert actual == {i: [("user", "Q"), ("assistant", "A")] for i in range(6)} | {
        6: [("system", "S"), ("user", "Q\n\nC"), ("assistant", "A")],
        7: [("user", "")],
    }
    layout_counts = {
        tuple(r.paths): (r.layout, r.n_records)
        for r in detect_layouts(parsed_df).collect()
    }
    assert layout_counts[()] == (None, 3) and layout_counts[("prompt",)] == (
        "prompt",
        2,
    )
    assert layout_counts[("messages[].role", "prompt")] == ("messages", 1)


def test_splits_long_conversation_into_segments(spark):
    turns_df = normalize_turns(
        table(spark, [(1, i, "user", str(i)) for i in range(3)], TURN_SCHEMA)
    )
    assert sorted(format_conversations(turns_df, positions_per_row=2).collect()) == [
        (1, 0, "<s>[INST]0[/INST][INST]1[/INST]", []),
        (1, 1, "<s>[INST]2[/INST]", []),
    ]


def test_empty_table(spark):
    assert round_trip_turns(normalize_turns(table(spark, [], TURN_SCHEMA))) == {}
