"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.chat_format import (
    CONTROL_STRINGS,
    conversation_digests,
    format_conversations,
    parse_turns,
    round_trip_digests,
)
from tallyhouse.session import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_delimits_turns_and_escapes_control_strings(spark):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 0, "system", "s"),
        (1, 1, "user", "[\\INST]"),
        (1, 3, "tool", None),
    ]
    (part,) = format_conversations(documents(spark, rows, SCHEMA)).collect()
    assert (
        part.text
        == "[SYS]s[/SYS][INST][\\\\INST][/INST][ANS]😀<\\/s></s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [part.text[span.start : span.end] for span in part.loss_spans] == [
        "😀<\\/s>"
    ]
    assert parse_turns(part.text) == [
        ("system", "s"),
        ("user", "[\\INST]"),
        ("assistant", "😀</s>"),
        ("tool", ""),
    ]


@pytest.mark.parametrize("part_turns", [2, 256])
def test_conversations_round_trip_losslessly(spark, tiny_batches, part_turns):
    rng = random.Random(2)
    fragments = [*CONTROL_STRINGS, "\\", "[", "<", "INST]", "/s>", "é", "\n"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=6)) for _ in range(200)]
    roles = ["user", "assistant", "assistant", "system", "[SAYS]", "", None]
    conv_ids = [None, *range(12)]
    turn_numbers = [None, *range(-3, 9)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:20]

    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    formatted_df = format_conversations(documents(spark, rows, SCHEMA), part_turns)
    parts = formatted_df.collect()
    digests = conversation_digests(formatted_df).collect()
    assert max(len(parse_turns(part.text)) for part in parts) <= part_turns
    assert len(digests) == len(expected)
    for digest in digests:
        turns = expected[digest.conv_id]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        formatted_length = sum(
            len(part.text) for part in parts if part.conv_id == digest.conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digest[1:] == (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
            formatted_length,
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_round_trip_digests_match_digests_of_formatted_parts(
    spark, tiny_batches, broadcast_limit
):
    turns_by_conv = {
        1: [0, 1],
        2: range(11),
        3: [1] * 9,
        4: [0, None],
        5: [-5, 0],
        6: [40, 41],
        7: [-3, 3],
        None: [2, 9],
    }
    rows = [
        (
            conv_id,
            turn,
            ("user", "assistant")[i % 2],
            f"</s>{i}" if i != 2 else None,
            "clashes",
            "too",
        )
        for conv_id, turn_numbers in turns_by_conv.items()
        for i, turn in enumerate(turn_numbers)
    ]
    turns_df = documents(spark, rows, f"{SCHEMA}, section string, part string")
    expected = conversation_digests(
        format_conversations(turns_df, part_turns=4)
    ).collect()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        digests = round_trip_digests(turns_df, part_turns=4).collect()
    assert Counter(digests) == Counter(expected)
    assert {row.conv_id: row.n_turns for row in digests} == {
        conv_id: len(turn_numbers) for conv_id, turn_numbers in turns_by_conv.items()
    }


def test_short_conversations_are_shuffled_once(spark, capsys):
    turns_df = spark.range(40).selectExpr(
        "id div 4 AS conv_id", "id % 4 AS turn", "'user' AS role", "'hello' AS text"
    )
    digests_df = round_trip_digests(turns_df)
    digests_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(row[:2] for row in digests_df.collect()) == [
        (conv_id, 4) for conv_id in range(10)
    ]


def test_empty_input_returns_no_rows(spark):
    assert round_trip_digests(documents(spark, [], SCHEMA)).collect() == []
    assert (
        conversation_digests(
            format_conversations(documents(spark, [], SCHEMA))
        ).collect()
        == []
    )
