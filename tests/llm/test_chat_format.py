"""Tests for chat formatting: the role state machine, the loss mask and round-trip parsing.

All conversations are synthetic.
"""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from hoopmart.llm.chat_format import (
    CHATML,
    format_conversations,
    format_turns,
    extract_masked_text,
    parse_turns,
)
from tests.llm.corpus import make_partitioned_df, add_conflicting_columns
from tests.support.compare import get_physical_plan, sorted_values, values

BRACKET_TEMPLATE = replace(CHATML, turn_start="[TURN]", turn_end="{END}")
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "[TURN]",
    "{END}",
    "<",
    "[",
    "{",
    "\\",
    "|im_end|>",
]
FRAGMENTS += ["TURN]", "END}", "\n", "assistant\n", " ", "é🙂", "$1", "%41+"]


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        make_partitioned_df(
            spark, "conv_id bigint, turn int, role string, text string", rows
        )
    )


def parse_formatted_chats(formatted, template=CHATML):
    text = col("text")
    return formatted.select(
        "conv_id",
        parse_turns(text, template).alias("turns"),
        extract_masked_text(text, col("loss_spans"), template).alias("masked"),
    )


def test_loss_mask_covers_only_assistant_text(spark):
    turns = make_turns_df(
        spark, [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "Hi")]
    )
    text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    formatted = format_conversations(turns)
    assert values(formatted, "text", "loss_spans") == [(text, [(52, 64)])]
    assert "Python" not in get_physical_plan(formatted)
    with_end_loss = format_turns(turns, replace(CHATML, loss_on_turn_end=True))
    loss_flags = [loss for (loss,) in sorted_values(with_end_loss, "segments.loss")]
    assert loss_flags == [[False, False, False, False], [False, True, True, False]]


def test_state_machine_reports_first_out_of_order_turn(spark):
    expected = {
        "system user assistant tool tool assistant": (None, True),
        "user assistant user": (None, False),
        "assistant": (0, True),
        "user user assistant": (1, True),
        "user assistant system user assistant": (2, True),
        "user narrator assistant": (1, True),
    }
    role_sequences = [sequence.split() for sequence in expected]
    rows = [
        (conv_id, i, role, "")
        for conv_id, roles in enumerate(role_sequences)
        for i, role in enumerate(roles)
    ]
    formatted = format_conversations(make_turns_df(spark, rows)).orderBy("conv_id")
    assert values(formatted, "first_misplaced_turn", "is_final") == list(
        expected.values()
    )


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_text_and_role_cannot_inject_turns(spark, template):
    rng = random.Random(1)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in "123"
        ]
        for _ in range(500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    formatted = format_conversations(make_turns_df(spark, rows), template)
    assert sorted_values(parse_formatted_chats(formatted, template)) == [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(chats)
    ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<" + "\\" * 300_000 + "|im_end|>"
    rows = [(1, None, "assistant", "z"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 0, None, None)]
    rows += [(None, 5, "assistant", long_text)] * 2
    assert sorted_values(
        parse_formatted_chats(format_conversations(make_turns_df(spark, rows)))
    ) == [
        (None, [("assistant", long_text)] * 2, long_text * 2),
        (1, [("", ""), ("user", "a"), ("user", "b"), ("assistant", "z")], "z"),
    ]
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_long_conversation_is_split_and_validated_across_parts(spark):
    role = "IF(id % 2 = 0 OR id = 20001, 'user', 'assistant') AS role"
    turns = spark.range(30_000).selectExpr(
        "7 AS conv_id", "id AS turn", role, "string(id) AS text"
    )
    parts = format_conversations(turns, turns_per_part=1_000)
    assert sorted_values(parts.dropna(), "first_misplaced_turn") == [(20_001,)]
    parsed_parts = sorted_values(
        parts.select("part", parse_turns(col("text"))["text"].alias("said"))
    )
    assert [text for _, texts in parsed_parts for text in texts] == list(
        map(str, range(30_000))
    )
    assert {len(texts) for _, texts in parsed_parts} == {1_000}


@pytest.mark.parametrize("turn_end", ["<|im_start|>", "<<end>", "END", "<", "<\\end>"])
def test_rejects_unescapable_markers(turn_end):
    with pytest.raises(ValueError, match="markers"):
        replace(CHATML, turn_end=turn_end)
