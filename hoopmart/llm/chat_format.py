"""Format conversations as training text with a loss mask."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from hoopmart.operators.ordered import OrderedGroups

START_STATE = "<start>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and a finite-state machine that defines the valid turn order.

    A turn is rendered as `turn_start`, its role, a newline, its text, `turn_end` and a newline.
    The state is the previous turn's role, initially `START_STATE`. `transitions` maps each state
    to the roles that may follow, and a complete conversation ends in one of the `final_states`.
    The loss mask covers the text of `loss_roles`, plus their end markers if `loss_on_turn_end`.
    """

    turn_start: str
    turn_end: str
    transitions: Mapping[str, Collection[str]]
    final_states: Collection[str]
    loss_roles: Collection[str]
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        first_chars = self.turn_start[:1] + self.turn_end[:1]
        is_distinct = not (
            self.turn_start in self.turn_end or self.turn_end in self.turn_start
        )
        is_escapable = all(
            len(marker) > 1
            and "\\" not in marker
            and not set(marker[1:]) & set(first_chars + "\n")
            for marker in (self.turn_start, self.turn_end)
        )
        if not (is_distinct and is_escapable) or re.search(r"[\w\s.*%+-]", first_chars):
            raise ValueError(
                "markers must differ, and open with a sign that they hold only there"
            )

    def escape(self, text: Column) -> Column:
        """Escape turn markers in `text` by inserting a backslash after their first character.

        Already escaped markers get an additional backslash, which keeps escaping reversible.
        """
        return regexp_replace(text, self._break_point(""), r"$1$2\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return regexp_replace(text, self._break_point(r"\\"), "$1$2")

    def _break_point(self, backslash: str) -> str:
        markers = (self.turn_start, self.turn_end)
        return "|".join(rf"(\Q{m[0]}\E){backslash}(?=\\*+\Q{m[1:]}\E)" for m in markers)


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    final_states=("assistant",),
    loss_roles=("assistant",),
)


def format_turns(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate turn order and format each row of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `turn_no` (zero-based), `in_order` (the role is a valid transition),
    `is_final` (the conversation may end here) and `segments`, each a `text` with its `loss` flag.
    Out-of-order turns are still formatted, and the state machine continues from their role.

    A null role or text is treated as empty, and special characters in roles are percent-encoded.
    A null `turn` sorts last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Null ids form one conversation. Other columns are ignored. Very long
    conversations are processed in parallel slices.
    """
    normalized_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    ordered_df = (
        OrderedGroups.of(
            normalized_df, ["conv_id"], ["is_unnumbered", "turn", "role", "text"]
        )
        .with_previous(state="role")
        .with_running_sum(turns_so_far="1")
        .rows()
    )
    role = col("role")
    state = coalesce("state", lit(START_STATE))
    in_order = lit(False)
    for from_state, next_roles in template.transitions.items():
        in_order |= (state == from_state) & role.isin(*next_roles)
    has_loss = role.isin(*template.loss_roles)
    segments = [
        (concat(lit(template.turn_start), url_encode(role), lit("\n")), lit(False)),
        (template.escape(col("text")), has_loss),
        (lit(template.turn_end), has_loss & lit(template.loss_on_turn_end)),
        (lit("\n"), lit(False)),
    ]
    segment_structs = [
        struct(text.alias("text"), loss.alias("loss")) for text, loss in segments
    ]
    return ordered_df.select(
        "conv_id",
        (col("turns_so_far") - 1).alias("turn_no"),
        in_order.alias("in_order"),
        role.isin(*template.final_states).alias("is_final"),
        array(*segment_structs).alias("segments"),
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 512
) -> DataFrame:
    """Concatenate the output of `format_turns` into one `text` per conversation.

    Conversations longer than `turns_per_part` are split across rows, numbered by `part`, to bound
    row size. `loss_spans` holds the `start` and `end` offsets (code points, end exclusive) of the
    text covered by the loss mask. `first_misplaced_turn` is null if all turns are in order, and
    `is_final` indicates whether the conversation may end with this part.
    """
    parts_df = (
        format_turns(turns_df, template)
        .groupBy("conv_id", expr(f"turn_no DIV {turns_per_part}").alias("part"))
        .agg(
            expr("sort_array(collect_list(struct(turn_no, segments))) AS turns"),
            expr("min(turn_no) FILTER (WHERE NOT in_order) AS first_misplaced_turn"),
            expr("max_by(is_final, turn_no) AS is_final"),
        )
        .withColumn("segments", flatten("turns.segments"))
    )
    loss_spans = """
        aggregate(
            transform(segments, s -> struct(length(s.text) AS size, s.loss AS loss)),
            struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
            (done, next) -> struct(
                done.at + next.size AS at,
                IF(
                    next.loss,
                    array_append(done.spans, struct(done.at AS start, done.at + next.size AS end)),
                    done.spans
                ) AS spans
            ),
            done -> done.spans
        )
    """
    return parts_df.selectExpr(
        "conv_id",
        "part",
        "array_join(segments.text, '') AS text",
        f"{loss_spans} AS loss_spans",
        "first_misplaced_turn",
        "is_final",
    )


def parse_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into an array of turns, each with its `role` and original `text`."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substring_index(turn, template.turn_end, 1), "\n", 2)
        role = url_decode(fields[0])
        content = template.unescape(fields[1])
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        array_remove(split(text, rf"\Q{template.turn_start}\E"), ""), parse_turn
    )


def extract_masked_text(
    text: Column, loss_spans: Column, template: ChatTemplate = CHATML
) -> Column:
    """Unescape the text covered by the loss mask and concatenate it in order, with no separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")
