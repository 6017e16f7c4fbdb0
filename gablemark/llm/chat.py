"""Format conversations for fine-tuning using only Spark SQL.

A template defines the turn delimiters and a finite-state machine of role transitions. Each turn is split into text
segments with a loss mask flag. Conversations with an invalid role order are still formatted and are annotated with
errors, so the caller can decide how to handle them.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.operators.ordered_groups import (
    OrderedGroups,
    next_value,
    previous_value,
    row_number,
)

# The initial state, before the first turn. Every later state is the role of the previous turn.
START = None

TURNS_PER_PART = 1000

_ESCAPE = "\\"
_ALTERNATING_ROLES = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, URL-encoded role, `role_end`, escaped text, `turn_end`, `separator`.

    `transitions` lists the roles that may follow each state, and a conversation must end with one of `final_roles`.
    The loss applies to the text of `trained_roles`, and also to their `turn_end` if `train_on_end` is set.

    Escaping doubles backslashes and inserts one after the first character of each control string (the two turn markers
    and `reserved`). This prevents text from terminating its turn or injecting special tokens.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: Collection[str] = ()
    transitions: Mapping[str | None, Collection[str]] = field(
        default_factory=_ALTERNATING_ROLES.copy
    )
    final_roles: Collection[str] = ("assistant",)
    trained_roles: Collection[str] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        if any(
            len(control) < 2 or _ESCAPE in control for control in self.control_strings
        ):
            raise ValueError(
                "A control string needs at least two characters, and no backslash."
            )
        if any(
            self.turn_end.endswith(self.turn_end[:length])
            for length in range(1, len(self.turn_end))
        ):
            raise ValueError(
                "turn_end must not end as it begins, or a text could run into it."
            )
        if not re.match(r"[^\w%+*.-]", self.role_end):
            raise ValueError(
                "role_end must begin with a character that a URL-encoded role cannot have."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.control_strings
        ]
        return F.regexp_replace(
            F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE)),
            "|".join(patterns),
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (`text`, `loss`) structs, omitting empty segments."""
        is_trained_role = role.isin(list(self.trained_roles))
        pieces = (
            (
                F.concat(
                    F.lit(self.turn_start), F.url_encode(role), F.lit(self.role_end)
                ),
                F.lit(False),
            ),
            (self.escape(text), is_trained_role),
            (F.lit(self.turn_end), is_trained_role & F.lit(self.train_on_end)),
            (F.lit(self.separator), F.lit(False)),
        )
        segments = F.array(
            *(
                F.struct(piece.alias("text"), loss.alias("loss"))
                for piece, loss in pieces
            )
        )
        return F.filter(segments, lambda segment: segment["text"] != "")

    def allows(self, state: Column, role: Column) -> Column:
        matches = (
            state.eqNullSafe(F.lit(src)) & role.isin(list(roles))
            for src, roles in self.transitions.items()
        )
        return F.array_contains(F.array(F.lit(False), *matches), True)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted turns into an array of (`role`, `text`) structs."""
        start, role_end, end = map(
            _escape_regex,
            (self.turn_start, self.role_end, self.turn_end + self.separator),
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){role_end}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                F.url_decode(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def loss_text(self, segments: Column) -> Column:
        """Concatenate the unescaped text of all segments that contribute to the loss, without a separator."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return F.array_join(
            F.transform(loss_segments, lambda segment: self.unescape(segment["text"])),
            "",
        )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each (`conv_id`, `turn`, `role`, `text`) row as `conv_id`, 1-based `position`, `segments` and `error`.

    Turns are ordered by `turn`, nulls first, with ties broken by a hash of role and text. Duplicate rows count as
    separate turns. Null roles and texts are treated as empty, text is never truncated, and rows with a null id form one
    conversation. Other columns are ignored, and empty input produces empty output.

    `error` is null unless the role transition is invalid or the conversation ends at this turn in a non-final state.
    After an error, validation continues from the observed role. Very large conversations are split across tasks.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    df = turns_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.xxhash64(role, text).alias("tie"),
    )
    role, state = F.col("role"), F.col("state")
    conversations = OrderedGroups(df, ["conv_id"], ["turn", "tie"])
    states_df = conversations.scan(
        df,
        position=row_number(),
        state=previous_value(role),
        next_role=next_value(role),
    )

    invalid_transition = ~template.allows(state, role)
    invalid_end = F.col("next_role").isNull() & ~role.isin(list(template.final_roles))
    error = (
        F.when(
            invalid_transition & state.isNull(),
            F.format_string("turn 1: '%s' cannot begin", role),
        )
        .when(
            invalid_transition,
            F.format_string(
                "turn %d: '%s' cannot follow '%s'", "position", role, state
            ),
        )
        .when(
            invalid_end, F.format_string("turn %d: '%s' cannot end", "position", role)
        )
    )
    segments = template.segments(role, F.col("text"))
    return states_df.select(
        "conv_id", "position", segments.alias("segments"), error.alias("error")
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate the output of `format_turns` into `conv_id`, 0-based `part`, `text`, `segments` and `errors`.

    Each conversation produces one row per `turns_per_part` turns, which prevents unbounded row growth. A conversation
    is valid if none of its parts has an error.
    """
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "segments", "error"))
    ).alias("turns")
    parts_df = (
        format_turns(turns_df, template).groupBy("conv_id", part).agg(sorted_turns)
    )
    segments = F.flatten("turns.segments")
    return parts_df.select(
        "conv_id",
        "part",
        F.array_join(segments["text"], "").alias("text"),
        segments.alias("segments"),
        F.array_compact("turns.error").alias("errors"),
    )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches `text` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
