"""Format conversations for training: turn markers, escaping, loss masks and turn order validation.

Only built-in Spark expressions are used, and each turn stays in its own row, so conversations of
any length are formatted without being collected into a single row.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    split,
    struct,
    when,
)

from kerbside.llm.skew import with_group_totals

START_STATE = "start"
TURNS_PER_BLOCK = 256


@dataclass(frozen=True)
class Role:
    """A role's allowed states, its next state, and whether its text contributes to the loss."""

    allowed_in: Sequence[str]
    leads_to: str
    loss: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role([START_STATE], "instructed"),
        "user": Role([START_STATE, "instructed", "answered"], "asked"),
        "assistant": Role(["asked", "informed"], "answered", loss=True),
        "tool": Role(["answered", "informed"], "informed"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing``.

    ``roles`` defines the state machine that validates turn order. Roles and texts are escaped by
    doubling backslashes and inserting one after the first character of any marker or ``reserved``
    string. This prevents turn marker injection and is reversed by ``unescape``. ``learn_closing``
    also includes the closing marker in the loss mask for roles with ``loss`` set.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>\n"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    final_states: Sequence[str] = ("answered",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.control_strings):
            raise ValueError("a marker needs two visible characters, and no backslash")
        reachable_states = {
            START_STATE,
            *(role.leads_to for role in self.roles.values()),
        }
        referenced_states = {
            *self.final_states,
            *(s for role in self.roles.values() for s in role.allowed_in),
        }
        if unreachable_states := referenced_states - reachable_states:
            raise ValueError(
                f"no role leads to the states {sorted(unreachable_states)}"
            )

    @property
    def control_strings(self) -> list[str]:
        return [
            s.strip()
            for s in (self.opening, self.separator, self.closing, *self.reserved)
        ]

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"\\(\\?)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as header, text and closing marker segments, each with a loss flag."""
        has_loss = role.isin([name for name, rule in self.roles.items() if rule.loss])
        parts = [
            (
                concat(lit(self.opening), self.escape(role), lit(self.separator)),
                lit(False),
            ),
            (self.escape(text), has_loss),
            (lit(self.closing), has_loss & lit(self.learn_closing)),
        ]
        return array(
            *(struct(s.alias("text"), flag.alias("loss")) for s, flag in parts)
        )

    def parse(self, formatted_turn: Column) -> Column:
        """Parse a formatted turn back into its ``role`` and ``text``."""
        body_length = length(formatted_turn) - len(self.opening) - len(self.closing)
        body = formatted_turn.substr(lit(len(self.opening) + 1), body_length)
        parts = split(body, re.escape(self.separator), 2)
        role = self.unescape(parts[0])
        text = self.unescape(parts[1])
        return struct(role.alias("role"), text.alias("text"))

    def state_after(self, role: Column) -> Column:
        """Return the state after a turn by ``role``, or null for an unknown role."""
        state = when(role.isNull(), START_STATE)
        for name, rule in self.roles.items():
            state = state.when(role == name, rule.leads_to)
        return state

    def violation(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return why ``role`` is invalid in ``state`` or as the last turn, or null if valid."""
        reason = when(~role.isin(list(self.roles)), "unknown_role")
        for name, rule in self.roles.items():
            reason = reason.when(
                (role == name) & ~state.isin(list(rule.allowed_in)), "out_of_order"
            )
        is_unfinished = is_last & ~self.state_after(role).isin(list(self.final_states))
        return reason.when(is_unfinished, "unfinished")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    block_turns: int = TURNS_PER_BLOCK,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per turn with ``conv_id``, 0-based ``position``, ``segments``, ``violation``.

    Invalid turns are formatted too. After an out-of-order turn, validation continues from that
    role's next state, so each violation is reported once. The next state depends only on the role,
    so blocks of ``block_turns`` turn numbers can be processed in separate tasks.

    Null roles and texts become empty strings, and null IDs form one conversation. Null turn numbers
    sort last. Turns that share a number, such as duplicate rows, are all kept and ordered by role
    and text. Long texts are not truncated. Empty input gives empty output. Other columns are
    ignored.
    """
    turn = col(turn_column).cast("long")
    normalized_df = turns_df.select(
        struct(col(id_column).alias("id")).alias("conversation"),
        struct(turn.isNull().alias("unnumbered"), floor(turn / block_turns)).alias(
            "block"
        ),
        turn.alias("turn"),
        coalesce(col(role_column), lit("")).alias("role"),
        coalesce(col(text_column), lit("")).alias("text"),
    )
    conversation_window = Window.partitionBy("conversation").orderBy("block")
    blocks_df = (
        normalized_df.groupBy("conversation", "block")
        .agg(
            count("*").alias("n"),
            F.max(struct("turn", "role"))["role"].alias("last_role"),
        )
        .withColumns(
            {
                "turns_before": F.sum("n").over(conversation_window) - col("n"),
                "role_before": lag("last_role").over(conversation_window),
                "is_last_block": lead("n").over(conversation_window).isNull(),
            }
        )
    )
    block_window = Window.partitionBy("conversation", "block").orderBy(
        "turn", "role", "text"
    )
    ranked_df = normalized_df.join(blocks_df, ["conversation", "block"]).withColumns(
        {
            "nth": row_number().over(block_window),
            "previous": coalesce(lag("role").over(block_window), "role_before"),
        }
    )
    role = col("role")
    is_last = expr("is_last_block AND nth = n")
    state = template.state_after(col("previous"))
    return ranked_df.select(
        col("conversation.id").alias("conv_id"),
        expr("turns_before + nth - 1 AS position"),
        template.segments(role, col("text")).alias("segments"),
        template.violation(state, role, is_last).alias("violation"),
    )


def filter_valid_conversations(formatted_df: DataFrame) -> DataFrame:
    """Keep only the formatted turns of conversations that have no violations."""
    keyed_df = formatted_df.withColumn("conversation", struct("conv_id"))
    violation_count = count("violation")
    valid_df = with_group_totals(
        keyed_df, "conversation", "position", "faults = 0", faults=violation_count
    )
    return valid_df.select(formatted_df.columns)
