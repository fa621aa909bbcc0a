"""Render conversations as training text with a loss mask, using built-in Spark functions.

A template defines the turn delimiters, the roles that contribute to the loss, and a finite-state
machine whose state is the previous turn's role. The output has one row per turn, so arbitrarily
long conversations can be distributed across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.expressions import null_to_empty

# Turns are sorted within blocks that each span this many turn numbers.
BLOCK_TURNS = 1024
_ESCAPE = "\\"
_START, _LOST = 0, -1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    A conversation starts with one of ``first_roles``, follows the transitions in ``next_roles``
    and is complete after one of ``last_roles``. The loss mask covers the text of ``loss_roles``
    turns, plus their closing marker if ``loss_on_closing`` is set. To prevent turn injection,
    roles and text are escaped: backslashes are doubled, and a backslash is inserted after the
    first character of any of the ``control_strings``.
    """

    opening: str
    separator: str
    closing: str
    control_strings: Sequence[str]
    first_roles: Sequence[str]
    next_roles: Mapping[str, Sequence[str]]
    last_roles: Sequence[str]
    loss_roles: Sequence[str]
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or _ESCAPE in control for control in self.control_strings
        ):
            raise ValueError("a control string needs two characters and no backslash")
        controls = tuple(self.control_strings)
        if not (
            self.opening.startswith(controls) and self.closing.startswith(controls)
        ):
            raise ValueError("opening and closing must start with a control string")
        if not self.separator or _ESCAPE in self.separator:
            raise ValueError("the separator needs a character and no backslash")
        splits = [
            (s[:n], s[n:]) for s in self.control_strings for n in range(1, len(s))
        ]
        for marker in (self.opening, self.separator, self.closing):
            if any(
                marker.endswith(prefix) or marker.startswith(suffix)
                for prefix, suffix in splits
            ):
                raise ValueError(
                    f"a text beside {marker!r} could complete a control string"
                )
        referenced_roles = {*self.first_roles, *self.last_roles, *self.loss_roles}
        referenced_roles.update(*self.next_roles.values())
        if missing := referenced_roles - self.next_roles.keys():
            raise ValueError(f"next_roles lacks {sorted(missing)}")

    def escape(self, text: Column, also: str = "") -> Column:
        """Backslash-escape control strings, backslashes and any characters in ``also``."""
        lookarounds = [
            f"(?<={re.escape(s[0])})(?={re.escape(s[1:])})"
            for s in self.control_strings
        ]
        pattern = "|".join([f"(?=[{re.escape(_ESCAPE + also)}])", *lookarounds])
        return F.regexp_replace(text, pattern, re.escape(_ESCAPE))

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into one ``(role, text)`` pair per turn."""
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        turns = re.findall(
            rf"(?s){opening}((?:\\.|[^\\])*?){separator}(.*?){closing}", formatted_text
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


CHAT_ML = ChatTemplate(
    opening="<|im_start|>",
    separator="\n",
    closing="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    loss_roles=("assistant",),
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. No rows are dropped.

    Returns ``conv_id``, the turn's zero-based ``position``, its ``segments`` (``text``, ``loss``),
    whether the role transition is ``allowed``, and whether the conversation ``may_end`` there.
    After an invalid transition, the state machine continues from that turn's role. No transition
    from an unknown role is valid.

    Null roles and text are treated as empty strings. Null turn numbers sort last, with ties broken
    by role and text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` form a
    single conversation.
    """
    turns_with_state = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        F.struct("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("number")).alias(
            "block"
        ),
    ).withColumn("state", _next_state(template))

    sort_key = F.struct(F.col("turn").isNull(), "turn", "role")
    block_stats = turns_with_state.groupBy("block").agg(
        F.count("*").alias("size"), F.max_by("state", sort_key).alias("exit")
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    block_starts = block_stats.select(
        "block",
        F.lag("exit", 1, _START).over(conv_window).alias("entry"),
        (F.sum("size").over(conv_window) - F.col("size")).alias("turns_before"),
    )

    block_window = Window.partitionBy("block").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    previous_state = F.coalesce(F.lag("state").over(block_window), "entry")
    return turns_with_state.join(block_starts.hint("merge"), "block").select(
        "conv_id",
        (F.col("turns_before") + F.row_number().over(block_window) - 1).alias(
            "position"
        ),
        _build_segments(template).alias("segments"),
        _is_role_allowed(template, previous_state).alias("allowed"),
        F.col("role").isin(*template.last_roles).alias("may_end"),
    )


def check_conversations(formatted_turns: DataFrame) -> DataFrame:
    """Return ``n_turns``, the ``first_error`` position and a ``complete`` flag per ``conv_id``."""
    return formatted_turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("allowed"), F.col("position"))).alias("first_error"),
        (F.bool_and("allowed") & F.max_by("may_end", "position")).alias("complete"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversation turns as ChatML, with a loss mask selecting assistant text."""
    return format_turns(tables.conversations(spark, data_dir))


def _next_state(template: ChatTemplate) -> Column:
    role_index = F.array_position(F.lit(list(template.next_roles)), F.col("role")).cast(
        "int"
    )
    return F.when(role_index > 0, role_index).otherwise(_LOST)


def _is_role_allowed(template: ChatTemplate, state: Column) -> Column:
    transitions = [template.first_roles, *template.next_roles.values()]
    roles_by_state = F.array(
        *(F.lit(list(roles)).cast("array<string>") for roles in transitions)
    )
    return F.coalesce(
        F.array_contains(F.get(roles_by_state, state), F.col("role")), F.lit(False)
    )


def _build_segments(template: ChatTemplate) -> Column:
    role = template.escape(F.col("role"), also=template.separator[0])
    is_loss_role = F.col("role").isin(*template.loss_roles)
    segments = [
        (
            F.concat(F.lit(template.opening), role, F.lit(template.separator)),
            F.lit(False),
        ),
        (template.escape(F.col("text")), is_loss_role),
        (F.lit(template.closing), is_loss_role & F.lit(template.loss_on_closing)),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
