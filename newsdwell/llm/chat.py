"""Formatting conversations for training, in built-in expressions only.

A template declares how each role's turn is written, whether it is trained on, and a finite-state
machine over roles that says which orders of turns are allowed.

A conversation can be very long, so the machine runs over stretches of turns side by side: each
stretch works out where it leads from every state, these small tables are chained per conversation,
and each stretch then replays its turns from the state in which it is entered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.columns import floor_div

REJECTED = "rejected"
TURNS_PER_CHUNK = 256

_UNKNOWN_ROLE_PREFIX = "Role "


@dataclass(frozen=True)
class Role:
    """How a role is named in the text, and whether its words are under the loss."""

    label: str
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, a space, the role's label, a colon and space, its text, and ``closing``.

    ``transitions`` maps each state, the start first, to the roles allowed there and the states that
    they lead to. Any other turn leads to the state ``rejected`` for good. Inside texts, ``escape`` and
    the two marks are written as ``escape`` and a digit, so a text can never forge a turn.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    opening: str = "###"
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        moves = [
            move for allowed in self.transitions.values() for move in allowed.items()
        ]
        if any(
            role not in self.roles or state not in self.transitions
            for role, state in moves
        ):
            raise ValueError("a transition names an undeclared role or state")
        ambiguous = any(
            self.escape in mark or not re.match(r"\D", mark)
            for mark in (self.opening, self.closing)
        )
        if ambiguous or not re.fullmatch(r"\D", self.escape):
            raise ValueError(
                "the escape must be one character that no mark holds, and none may begin with a digit"
            )

    @property
    def states(self) -> list[str]:
        return [*self.transitions, REJECTED]

    def step(self, state: Column, role_number: Column) -> Column:
        """The number of the state that a turn leads to."""
        table = [
            self.states.index(self.transitions.get(before, {}).get(role, REJECTED))
            for before in self.states
            for role in [None, *self.roles]
        ]
        return F.get(F.lit(table), state * (len(self.roles) + 1) + role_number)

    def role_number(self, role: Column) -> Column:
        """1 for the first declared role, and so on; 0 for any other."""
        return F.array_position(F.lit(list(self.roles)), role).cast("int")

    def header(self, role: Column) -> Column:
        declared = F.get(
            F.lit([known.label for known in self.roles.values()]),
            self.role_number(role) - 1,
        )
        label = F.coalesce(declared, F.concat(F.lit(_UNKNOWN_ROLE_PREFIX), F.hex(role)))
        return F.concat(F.lit(f"{self.opening} "), label, F.lit(": "))

    @property
    def footer(self) -> str:
        return f"{self.closing}\n"

    def escaped(self, text: Column) -> Column:
        for control, code in self._codes:
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        for control, code in reversed(self._codes):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted conversation, as a list of ``role`` and ``text``."""

        def turn(written: Column) -> Column:
            header = F.substring_index(written, ": ", 1)
            label = F.substr(header, F.lit(len(self.opening) + 2))
            place = F.array_position(
                F.lit([known.label for known in self.roles.values()]), label
            ).cast("int")
            spelled_out = F.unhex(
                F.substr(label, F.lit(len(_UNKNOWN_ROLE_PREFIX) + 1))
            ).cast("string")
            role = F.coalesce(F.get(F.lit(list(self.roles)), place - 1), spelled_out)
            return F.struct(
                role.alias("role"),
                self.unescaped(F.substr(written, F.length(header) + 3)).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.footer)), ""), turn
        )

    @property
    def _codes(self) -> list[tuple[str, str]]:
        controls = self.escape, self.opening, self.closing
        return [
            (control, f"{self.escape}{number}")
            for number, control in enumerate(controls)
        ]


DIALOGUE_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("System"),
        "user": Role("User"),
        "assistant": Role("Assistant", trained=True),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def format_segments(
    turns: DataFrame, template: ChatTemplate = DIALOGUE_TEMPLATE
) -> DataFrame:
    """Write rows of ``conv_id``, ``turn``, ``role`` and ``text`` as three segments each: header, text and footer.

    A segment has its ``conv_id``, its ``position`` there, its ``text``, its ``loss`` flag, and the
    ``role`` and resulting ``state`` of its turn. ``in_order`` tells that no turn of the conversation
    was rejected, and ``complete`` that it ended in a final state. No conversation is dropped.

    A null text or role is empty, and an undeclared role is rejected and spelled out in hexadecimal.
    Null turns come first, and equal turns go by role and text, repeated rows included. Rows without
    ``conv_id`` are one conversation. Long texts stay whole, and other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        "turn",
        role.alias("role"),
        text.alias("text"),
        template.role_number(role).alias("role_number"),
    )
    key = F.struct("conv_id", floor_div("turn", TURNS_PER_CHUNK).alias("stretch"))
    keyed = turns.select(key.alias("key"), turn.alias("turn")).repartition("key")
    stretches = keyed.groupBy("key").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    states = _prefix_scan(
        F.col("turns.role_number"), F.col("entry.state"), template.step
    )
    rows = (
        stretches.join(_compute_chunk_states(stretches, template), "key")
        .withColumn("state", F.slice(states, 2, F.size("turns")))
        .select(
            "key",
            "entry",
            "last_state",
            F.posexplode(F.arrays_zip("turns", "state")).alias("at", "row"),
        )
    )

    role = F.col("row.turns.role")
    names = F.lit(template.states)
    parts = F.array(
        template.header(role),
        template.escaped(F.col("row.turns.text")),
        F.lit(template.footer),
    )
    trained = [name for name, declared in template.roles.items() if declared.trained]
    return rows.select("*", F.posexplode(parts).alias("part", "text")).select(
        "key.conv_id",
        ((F.col("entry.turns") + F.col("at")) * 3 + F.col("part")).alias("position"),
        "text",
        ((F.col("part") == 1) & role.isin(trained)).alias("loss"),
        role,
        F.get(names, "row.state").alias("state"),
        (F.get(names, "last_state") != REJECTED).alias("in_order"),
        F.get(names, "last_state").isin(*template.final_states).alias("complete"),
    )


def assemble_conversations(segments: DataFrame) -> DataFrame:
    """One row per conversation: its ``segments`` in order, its whole ``text``, ``in_order`` and ``complete``.

    Unlike the segments themselves, this needs every conversation to fit into one row.
    """
    gathered = segments.groupBy("conv_id", "in_order", "complete").agg(
        F.sort_array(F.collect_list(F.struct("position", "text", "loss"))).alias(
            "segments"
        )
    )
    return gathered.withColumn("text", F.array_join("segments.text", ""))


def _prefix_scan(
    values: Column, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """The start, and what it becomes with each of the values in turn."""
    begun = F.array(F.try_element_at(F.array(start), F.lit(1)))
    return F.aggregate(
        values,
        begun,
        lambda past, value: F.array_append(past, step(F.element_at(past, -1), value)),
    )


def _compute_chunk_states(stretches: DataFrame, template: ChatTemplate) -> DataFrame:
    """Per stretch, the state and the number of turns with which it is entered, and its conversation's last state."""
    leads_to = F.transform(
        F.lit(list(range(len(template.states)))),
        lambda start: F.aggregate(
            "turns.role_number", start, lambda state, role: template.step(state, role)
        ),
    )
    outline = F.struct(
        "key", leads_to.alias("leads_to"), F.size("turns").alias("turns")
    )
    chains = stretches.groupBy("key.conv_id").agg(
        F.sort_array(F.collect_list(outline)).alias("stretch")
    )

    def progress(state: Column, turns: Column) -> Column:
        return F.struct(state, turns).cast("struct<state: int, turns: long>")

    entries = _prefix_scan(
        F.col("stretch"),
        progress(F.lit(0), F.lit(0)),
        lambda entry, stretch: progress(
            F.get(stretch["leads_to"], entry["state"]),
            entry["turns"] + stretch["turns"],
        ),
    )
    return (
        chains.withColumn("entry", entries)
        .select(
            F.element_at("entry", -1)["state"].alias("last_state"),
            F.inline(F.slice(F.arrays_zip("stretch", "entry"), 1, F.size("stretch"))),
        )
        .select("stretch.key", "entry", "last_state")
    )
