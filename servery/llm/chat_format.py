"""Conversations as training text, with the parts that the model is trained on marked.

A template says how a turn is written, which roles are trained on and which
turns may follow which, as the moves of a finite-state machine over roles.
Each turn becomes segments of text with a loss flag each. Texts and role names
that contain the template's own marks are escaped, so a user cannot forge a
turn, and `read_turns` gets every turn back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servery.llm.sequences import in_order, text_digest, turn_order

START = "start"

SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """`turn` holds {role} and {text} once each; `moves` gives, per state and role, the state after such a turn."""

    turn: str = "### {role}: {text}</turn>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })

    def __post_init__(self):
        if [self.turn.count(name) for name in ("{role}", "{text}")] != [1, 1] or "\\" in self.turn:
            raise ValueError("a turn holds {role} and {text} once each and no backslash")
        opening, naming, closing = self.marks
        after = {naming: [opening, naming, closing], closing: [opening, closing]}
        for mark, controls in after.items():
            for control in map(core, controls):
                if len(control) < 2 or any(mark.startswith(control[k:]) for k in range(1, len(control))):
                    raise ValueError(f"{control!r} could begin in a text and end in the mark {mark!r} after it")

    @cached_property
    def marks(self) -> tuple[str, str, str]:
        """What stands before the role, between role and text, and after the text."""
        opening, rest = self.turn.split("{role}")
        return opening, *rest.split("{text}")

    @cached_property
    def in_text(self) -> re.Pattern:
        opening, _, closing = self.marks
        return broken(opening, closing)

    @cached_property
    def in_role(self) -> re.Pattern:
        return broken(*self.marks)

    def segments(self, role: str, text: str) -> list[dict]:
        opening, naming, closing = self.marks
        return [{"text": opening + escaped(role, self.in_role) + naming, "loss": False},
                {"text": escaped(text, self.in_text), "loss": role in self.trained},
                {"text": closing, "loss": False}]


def core(mark: str) -> str:
    """The part of a mark to keep out of texts: without white space around it, if enough is left."""
    return mark.strip() if len(mark.strip()) > 1 else mark


def broken(*marks: str) -> re.Pattern:
    """Finds the backslashes of a text, and the first character of every mark in it, overlapping ones included."""
    return re.compile("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in map(core, marks))]))


def escaped(text: str, controls: re.Pattern) -> str:
    """`text` with backslashes doubled and one put inside every mark."""
    return controls.sub(lambda found: found[0] + "\\", text)


def unescaped(text: Column | str) -> Column:
    """Undo `escaped`: of two backslashes one stays, a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, place, segments, state, in_order), one row per turn of every conversation.

    The texts of the segments, put together in order, are the training text.
    place counts a conversation's turns from 1. in_order tells whether the
    template lets this turn follow the one before; where it does not, the turn
    is written all the same, and the machine goes on as after a first turn of
    this role. state is where the machine stands after the turn.

    Turns are ordered by number, null first; those that share a number by role
    and text, and repeated rows all count. Null roles and texts are empty, and
    turns with a null id are one conversation. Other columns are ignored. A
    conversation's rows come out next to each other and in order; they pass
    through one task in batches, so neither long conversations nor long texts
    need more memory than one batch.
    """
    template = template or ChatTemplate()
    named = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                         F.coalesce(text_col, F.lit("")).alias("text")).withColumn("digest", text_digest("text"))
    id_type = named.schema["id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, state = None, 0, START
        for batch in batches:
            ids = batch.column("id").to_pylist()
            rows = []
            for one, role, text in zip(ids, batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if one != current or not place:
                    current, place, state = one, 0, START
                moved = template.moves.get(state, {}).get(role)
                state = moved or template.moves[START].get(role, START)
                place += 1
                rows.append((place, template.segments(role, text), state, moved is not None))
            places, segments, states, fits = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(places, pa.int64()),
                pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
                pa.array(states, pa.string()), pa.array(fits, pa.bool_())], ["id", "place", "segments", "state", "in_order"])

    return (in_order(named, "id", *turn_order()).select("id", "role", "text")
            .mapInArrow(formatted, f"id {id_type}, place long, segments {SEGMENTS}, state string, in_order boolean")
            .withColumnRenamed("id", id_col))


def training_text(segments: Column | str = "segments") -> Column:
    """The text of a turn's segments put together."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """`formatted` with the role and text of every turn, read from its training text, and the text under the loss mask."""
    opening, naming, closing = map(re.escape, (template or ChatTemplate()).marks)
    whole = f"(?s)\\A{opening}(.*?){naming}(.*){closing}\\z"
    parts = formatted.withColumn("formatted", training_text())
    return parts.withColumns({
        "role": unescaped(F.regexp_extract("formatted", whole, 1)),
        "text": unescaped(F.regexp_extract("formatted", whole, 2)),
        "trained": unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")),
    })
