"""Chat transcripts as training text with a loss mask.

A template names, for each role, the strings that open and close a turn
and whether its text counts towards the loss.  A finite-state machine over
the roles says whether the turns come in an order the template allows.
Template strings that occur inside a text are escaped, so the formatted
text can always be read back into the same turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How the turns of one role are written."""

    open: str
    close: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers by role, and which role may follow which.

    Turns of roles that are not listed are written between ``other``'s
    markers, as the role's name, ``says`` and the text.  ``order`` maps a
    role to those that may come next; "start" and "end" are the ends of a
    conversation.  No marker may hold the first character of another one
    after its own first character.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    })
    other: Turn = Turn("[TURN]", "[/TURN]")
    says: str = "[SAYS]"
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "end"),
    })

    def __post_init__(self) -> None:
        firsts = {marker[0] for marker in self.markers}
        if "\\" in "".join(self.markers) or any(firsts & set(marker[1:]) for marker in self.markers):
            raise ValueError("markers must not overlap or hold a backslash")

    @property
    def markers(self) -> list[str]:
        return [m for t in (*self.turns.values(), self.other) for m in (t.open, t.close)] + [self.says]

    def _inside_markers(self, what: str) -> str:
        """A pattern for ``what`` right after the first character of a marker,
        where any number of backslashes may stand before the others."""
        rests: dict[str, list[str]] = {}
        for marker in self.markers:
            rests.setdefault(marker[0], []).append(re.escape(marker[1:]))
        return "|".join(rf"(?<={re.escape(first)}){what}(?=\\*(?:{'|'.join(rest)}))"
                        for first, rest in rests.items())

    def escape(self, text: Column) -> Column:
        """Put a backslash into every marker in ``text``, after its first character."""
        return F.regexp_replace(text, self._inside_markers(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside_markers(r"\\"), "")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, valid, segments, formatted``.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's rows are
    taken by turn, then role, then text, nulls first, repeated rows each as
    a turn.  A null role or text counts as empty.  ``segments`` are pieces
    of text with their ``loss`` flags; ``formatted`` is all of them joined.
    Conversations in a wrong order are formatted too, with ``valid`` false.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    row = F.struct("turn", role.alias("role"), text.alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("__turns"))

    def segments(turn: Column) -> Column:
        def three(before: Column, after: str, loss: bool) -> Column:
            part = lambda value, flag: F.struct(value.alias("text"), F.lit(flag).alias("loss"))
            return F.array(part(before, False), part(template.escape(turn["text"]), loss), part(F.lit(after), False))

        other = F.concat(F.lit(template.other.open), template.escape(turn["role"]), F.lit(template.says))
        written = three(other, template.other.close, template.other.loss)
        for name, style in template.turns.items():
            written = F.when(turn["role"] == name, three(F.lit(style.open), style.close, style.loss)).otherwise(written)
        return written

    steps = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.order.items() for b in after))
    roles = F.concat(F.col("__turns.role"), F.array(F.lit("end")))
    # The machine's state is the last role, or null once a step was not allowed.
    state = F.aggregate(roles, F.lit("start"), lambda at, after: F.when(
        F.array_contains(steps, F.concat(at, F.lit("\n"), after)), after))
    return (chats.select("conv_id", state.isNotNull().alias("valid"),
                         F.flatten(F.transform("__turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns in a formatted text, as an array of ``role`` and ``text``."""
    styles = [*template.turns.items(), (None, template.other)]
    opening = "|".join(re.escape(style.open) for _, style in styles)

    def turn(part: Column) -> Column:
        def inside(style: Turn) -> Column:
            size = len(style.open) + len(style.close)
            return F.substring(part, F.lit(len(style.open) + 1), F.length(part) - size)

        def pair(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), template.unescape(text).alias("text"))

        other = inside(template.other)
        role = F.substring_index(other, template.says, 1)
        start = F.length(role) + len(template.says) + 1
        read = pair(template.unescape(role), F.substring(other, start, F.length(other)))
        for name, style in template.turns.items():
            read = F.when(part.startswith(style.open), pair(F.lit(name), inside(style))).otherwise(read)
        return read

    return F.transform(F.split(formatted, f"(?={opening})"), turn)


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, as it was before escaping."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: template.unescape(s["text"])), "")
