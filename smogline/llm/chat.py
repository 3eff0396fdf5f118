"""Formats conversations for training, with a loss flag on each piece of text.

A template states how a turn is marked, which roles may follow each other and
which texts the loss covers. A conversation becomes a list of segments, each
flagged for the loss or not; joined they are the training text. The template's tags
are escaped inside a turn's own text, so no text can pose as one, and ``read_turns``
gets back exactly what was put in. All other text stays as it is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` role ``naming`` text ``closing`` makes a turn.

    These three are tags like ``<turn>``, which ordinary text doesn't contain. Only a
    text that does hold one of them is changed: the tag gets a backslash after its ``<``.

    ``follows`` is the state machine over roles: the roles that may come after each
    role, and first under ``start``.
    """

    opening: str = "<turn>"
    naming: str = "</role>"
    closing: str = "</turn>"
    trained: tuple[str, ...] = ("assistant",)
    start: str = "<start>"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "<start>": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def __post_init__(self):
        # With one "<" and one ">" each, no tag can arise where a text and a tag meet.
        tags = {self.opening, self.naming, self.closing}
        if len(tags) < 3 or not all(re.fullmatch(r"<[^<>\\]+>", tag) for tag in tags):
            raise ValueError("opening, naming and closing must be three different tags like <turn>")

    def _tags(self) -> str:
        return "|".join(rf"\Q{tag[1:]}\E" for tag in (self.opening, self.naming, self.closing))

    def escape(self, text: Column) -> Column:
        # A tag that has backslashes already gets one more, so that unescaping finds it again.
        return F.regexp_replace(text, rf"<(\\*)({self._tags()})", r"<\\$1$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<\\(\\*)({self._tags()})", "<$1$2")


def formatted_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, segments, text, valid)`` of each conversation in ``turns(conv_id, turn, role, text)``.

    ``segments`` are ``(text, loss)`` in order and ``text`` is all of them joined.
    Turns are taken by ``turn``, nulls first and ties by role and text; a null role
    or text counts as empty. ``valid`` tells whether the roles follow the template's
    state machine; a conversation that breaks it is formatted all the same.
    """
    own = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("turns"))
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    roles = F.concat(F.array(F.lit(template.start)), F.col("turns.role"))
    moves = F.zip_with(F.slice(roles, F.lit(1), F.size("turns")), F.col("turns.role"), lambda a, b: F.concat(a, F.lit("\n"), b))

    def pieces(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.opening), template.escape(turn["role"]), F.lit(template.naming))
        return F.array(piece(head, F.lit(False)),
                       piece(template.escape(turn["text"]), turn["role"].isin(*template.trained)),
                       piece(F.lit(template.closing), F.lit(False)))

    return talks.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
                        F.forall(moves, lambda m: F.array_contains(steps, m)).alias("valid")).select(
        "conv_id", "segments", F.array_join("segments.text", "").alias("text"), "valid")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``(role, text)`` turns of a formatted text."""
    parts = F.split(text, rf"\Q{template.closing}\E", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        at = F.instr(part, template.naming)
        role = F.substring(part, F.lit(len(template.opening) + 1), at - F.lit(len(template.opening) + 1))
        rest = F.substring(part, at + F.lit(len(template.naming)), F.length(part))
        return F.struct(template.unescape(role).alias("role"), template.unescape(rest).alias("text"))

    return F.transform(turns, turn)


def read_loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The text under the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Turn count, digests of the turns and of the loss text, and size of each formatted conversation.

    All are read back from the formatted output, so they tell whether it is faithful.
    """
    talks = formatted_conversations(turns, template).select(
        "conv_id", read_turns(F.col("text"), template).alias("turns"),
        read_loss_text(F.col("segments"), template).alias("loss"), F.length("text").alias("size"), "valid")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"), "valid")
