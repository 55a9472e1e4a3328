"""Turn conversations into training text, with a flag on each piece that says whether it is learned.

A template states, per role, the marks around a turn and whether its text is learned. A finite-state
machine walks over the roles of each conversation and tells turns that are out of order. Marks that
occur inside a text are broken up by a backslash, which reading removes again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN = "begin"


@dataclass(frozen=True)
class Template:
    """``marks``: role to opening and closing mark. ``learned``: roles whose texts count for the loss.
    ``order``: state (the last role, or ``BEGIN``) to the roles that may follow. ``other``: the opening
    mark, the mark after the role's name and the closing mark for roles without marks of their own.
    A mark's first character must not occur again in any mark.
    """

    marks: dict[str, tuple[str, str]]
    learned: frozenset[str]
    order: dict[str, tuple[str, ...]]
    other: tuple[str, str, str]
    controls: re.Pattern = field(init=False)
    broken: re.Pattern = field(init=False)

    def __post_init__(self):
        marks = sorted({m for pair in self.marks.values() for m in pair} | {*self.other}, key=len, reverse=True)
        if any(first in m[1:] or "\\" in m for m in marks for first in {m[0] for m in marks}):
            raise ValueError("a mark's first character occurs inside a mark")
        object.__setattr__(self, "controls", re.compile("(" + "|".join(map(re.escape, marks)) + ")"))
        tails = "|".join(f"{re.escape(m[0])}(?=\\\\*{re.escape(m[1:])})" for m in marks)
        object.__setattr__(self, "broken", re.compile(f"({tails})"))

    def escape(self, text: str) -> str:
        """The text with a backslash after the first character of every mark, broken ones included."""
        return self.broken.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self.broken.pattern + r"\\", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The pieces of one turn, each with its loss flag."""
        text = self.escape(text)
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.other[0] + self.escape(role) + self.other[1], self.other[2]
        return [(before, False), (text, role in self.learned), (after, False)]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn, read back from formatted text."""
        roles = {before: role for role, (before, _) in self.marks.items()}
        parts = iter(self.controls.split(formatted))
        for _ in parts:                                    # nothing stands between turns
            mark = next(parts, None)
            if mark is None:
                return
            inside = next(parts)
            if mark == self.other[0]:
                next(parts)
                yield self.unescape(inside), self.unescape(next(parts))
            else:
                yield roles[mark], self.unescape(inside)
            next(parts)


INSTRUCTIONS = Template(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    learned=frozenset({"assistant"}),
    order={BEGIN: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """All rows of a conversation in one task, sorted; tasks read them one batch at a time."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_chats(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """The training text of every conversation, one row per turn.

    Reads ``conv_id, turn, role, text``; a null role or text is taken as empty. Turns come in the order
    of ``turn`` (null first), then role and text; repeated rows are formatted as often as they come.
    Returns ``conv_id``, ``position`` from 0, ``segments`` (``text``, ``loss``) and ``valid``: whether the
    role may follow the one before it. Turns out of order are formatted all the same. A conversation is
    read as a stream, so its length is not bounded by memory.
    """
    def walk(batches):
        conv, state, position = None, BEGIN, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conv or position == 0:
                    conv, state, position = conv_id, BEGIN, 0
                pieces = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                rows.append({"conv_id": conv_id, "position": position, "segments": pieces,
                             "valid": role in template.order.get(state, ())})
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("position", pa.int64()),
                ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), ("valid", pa.bool_())]))

    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return in_order(turns, "turn", "role", "text").mapInArrow(
        walk, f"conv_id {kind}, position long, segments array<struct<text:string,loss:boolean>>, valid boolean")


def chat_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What each conversation's formatted text says when it is read back.

    Takes the rows of ``format_chats``. Returns, per conversation, the number of turns, a digest of all
    roles and texts, the length and digest of the learned text, the length of the whole formatted text,
    and whether all turns are in order.
    """
    def read_back(batches):
        conv, now, kind = None, None, pa.null()

        def row():
            return {"conv_id": conv, "n_turns": now["turns"], "turns_sha256": now["all"].hexdigest(),
                    "loss_chars": now["loss"], "loss_sha256": now["learned"].hexdigest(),
                    "formatted_chars": now["chars"], "valid": now["valid"]}

        def table(rows):
            return pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", kind), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())]))

        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv_id, segments, valid in zip(*(batch[c].to_pylist() for c in ("conv_id", "segments", "valid"))):
                if now is None or conv_id != conv:
                    if now is not None:
                        done.append(row())
                    conv, now = conv_id, {"turns": 0, "all": sha256(), "loss": 0, "learned": sha256(), "chars": 0, "valid": True}
                formatted_turn = "".join(s["text"] for s in segments)
                for role, text in template.turns(formatted_turn):
                    now["turns"] += 1
                    now["all"].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                now["learned"].update(learned.encode("utf-8", "replace"))
                now["loss"] += len(learned)
                now["chars"] += len(formatted_turn)
                now["valid"] = now["valid"] and bool(valid)
            yield table(done)
        if now is not None:
            yield table([row()])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return in_order(formatted, "position").mapInArrow(
        read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                   "formatted_chars long, valid boolean")
