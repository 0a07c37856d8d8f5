"""Repair the structure of conversations at the least cost.

A well-formed conversation is an optional system message and then pairs of user and assistant
messages. Keeping, changing the role of, deleting and inserting messages are the arcs of a lattice
with whole-number costs. Auctions raise the prices of its nodes until they are the least costs to
the end; the arcs whose cost equals the difference in price then make up all cheapest repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
STRETCH = 16

# What was said last: nothing, the system, the user, the assistant; and what may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")


def arcs(codes: str, row: int, said: int) -> Iterator[tuple[int, str, int, int]]:
    """(cost, edit, next row, next state) of every edit possible at a node, by the edit's initial.

    ``codes`` has a sign for each message: ``x`` if it must go, else the role's initial (``o`` for
    other roles), upper-case if the text is truncated.
    """
    follows = FOLLOWS[said]
    if row < len(codes):
        yield DELETE, "D", row + 1, said
    spoken = "u" if "u" in follows else "a"
    yield INSERT, "I", row, follows[spoken]
    if row < len(codes) and codes[row] != "x":
        extra = TRUNCATED if codes[row].isupper() else 0
        if codes[row].lower() in follows:
            yield extra, "K", row + 1, follows[codes[row].lower()]
        yield REROLE + extra, "R", row + 1, follows[spoken]


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost, and of the cheapest edits those that come first in the alphabet.

    Each auction starts at a node and keeps a path from it. The last node's price is raised to the
    cheapest way on; the path shrinks if that was a rise, and else grows by that way. It ends at a node
    whose price is final. Stretches are settled from the last to the first, so that paths stay short.
    """
    end = len(codes)
    price = {(end, said): 0 for said in range(len(FOLLOWS))}
    final = {(end, said) for said in COMPLETE}
    for start in [end, *range((end - 1) // STRETCH * STRETCH, -1, -STRETCH)]:
        # No node can cost less than the cheapest one where the next stretch begins.
        low = min(price[min(start + STRETCH, end), said] for said in range(len(FOLLOWS)))
        price |= {(row, said): low for row in range(start, min(start + STRETCH, end)) for said in range(len(FOLLOWS))}
        for said in range(len(FOLLOWS)):
            path = [(start, said)]
            while path[-1] not in final:
                node = path[-1]
                way, on = min((cost + price[row, then], (row, then)) for cost, _, row, then in arcs(codes, *node))
                if way == price[node]:
                    path.append(on)
                else:
                    price[node] = way
                    if len(path) > 1:
                        path.pop()
            final.add((start, said))
    # Arcs without slack may still lead to a dead end, where the auctions stopped raising prices.
    path, edits, tried = [(0, 0)], [], {(0, 0)}
    while path[-1][0] < end or path[-1][1] not in COMPLETE:
        row, said = path[-1]
        for cost, edit, *on in arcs(codes, row, said):
            on = tuple(on)
            if on not in tried and price[row, said] == cost + price[on]:
                tried.add(on)
                path.append(on)
                edits.append(edit)
                break
        else:
            path.pop()
            edits.pop()
    return price[0, 0], "".join(edits)


def repaired_roles(codes: str, edits: str) -> Iterator[tuple[str, str | None]]:
    """(edit, new role) of each edit; the role is None where the message's own stays."""
    said = row = 0
    for edit in edits:
        if edit == "K":
            said = FOLLOWS[said][codes[row].lower()]
            yield edit, None
        elif edit == "D":
            yield edit, None
        else:
            spoken = "u" if "u" in FOLLOWS[said] else "a"
            said = FOLLOWS[said][spoken]
            yield edit, ROLES[spoken]
        row += edit != "I"


def _tie() -> Column:
    """Orders messages by text, and names the text: its first characters and a fingerprint."""
    text = F.coalesce("text", F.lit(""))
    return F.concat(F.left(text, F.lit(64)), F.lit("\0"), F.md5(text))


def _in_order(messages: DataFrame) -> DataFrame:
    """Conversations whole and in order; messages of one turn by role and text."""
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", "place", "turn", "role", "tie")


def repair_plans(messages: DataFrame, copies: Column | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``messages`` has ``conv_id, turn, role, text``; further columns are not read. Messages follow by
    turn, null first, and within a turn by role and text. ``copies`` says how often a row counts, one
    after another; with 0 it only makes its conversation appear. One row per ``conv_id``, null being a
    conversation too: ``gaps`` (missing turns), the messages that are ``blank``, ``duplicate`` (same role
    and text as an earlier one) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end), each counted at
    its first fault; ``illegal`` (neighbours whose roles may not follow each other); ``cost``; ``audit``
    (the initials of Keep, Rerole, Delete and Insert); and ``codes``, a sign for each message.

    Texts stay where they are: a message is shuffled as a few short columns, and a task holds one
    sign and one short key for each message of a conversation.
    """
    text = F.coalesce("text", F.lit(""))
    short = _in_order(messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _tie().alias("tie"), F.lit(0).alias("place"),
        (F.lit(1) if copies is None else copies).cast("int").alias("copies"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), text.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended")))
    return short.select("conv_id", "turn", "role", "tie", "copies", "blank", "ended").mapInArrow(
        _plans, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, codes string")


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, done = None, []
    for batch in batches:
        for conv_id, turn, role, tie, copies, blank, ended in zip(*(c.to_pylist() for c in batch.columns)):
            if rows is None or rows.conv_id != conv_id:
                if rows is not None:
                    done.append(rows.plan())
                rows = _Conversation(conv_id)
            for _ in range(copies):
                rows.add(turn, role, tie, blank, ended)
        if len(done) >= 1000:
            yield _Conversation.batch(done)
            done = []
    if rows is not None:
        done.append(rows.plan())
    if done:
        yield _Conversation.batch(done)


class _Conversation:
    """Faults of one conversation, message by message."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.last = self.role = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.seen: set[tuple[str, str]] = set()
        self.codes: list[str] = []

    def add(self, turn: int | None, role: str, tie: str, blank: bool, ended: bool) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        if self.role is not None:
            self.illegal += self.role + role[:1] not in LEGAL
        self.role = role[:1]
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if blank or (role, tie) in self.seen:
            self.blank += blank
            self.duplicate += not blank
            code = "x"
        elif not ended:
            self.truncated += 1
            code = code.upper()
        self.seen.add((role, tie))
        self.codes.append(code)

    def plan(self) -> tuple:
        codes = "".join(self.codes)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                *cheapest_edits(codes), codes)

    @staticmethod
    def batch(plans: list[tuple]) -> pa.RecordBatch:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "codes"]
        types = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*plans), types)], names)


def repaired_messages(messages: DataFrame, plans: DataFrame, copies: Column | None = None) -> DataFrame:
    """The conversations after their repairs: ``conv_id, position, role, text, edit``.

    Takes the same messages and ``copies`` as ``repair_plans`` and its result. Inserted messages have
    an empty text. The rows of a conversation lie in one partition, in order. Each plan comes right
    before its messages, so a task holds one plan and never a whole conversation's texts.
    """
    both = (messages.select("conv_id", F.lit(1).alias("place"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                            "text", _tie().alias("tie"),
                            (F.lit(1) if copies is None else copies).cast("int").alias("copies"))
            .unionByName(plans.select("conv_id", F.lit(0).alias("place"), "codes", "audit"), allowMissingColumns=True))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, edit, position = iter(()), None, 0
        for batch in batches:
            out = []
            for conv_id, place, role, text, copies, codes, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if not place:
                    edits, edit, position = repaired_roles(codes, audit), ("D", None), 0
                for _ in range(copies if place else 1):  # a plan takes the insertions before the first message
                    if edit[0] != "D":
                        out.append((conv_id, position, edit[1] or role, text, edit[0]))
                        position += 1
                    edit = next(edits, None)
                    while edit and edit[0] == "I":
                        out.append((conv_id, position, edit[1], "", "I"))
                        position += 1
                        edit = next(edits, None)
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _MESSAGE)],
                                      ["conv_id", "position", "role", "text", "edit"])

    return _in_order(both).select("conv_id", "place", "role", "text", "copies", "codes", "audit").mapInArrow(
        repair, "conv_id long, position long, role string, text string, edit string")


_MESSAGE = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
