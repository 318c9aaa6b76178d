"""Repair of damaged conversations at the least cost.

A conversation should start with a system turn or none, and then alternate
between user and assistant, ending with the assistant. Faulty turns are
deleted, given another role, or completed by empty turns. The cheapest repair
is found turn by turn (Viterbi): for each way in which the repaired part can
end, one survivor is kept. Survivors are the leaves of a tree of back pointers,
whose nodes count their children. Where all survivors descend from one node,
the edits up to it are settled, leave the tree and go out; so a task holds only
the turns that are still open, not whole conversations.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import ROWS_AT_ONCE

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# What the repaired part ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A turn may stay where its role's initial continues the order.
KEEPS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Empty turns that complete each ending.
COMPLETED_BY = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


class Edit(NamedTuple):
    """One edit: K keeps a turn, R gives it another role, D deletes it, I inserts an empty one."""

    kind: str
    turn: int | None
    fault: str | None
    role: str | None
    text: str | None


class Node:
    """The edits that take in one turn, after those of the parent."""

    __slots__ = ("parent", "children", "state", "steps", "row")

    def __init__(self, parent: Node | None, state: int, steps: str, row: tuple):
        self.parent, self.children, self.state, self.steps, self.row = parent, [], state, steps, row
        if parent:
            parent.children.append(self)

    def edits(self) -> Iterator[Edit]:
        turn, fault, role, text = self.row
        state = self.state
        for kind in self.steps:
            if kind == "D":
                yield Edit(kind, turn, fault, None, None)
                continue
            state = KEEPS[state, role[:1]] if kind == "K" else NEXT[state]
            if kind == "I":
                yield Edit(kind, None, None, ROLES[state], "")
            else:
                yield Edit(kind, turn, fault, role if kind == "K" else ROLES[state], text)


@cache
def moves(initial: str, fault: str | None) -> list[list[tuple[int, str, int]]]:
    """For each ending, the ways to take in a turn: cost, edits and the new ending.

    Inserted turns stand before the turn's own edit, so every way ends with that one.
    """
    out = []
    for source in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = source
        for inserted in range(3):
            state = NEXT[state] if inserted else state
            ways = [(DELETE, "D", state)]
            if fault not in ("blank", "duplicate"):
                left = TRUNCATED if fault else 0
                ways.append((RENAME + left, "R", NEXT[state]))
                if (state, initial) in KEEPS:
                    ways.append((left, "K", KEEPS[state, initial]))
            for cost, kind, target in ways:
                way = (INSERT * inserted + cost, "I" * inserted + kind)
                best[target] = min(best.get(target, way), way)
        out.append([(cost, steps, target) for target, (cost, steps) in best.items()])
    return out


class Repair:
    """The cheapest repair of one conversation; of equally cheap ones, that whose edit letters sort first."""

    def __init__(self):
        self._settled = Node(None, NOTHING, "", ())
        # Survivors in the order of their edit letters. None is the start of another, as each ends with the edit
        # of the same turn; so letters added later never change the order, and ties need no look back.
        self._survivors = [(NOTHING, 0, self._settled)]
        self.cost = 0

    def add(self, turn: int | None, fault: str | None, role: str, text: str | None) -> Iterator[Edit]:
        """Take in the next turn; returns the edits that are settled now."""
        best: dict[int, tuple] = {}
        ways = moves(role[:1], fault)
        for order, (state, cost, _) in enumerate(self._survivors):
            for more, steps, target in ways[state]:
                way = (cost + more, order, steps)
                if target not in best or way < best[target]:
                    best[target] = way
        self._drop_hopeless(best)
        row = (turn, fault, role, text)
        survivors = []
        for (cost, order, steps), target in sorted(((way, t) for t, way in best.items()), key=lambda x: x[0][1:]):
            state, _, parent = self._survivors[order]
            survivors.append((target, cost, Node(parent, state, steps, row)))
        for _, _, node in self._survivors:
            while not node.children and node is not self._settled:
                parent = node.parent
                parent.children.remove(node)
                node = parent
        self._survivors = survivors
        return self._settle()

    @staticmethod
    def _drop_hopeless(best: dict[int, tuple]) -> None:
        """An assistant turn at the end can do all that the other beginnings can, but for taking in a system turn."""
        if ASSISTANT in best:
            cost = best[ASSISTANT][0]
            if SYSTEM in best and cost < best[SYSTEM][0]:
                del best[SYSTEM]
            if NOTHING in best and cost + DELETE < best[NOTHING][0]:
                del best[NOTHING]

    def _settle(self) -> Iterator[Edit]:
        while len(self._settled.children) == 1:
            self._settled = self._settled.children[0]
            self._settled.parent = None
            yield from self._settled.edits()

    def finish(self) -> Iterator[Edit]:
        """The edits still open, once no turn is left."""
        ends = [(cost + INSERT * COMPLETED_BY[state], order) for order, (state, cost, _) in enumerate(self._survivors)]
        self.cost, order = min(ends)
        state, _, node = self._survivors[order]
        path = []
        while node is not self._settled:
            path.append(node)
            node = node.parent
        for node in reversed(path):
            yield from node.edits()
        for _ in range(COMPLETED_BY[state]):
            state = NEXT[state]
            yield Edit("I", None, None, ROLES[state], "")


def faults(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Rows (turn, role, text) of a conversation as (turn, fault, role, text), with the first fault that each has."""
    seen = set()
    for turn, role, text in rows:
        role, text = role or "", text or ""
        words = text.rstrip(WHITE_SPACE)
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not words:
            fault = "blank"
        elif mark in seen:
            fault = "duplicate"
        else:
            fault = None if words[-1] in SENTENCE_ENDS else "truncated"
        seen.add(mark)
        yield turn, fault, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The conversations of sorted batches, each as a stream of its rows."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns))

    for conv_id, group in groupby(rows(), itemgetter(0)):
        yield conv_id, (row[1:] for row in group)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held.clear()
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _by_conversation(turns: DataFrame) -> DataFrame:
    """Each conversation in one task, in order. Its checksum and edits follow from all its turns, one after another."""
    columns = [F.col(name).cast(kind).alias(name) for name, kind in (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))]
    return turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, with the repaired turns.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken in the order of ``turn``, nulls first, then of
    role and text. A null role or text is empty. Rows without a ``conv_id``
    are one conversation. A turn is blank, or repeats an earlier one, and goes;
    or it breaks off before the end of a sentence, which costs as much as a
    missing turn if it stays.

    Returns a row per edit: ``conv_id``, ``position`` (from 0), ``edit`` (K
    kept, R other role, D deleted, I inserted), ``turn`` and ``fault`` of the
    turn as received, and ``role`` and ``text`` as repaired, null if deleted.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            for position, edit in enumerate(_repaired(Repair(), faults(rows))):
                yield conv_id, position, *edit

    return _by_conversation(turns).mapInArrow(
        lambda batches: _batches(edits(batches), schema),
        "conv_id long, position long, edit string, turn long, fault string, role string, text string",
    )


def _repaired(repair: Repair, rows: Iterable[tuple]) -> Iterator[Edit]:
    for row in rows:
        yield from repair.add(*row)
    yield from repair.finish()


def _report(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    numbers: set[int] = set()
    counts: Counter = Counter()
    last = None

    def watched() -> Iterator[tuple]:
        nonlocal last
        for turn, fault, role, text in faults(rows):
            numbers.add(turn)
            counts[fault] += 1
            counts["illegal"] += last is not None and last + role[:1] not in LEGAL_PAIRS
            last = role[:1]
            yield turn, fault, role, text

    repair, letters, checksum, joint = Repair(), [], hashlib.sha256(), ""
    for edit in _repaired(repair, watched()):
        letters.append(edit.kind)
        if edit.kind != "D":
            checksum.update(f"{joint}{edit.role}:{edit.text}".encode())
            joint = "\n"
    numbers.discard(None)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], repair.cost, "".join(letters), checksum.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its repair in short; takes what ``repair_conversations`` takes.

    Returns a row per ``conv_id``: ``gaps`` (turn numbers missing between the
    first and the last), the numbers of ``blank``, ``duplicate`` and
    ``truncated`` turns and of ``illegal`` changes of speaker, the repair's
    ``cost``, its edits as letters (``audit``) and ``repaired_sha256``, the
    checksum of the repaired turns, ``role:text`` each, joined by newlines.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return _by_conversation(turns).mapInArrow(
        lambda batches: _batches((_report(*conversation) for conversation in _conversations(batches)), schema),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
