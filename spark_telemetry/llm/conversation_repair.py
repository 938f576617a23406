"""Repair the turn structure of conversations at the lowest cost.

A training conversation may begin with a system turn; after it, user and assistant turns
take turns in pairs.  The cheapest way to get there is a lightest derivation (Knuth, "A
generalization of Dijkstra's algorithm").  An item says that the rows up to some place are
repaired and which turn came last.  A deduction adds one edit to an item, and the agenda
hands out items by cost, then by the edits' initials, until the goal comes up.

Rows pass through a task as a stream, a block at a time.  Between blocks only the items
after the last row are kept, at most one for each kind of last turn, each with a running
digest of its repaired text.  So a conversation needs little memory however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that one agenda covers.
BLOCK_ROWS = 64
#: What an edit costs, and what a truncated row adds that stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: By last turn (nothing, system, user, assistant): the turn that must follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (NOTHING, ASSISTANT)
LEGAL = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Row(NamedTuple):
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or empty


class Prefix(NamedTuple):
    """The best repair of all rows of earlier blocks that ends with a certain turn."""
    cost: int
    rank: int  # place of its edits among those of the other prefixes
    edits: tuple  # (edits of earlier blocks, edits of the last one)
    digest: object
    empty: bool


def lightest(rows: list[Row], starts: dict[int, Prefix], last: bool) -> dict[int, tuple[int, int, str, int]]:
    """(cost, rank of the start, edits, start) of the best item after ``rows`` for every last turn.

    The edits of two ways to the same rows differ before either ends, unless one only has
    more inserted turns at its end.  Turns are therefore inserted before a row or, in the
    ``last`` block, at the very end, and comparing the starts first is right."""
    agenda = [(prefix.cost, prefix.rank, "", 0, turn, turn) for turn, prefix in starts.items()]
    agenda.sort()
    settled, found = set(), {}
    while agenda:
        cost, rank, edits, at, turn, start = heappop(agenda)
        if (at, turn) in settled:
            continue
        settled.add((at, turn))
        if at == len(rows):
            found[turn] = (cost, rank, edits, start)
            if last and turn in ENDS:
                return {turn: found[turn]}
        following = NEXT[turn]
        if at < len(rows) or last:
            heappush(agenda, (cost + INSERT, rank, edits + "I", at, following, start))
        if at == len(rows):
            continue
        role, _, fault = rows[at]
        heappush(agenda, (cost + DELETE, rank, edits + "D", at + 1, turn, start))
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED if fault else 0
        if role[:1] == ROLES[following][0]:
            heappush(agenda, (cost, rank, edits + "K", at + 1, following, start))
        else:
            heappush(agenda, (cost + REROLE, rank, edits + "R", at + 1, following, start))
            if turn == NOTHING and role[:1] == "s":
                heappush(agenda, (cost, rank, edits + "K", at + 1, SYSTEM, start))
    return found


def repaired(rows: list[Row], edits: str, turn: int) -> list[str]:
    """The lines (role:text) that ``edits`` leave of ``rows`` after a last ``turn``."""
    lines, left = [], iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)[:2]
        if edit == "D":
            continue
        turn = SYSTEM if turn == NOTHING and edit == "K" and role[:1] == "s" else NEXT[turn]
        lines.append(f"{role if edit == 'K' else ROLES[turn]}:{text}")
    return lines


class Conversation:
    """Takes the rows of one conversation in order and finds its faults and its repair."""

    def __init__(self) -> None:
        self.rows: list[Row] = []
        self.best = {NOTHING: Prefix(0, 0, (), sha256(), True)}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.initial: str | None = None
        self.first = self.latest = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        end = text.rstrip(WHITE)[-1:]
        fault = "" if end and not seen and end in ".!?" else "blank" if not end else "duplicate" if seen else "truncated"
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        self.initial = role[:1]
        if turn is not None and turn != self.latest:
            self.first, self.latest, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if len(self.rows) == BLOCK_ROWS:
            self.settle(last=False)
        self.rows.append(Row(role, text, fault))

    def settle(self, last: bool) -> None:
        found = lightest(self.rows, self.best, last)
        ranks = {key: rank for rank, key in enumerate(sorted({item[1:3] for item in found.values()}))}
        best = {}
        for turn, (cost, rank, edits, start) in found.items():
            before, lines = self.best[start], repaired(self.rows, edits, start)
            digest = before.digest.copy()
            digest.update(("" if before.empty or not lines else "\n").encode() + "\n".join(lines).encode())
            best[turn] = Prefix(cost, ranks[rank, edits], (before.edits, edits), digest, before.empty and not lines)
        self.best, self.rows = best, []

    def result(self) -> tuple:
        self.settle(last=True)
        (best,) = self.best.values()
        parts, chain = [], best.edits
        while chain:
            chain, part = chain
            parts.append(part)
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.counts.values(), best.cost, "".join(reversed(parts)), best.digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    own, conversation = None, None
    for batch in batches:
        found = []
        for id_, turn, role, text, seen in zip(*[column.to_pylist() for column in batch.columns]):
            if conversation is None or id_ != own:
                if conversation:
                    found.append((own, *conversation.result()))
                own, conversation = id_, Conversation()
            conversation.add(turn, role, text, seen)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)
    if conversation:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (own, *conversation.result())))], schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    Rows are taken by turn, null turns first; equal turns by role and text.  A row is
    blank without a visible character, else a duplicate if the conversation had its role
    and text before, else truncated if it doesn't end with a stop, exclamation or question
    mark; ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other.  The repair keeps rows (K), gives them another role (R), deletes
    (D) or inserts (I) some, and ``repaired_sha256`` is the digest of its lines role:text.
    A null role or text counts as one space, a null id as a conversation of its own.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, blank).alias("role"), F.coalesce(text_col, blank).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    return (rows.withColumn("seen", earlier).repartition("id").sortWithinPartitions("id", "turn", "role", "text", "seen")
            .mapInArrow(_repair, RESULT))
