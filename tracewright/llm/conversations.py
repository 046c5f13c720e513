"""Repairs the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty or alternates between user and assistant, beginning
with a user and ending with an assistant, after at most one system turn. Every row is kept, given another
role or deleted, and empty turns can be inserted, each at a cost. Blank rows and
repetitions must be deleted; rows that end mid-sentence cost more when they stay.

The edits come from a Viterbi search over the states a conversation can be in.
Rows stream through it in order. Each state keeps its cheapest way to get there, its
survivor, as a path in a tree of edits that counts how often each edit is used.
As soon as all survivors share a first edit, that edit is final and leaves the tree. So
a task holds only what is undecided. That is a few rows as a rule, but as much as the
whole conversation where its end decides about its beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 1, 2, 5, 5
#: What a row can be found to be; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = {"u": "user", "a": "assistant"}

#: States by the last turn that stays: none yet, system, user, assistant. A conversation may end in the first and the last.
START = "start"
#: The states from which a turn of each role may follow.
BEFORE = {"s": (START,), "u": (START, "s", "a"), "a": ("u",)}
#: Whose place a state's continuations can take at some price; a survivor dearer than that is hopeless.
INSTEAD_OF = {START: DELETE_COST, "s": 0}

#: White space: a text of nothing else is blank, and it does not end a sentence.
SPACES = " \t\n\x0b\f\r"
#: Initials of roles that may stand next to each other.
LEGAL_PAIRS = {"su", "ua", "au"}

EDITS = "conv_id long, position long, edit string, role string, text string"
SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass(eq=False, slots=True)
class Edit:
    """A node of the tree: one edit, or a run of deletions, and the edits that follow it on some survivor's path."""

    letters: str
    role: str = ""
    text: str = ""
    parent: Edit | None = None
    used_by: list[Edit] = field(default_factory=list)


class Repair:
    """Takes the rows of one conversation in order and hands out its edits as they become final."""

    def __init__(self) -> None:
        self.cost = 0
        self.root = Edit("")
        self.survivors: dict[str, tuple[int, int, Edit]] = {START: (0, 0, self.root)}  # cost, place in the order of all undecided letters, last edit

    def add(self, role: str, text: str, fault: int) -> Iterator[tuple[str, str, str]]:
        """Take one row and yield the edits that it makes final: letters (several only for deletions), role and text."""
        ways = {state: [(cost + DELETE_COST, state, ((DELETE, "", ""),))] for state, (cost, *_) in self.survivors.items()}
        if fault not in (BLANK, DUPLICATE):
            initial = role[:1]
            for target in {"u", "a"} | ({"s"} & {initial}):
                stays = (KEEP, role, text) if initial == target else (REROLE, ROLES[target], text)
                price = (0 if initial == target else REROLE_COST) + (CUT_COST if fault == TRUNCATED else 0)
                for state, (cost, *_) in self.survivors.items():
                    if state in BEFORE[target]:
                        ways.setdefault(target, []).append((cost + price, state, (stays,)))
                    elif target != "s":  # an inserted turn of the other role makes room
                        other = "a" if target == "u" else "u"
                        ways.setdefault(target, []).append((cost + price + INSERT_COST, state, ((INSERT, ROLES[other], ""), stays)))
        yield from self._follow({state: self._cheapest(found) for state, found in ways.items()})

    def end(self) -> Iterator[tuple[str, str, str]]:
        """Yield the edits that were still open; ``cost`` is then the least total cost."""
        ways = [(cost, state, ()) for state, (cost, *_) in self.survivors.items() if state in (START, "a")]
        if "u" in self.survivors:
            ways.append((self.survivors["u"][0] + INSERT_COST, "u", ((INSERT, ROLES["a"], ""),)))
        self.cost, state, edits = self._cheapest(ways)
        yield from self._follow({"end": (self.cost, state, edits)})

    def _cheapest(self, ways: list[tuple]) -> tuple:
        """The way of the least cost; of several the one whose letters are least.

        No survivor's letters begin another's, as each ends with the edit of the last row.
        So the order of the survivors, then that of the new letters, is that of the whole ways.
        """
        return min(ways, key=lambda way: (way[0], *self._letters(way)))

    def _letters(self, way: tuple) -> tuple[int, str]:
        return self.survivors[way[1]][1], "".join(letter for letter, *_ in way[2])

    def _follow(self, chosen: dict[str, tuple]) -> Iterator[tuple[str, str, str]]:
        """Grow the tree along the chosen ways, drop the paths that none of them uses, and yield the edits that all share."""
        best = min((cost for state, (cost, *_) in chosen.items() if state == "a"), default=None)
        if best is not None:
            chosen = {state: way for state, way in chosen.items() if state not in INSTEAD_OF or way[0] <= best + INSTEAD_OF[state]}
        places = {state: place for place, state in enumerate(sorted(chosen, key=lambda state: self._letters(chosen[state])))}
        old, self.survivors = self.survivors, {}
        heirs = [state for _, state, _ in chosen.values()]
        for state, (cost, before, edits) in chosen.items():
            leaf = old[before][2]
            if edits and edits[0][0] == DELETE and leaf.letters[-1:] == DELETE and heirs.count(before) == 1:
                leaf.letters += DELETE  # deletions in a row are one node
                edits = ()
            for letters, role, text in edits:
                leaf.used_by.append(edit := Edit(letters, role, text, leaf))
                leaf = edit
            self.survivors[state] = (cost, places[state], leaf)
        leaves = {id(leaf) for *_, leaf in self.survivors.values()}
        for *_, leaf in old.values():
            while leaf.parent is not None and not leaf.used_by and id(leaf) not in leaves:
                parent, leaf.parent = leaf.parent, None
                parent.used_by.remove(leaf)
                leaf = parent
        while len(self.root.used_by) == 1 and id(self.root) not in leaves:
            [shared] = self.root.used_by
            yield shared.letters, shared.role, shared.text
            shared.letters, shared.role, shared.text, shared.parent = "", "", "", None
            self.root = shared


def _in_order(turns: DataFrame) -> DataFrame:
    """Rows of each conversation in one task, by turn, with what is wrong with each.

    Repetitions are found by a window over equal rows, whose sort can spill, so no task keeps a set of all texts.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    ending = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = F.when(ending == "", BLANK).when(seen, DUPLICATE).when(~F.right(ending, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, key=itemgetter(0))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations in ``turns`` (conv_id, turn, role, text), in order.

    ``edit`` is ``K`` (kept), ``R`` (another role), ``D`` (deleted, without role and text) or ``I``
    (inserted, with an empty text); the other edits, by ``position``, are the repaired conversation.
    Rows are taken by turn, null first, those of one turn by role and text. A null role or
    text is one space; null ids are one conversation. Other columns are ignored. An empty table gives no rows.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _conversations(batches):
            repair, position = Repair(), 0
            for final in chain((repair.add(*row[2:]) for row in rows), [repair.end()]):
                found = [(letter, role, text) for letters, role, text in final for letter in letters]
                if found:
                    columns = [[conv_id] * len(found), range(position, position + len(found)), *zip(*[(e, None, None) if e == DELETE else (e, r, t) for e, r, t in found])]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))], names=["conv_id", "position", "edit", "role", "text"])
                    position += len(found)

    return _in_order(turns).mapInArrow(edits, EDITS)


def _summary(conv_id: int | None, rows: Iterator[tuple]) -> dict:
    repair, letters, repaired, joint = Repair(), [], hashlib.sha256(), b""
    faults, illegal, before = [0] * 4, 0, None
    first = last = None
    n_turns = 0

    def take(final: Iterator[tuple[str, str, str]]) -> None:
        nonlocal joint
        for edits, role, text in final:
            letters.append(edits)
            if edits[0] != DELETE:
                repaired.update(joint + f"{role}:{text}".encode())
                joint = b"\n"

    for _, turn, role, text, fault in rows:
        faults[fault] += 1
        illegal += before is not None and before + role[:1] not in LEGAL_PAIRS
        before = role[:1]
        if turn is not None and turn != last:
            first, last, n_turns = turn if first is None else first, turn, n_turns + 1
        take(repair.add(role, text, fault))
    take(repair.end())
    return {
        "conv_id": conv_id,
        "gaps": last - first + 1 - n_turns if n_turns else 0,
        "blank": faults[BLANK],
        "duplicate": faults[DUPLICATE],
        "truncated": faults[TRUNCATED],
        "illegal": illegal,
        "cost": repair.cost,
        "audit": "".join(letters),
        "repaired_sha256": repaired.hexdigest(),
    }


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns``: its faults, the cost and letters of its repair, and the SHA-256 of what results.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other; the digest is that of ``role:text`` of the repaired turns, joined by line breaks. Rows are
    taken as by :func:`repair_turns`.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_summary(conv_id, rows) for conv_id, rows in _conversations(batches))
        while rows := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (f.split() for f in SUMMARY.split(", "))])
    return _in_order(turns).mapInArrow(summaries, SUMMARY)
