"""Repairs of conversations against every possible sequence of edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from tracewright.llm import conversations
from tracewright.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED, Repair

WELL_FORMED = re.compile("(s?(ua)+)?")
FULL = {"u": "user", "a": "assistant"}


def faults_of(rows):
    """(role, text, fault) of the rows of one conversation, nulls read as one space."""
    found, seen = [], set()
    for role, text in [(" " if r is None else r, " " if t is None else t) for r, t in rows]:
        ending = text.rstrip(" \t\n\v\f\r")
        found.append((role, text, BLANK if not ending else DUPLICATE if (role, text) in seen else SOUND if ending[-1] in ".!?" else TRUNCATED))
        seen.add((role, text))
    return found


def best_repair(rows):
    """Cost, letters and turns of the best repair: a search over all edits by cost, then letters."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, letters, at, turns = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in turns)
        if at == len(rows) and WELL_FORMED.fullmatch(initials):
            return cost, letters, list(turns)
        key = (at, initials[-2:], len(initials) > 2, letters[-2:] == "II")
        if (key, letters) in done:
            continue
        done.add((key, letters))
        if letters[-2:] != "II":
            for role in FULL.values():
                heapq.heappush(queue, (cost + 5, letters + "I", at, (*turns, (role, ""))))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(queue, (cost + 2, letters + "D", at + 1, turns))
        if fault in (SOUND, TRUNCATED):
            extra = 5 if fault == TRUNCATED else 0
            for letter, new, price in [("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)]:
                longer = initials + new[:1]
                if re.fullmatch("s?(ua)*u?", longer) and new:
                    heapq.heappush(queue, (cost + price + extra, letters + letter, at + 1, (*turns, (new, text))))


def repair(rows):
    search, edits, open_edits = Repair(), [], 0
    for row in rows:
        edits += search.add(*row)
    edits += search.end()
    turns = [(role, text) for letters, role, text in edits if letters[0] != "D"]
    return search.cost, "".join(letters for letters, *_ in edits), turns


def test_repairs_equal_full_search():
    rng = random.Random(6)
    for _ in range(400):
        rows = faults_of([(rng.choice(["user", "assistant", "system", "tool", None, ""] if rng.random() < 0.5 else ["user", "assistant"]), rng.choice(["Hi.", "So!", "cut off", "Why? ", "", None, f"{rng.random()}."])) for _ in range(rng.randint(0, 6))])
        assert repair(rows) == best_repair(rows)


@pytest.mark.parametrize(
    "row_of",
    [
        lambda i: (("user", "assistant")[i % 2], f"{i}.", SOUND),
        lambda i: ("user", f"{i}", TRUNCATED),
        lambda i: ("user", "again.", DUPLICATE if i else SOUND),
        lambda i: ("user", f"{i}", BLANK),
    ],
)
def test_long_conversations_leave_few_edits_open(row_of):
    """Here no later turn can change what becomes of an early one."""
    search, most, letters = Repair(), 0, 0
    for i in range(3000):
        letters += sum(len(final[0]) for final in search.add(*row_of(i)))
        nodes, todo = 0, [search.root]
        while todo:
            nodes, todo = nodes + 1, todo[:-1] + todo[-1].used_by
        most = max(most, nodes)
    assert most < 20
    assert letters + sum(len(final[0]) for final in search.end()) >= 3000


def test_last_turn_decides_about_the_first():
    """Of an even number of user turns every second one changes its role; of an odd number, the first goes."""
    for n in (30_000, 30_001):
        cost, letters, _ = repair([("user", f"{i}.", SOUND) for i in range(n)])
        assert (cost, letters) == (n // 2 + 2 * (n % 2), "D" * (n % 2) + "KR" * (n // 2))


def test_tables(spark):
    rng = random.Random(2)
    rows = []
    for conv_id in [None, *range(60)]:
        for turn in sorted(rng.sample(range(12), rng.randint(1, 6))):
            rows += [(conv_id, None if rng.random() < 0.05 else turn, rng.choice(["system", "user", "assistant", None]), rng.choice(["Good.", "One more?", "no end", " ", None, f"{turn}!\n"]), "extra", 7)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, fault int").repartition(5)
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3])
    summaries, edited = [], []
    for conv_id, own in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        own = list(own)
        known = [r[1] for r in own if r[1] is not None]
        judged = faults_of([(r[2], r[3]) for r in own])
        cost, letters, repaired = best_repair(judged)
        initials = [role[:1] for role, *_ in judged]
        summaries.append((
            conv_id, max(known) - min(known) + 1 - len(set(known)) if known else 0, *[sum(f == kind for *_, f in judged) for kind in (BLANK, DUPLICATE, TRUNCATED)],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters, sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
        ))
        left = iter(repaired)
        edited += [(conv_id, i, letter, *((None, None) if letter == "D" else next(left))) for i, letter in enumerate(letters)]
    assert sorted(map(repr, map(tuple, conversations.summarise_repairs(turns).collect()))) == sorted(map(repr, summaries))
    assert sorted(map(repr, map(tuple, conversations.repair_turns(turns).collect()))) == sorted(map(repr, edited))
    assert conversations.repair_turns(turns.limit(0)).count() == conversations.summarise_repairs(turns.limit(0)).count() == 0
