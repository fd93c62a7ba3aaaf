"""Repair of conversations whose turns are missing, repeated, blank or cut off.

A repaired conversation has an optional system turn, then pairs of a user and an
assistant turn.  It is reached by edits of the given turns:

====== =========================================================== ====
Edit   Meaning                                                     Cost
====== =========================================================== ====
Keep   the turn stays                                              0
Rerole the turn becomes the user's or the assistant's              3
Delete the turn goes; blank and duplicate turns must go            4
Insert an empty turn of the user or the assistant                  3
====== =========================================================== ====

A truncated turn that stays costs 3 more.  The cheapest edits win; of equally cheap ones,
those whose initials come first in ASCII order.

The search goes depth first with an explicit stack.  A node is a place between turns
together with the role before it.  Lower bounds on what the remaining turns cost, the best
complete repair so far (its cost and its edits), and the best way found to each node cut
off all worse ways, until none is left.

Turns reach Python ordered by conversation, ``SEGMENT`` at a time.  From one segment to the
next only the best way to each role lives on, and edits on which all of them agree are
final, so a conversation of any length needs little memory.  A conversation stays in one
task, because the digest of its text has to read it in order.

Turns without a number come first; turns that share one are ordered by role and text.  NULL
roles and texts count as one space.  NULL ids are one conversation; columns other than the
named ones are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import WHITE_SPACE

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Initial of the role before a node, and those that may follow it.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
SEGMENT = 64

@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    fault: str | None


@dataclass(frozen=True)
class Edit:
    """What became of a turn; ``turn`` is None if it was inserted, ``role`` if it was deleted."""

    kind: str
    turn: Turn | None
    role: str | None
    text: str | None

    @property
    def cost(self) -> int:
        truncated = self.kind in "KR" and self.turn.fault == "truncated"
        return {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[self.kind] + TRUNCATED * truncated


def find_fault(text: str, repeated: bool) -> str | None:
    """The first of ``blank``, ``duplicate`` and ``truncated`` that fits."""
    shown = text.rstrip(WHITE_SPACE)
    if not shown:
        return "blank"
    if repeated:
        return "duplicate"
    return None if shown[-1] in ".!?" else "truncated"


@cache
def _steps(last: str, initial: str | None, fault: str | None) -> list[tuple[int, str, str, int]]:
    """Cost, edit, role after it and turns used of each step from role ``last``.

    The next turn is given by the first letter of its role (None at the end) and its fault.
    """
    steps = [(INSERT, "I", NEXT[last][-1], 0)]
    if initial is not None:
        steps.append((DELETE, "D", last, 1))
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault else 0
            steps.append((REROLE + more, "R", NEXT[last][-1], 1))
            if initial and initial in NEXT[last]:
                steps.append((more, "K", initial, 1))
    return steps


def _lower_bounds(turns: list[tuple[str | None, str | None]], ends: tuple[str, ...]) -> list[dict[str, float]]:
    """The least that any edits of the turns from each place on cost, by the role before it."""
    bounds: list[dict[str, float]] = []
    after = {role: 0 if role in ends else math.inf for role in NEXT}
    for initial, fault in reversed(turns):
        here = after if initial is None else {
            role: min(price + after[then] for price, _, then, used in _steps(role, initial, fault) if used)
            for role in NEXT}
        for _ in range(2):  # an inserted pair leads back to where it began
            here = {role: min(least, INSERT + here[NEXT[role][-1]]) for role, least in here.items()}
        bounds.append(here)
        after = here
    return bounds[::-1]


def cheapest_edits(turns: list[Turn], starts: Iterable[str], ends: tuple[str, ...]) -> dict[str, tuple[int, str]]:
    """Cost and edits of the best repair from each role in ``starts`` to any in ``ends``, if there is one."""
    kinds = [(t.role[:1], t.fault) for t in turns] + [(None, None)]
    bounds = _lower_bounds(kinds, ends)
    found = {}
    for start in starts:
        if bounds[0][start] == math.inf:
            continue
        best: tuple[float, str] = (math.inf, "")
        reached = {(0, start): (0, "")}
        stack = [(0, "", 0, start)]
        while stack:
            cost, edits, i, last = stack.pop()
            if (cost + bounds[i][last], edits) >= best or reached[i, last] < (cost, edits):
                continue
            if i == len(turns) and last in ends:
                best = cost, edits
                continue
            steps = [(price + bounds[i + used][role], edit, price, role, i + used)
                     for price, edit, role, used in _steps(last, *kinds[i])]
            # The most promising step lies on top, so that a good repair is soon known.
            for promise, edit, price, role, j in sorted(steps, reverse=True):
                way = cost + price, edits + edit
                if (cost + promise, way[1]) < best and way < reached.get((j, role), (math.inf, "")):
                    reached[j, role] = way
                    stack.append((*way, j, role))
        found[start] = best
    return found


def repair(turns: Iterator[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order."""
    ways = {"": (0, "")}  # role before the segment -> cost, edits that are not final yet
    pending: list[Turn] = []  # turns that those edits apply to
    last = ""
    segment = list(islice(turns, SEGMENT))
    while segment:
        following = list(islice(turns, SEGMENT))
        onward: dict[str, tuple[int, str]] = {}
        for ends in ([(role,) for role in NEXT] if following else [ENDS]):
            found = cheapest_edits(segment, ways, ends)
            if found:
                onward[ends[0]] = min((ways[start][0] + cost, ways[start][1] + edits)
                                      for start, (cost, edits) in found.items())
        agreed = os.path.commonprefix([edits for _, edits in onward.values()])
        ways = {role: (cost, edits[len(agreed):]) for role, (cost, edits) in onward.items()}
        pending += segment
        given = iter(pending)
        for kind in agreed:
            turn = None if kind == "I" else next(given)
            if kind == "D":
                yield Edit(kind, turn, None, None)
                continue
            last = turn.role[0] if kind == "K" else NEXT[last][-1]
            yield Edit(kind, turn, turn.role if kind == "K" else ROLES[last], turn.text if turn else "")
        pending = list(given)
        segment = following


def _each_conversation(turns: DataFrame, output: Callable, schema: str) -> DataFrame:
    """``output(conv_id, rows)`` for every conversation; rows are ``turn, role, text, repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        results = (r for conv_id, group in groupby(rows, lambda row: row[0])
                   for r in output(conv_id, (row[1:] for row in group)))
        while held := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(held, schema=arrow)

    arrow = pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind])
                       for name, kind in (field.split() for field in schema.split(", "))])
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                            *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
               .repartition("conv_id").withColumn("repeated", F.row_number().over(earlier) > 1)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated"))
    return ordered.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations, numbered from 0, with the edit that each took."""

    def output(conv_id, rows) -> Iterator[dict]:
        edits = repair(Turn(role, text, find_fault(text, repeated)) for _, role, text, repeated in rows)
        for i, e in enumerate(e for e in edits if e.kind != "D"):
            yield {"conv_id": conv_id, "turn": i, "role": e.role, "text": e.text, "edit": e.kind}

    return _each_conversation(turns, output, "conv_id long, turn long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, with a digest of its repaired text.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal``
    the neighbours whose roles may not follow each other.  ``audit`` holds the edits'
    initials.  The digest is that of all ``role:text`` joined by line feeds.
    """

    def output(conv_id, rows) -> Iterator[dict]:
        counts: Counter[str] = Counter()

        def counted() -> Iterator[Turn]:
            last = role_before = None
            for turn, role, text, repeated in rows:
                if turn is not None:
                    # Turns come in order, so the gaps are the steps over a number.
                    counts["gaps"] += 0 if last is None or turn == last else turn - last - 1
                    last = turn
                if role_before is not None and role_before + role[:1] not in LEGAL:
                    counts["illegal"] += 1
                role_before = role[:1]
                fault = find_fault(text, repeated)
                counts[fault] += 1
                yield Turn(role, text, fault)

        digest, audit, cost, joint = hashlib.sha256(), [], 0, b""
        for e in repair(counted()):
            audit.append(e.kind)
            cost += e.cost
            if e.kind != "D":
                digest.update(joint + f"{e.role}:{e.text}".encode())
                joint = b"\n"
        yield {"conv_id": conv_id, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest(),
               **{name: counts[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal")}}

    return _each_conversation(turns, output, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                             "illegal long, cost long, audit string, repaired_sha256 string")
