"""Repairs against all possible ones, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from quarry.llm import conversations as C

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def plain_repair(turns: list[C.Turn], max_inserts: int = 3) -> tuple[int, str]:
    """Cost and edits of the best of all ways to edit a few turns."""
    best = None
    for kinds in itertools.product("DKR", repeat=len(turns)):
        if any(t.fault in ("blank", "duplicate") and k != "D" for t, k in zip(turns, kinds)):
            continue
        for inserts in range(max_inserts + 1):
            for places in itertools.combinations(range(len(turns) + inserts), inserts):
                given = iter(zip(turns, kinds))
                edits = [(None, "I") if i in places else next(given) for i in range(len(turns) + inserts)]
                cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[k] + 3 * (k in "KR" and t.fault == "truncated")
                           for t, k in edits)
                if best and (cost, "".join(k for _, k in edits)) >= best:
                    continue
                options = [t.role[:1] if k == "K" else "ua" for t, k in edits if k != "D"]
                if any(LEGAL.match("".join(roles)) for roles in itertools.product(*options)):
                    best = cost, "".join(k for _, k in edits)
    return best


@pytest.mark.parametrize("segment", [1, 2, 64])
def test_repairs_are_the_cheapest_of_all(monkeypatch, segment):
    monkeypatch.setattr(C, "SEGMENT", segment)
    rng = random.Random(segment)
    for _ in range(60):
        turns = [C.Turn(rng.choice(["system", "user", "assistant", "user", "assistant", " ", "tool"]), "made up",
                        rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        edits = list(C.repair(iter(turns)))
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == plain_repair(turns)
        assert LEGAL.match("".join(e.role[0] for e in edits if e.kind != "D"))
        assert [e.turn for e in edits if e.turn] == turns


def test_segments_do_not_change_a_long_repair(monkeypatch):
    rng = random.Random(7)
    turns = [C.Turn(rng.choice(["user", "assistant"]), str(i), rng.choice([None, "truncated", "blank"]))
             for i in range(500)]
    monkeypatch.setattr(C, "SEGMENT", 1000)
    whole = list(C.repair(iter(turns)))
    monkeypatch.setattr(C, "SEGMENT", 7)
    assert list(C.repair(iter(turns))) == whole


#: Made-up conversations with their expected report: gaps, blank, duplicate, truncated, illegal, cost, edits.
CASES = {
    1: ([(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")], (0, 0, 0, 0, 0, 0, "KKK")),
    2: ([(0, "user", "Hi!"), (3, "user", "Hi!"), (4, "assistant", "Hel")], (2, 0, 1, 1, 1, 7, "KDK")),
    3: ([(None, None, None), (None, "user", " \n"), (5, "assistant", "Yes.")], (0, 2, 0, 0, 1, 11, "DDIK")),
    4: ([(0, "user", "x" * 3_000_000 + ".")], (0, 0, 0, 0, 0, 3, "KI")),
}


def test_reports_and_repaired_turns(spark):
    rows = [(i, *turn, "extra") for i, (turns, _) in CASES.items() for turn in turns[::-1]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repeated string")
    texts = {i: [] for i in CASES}
    for r in sorted(C.repaired_turns(table).collect(), key=lambda r: (r["conv_id"], r["turn"])):
        assert r["turn"] == len(texts[r["conv_id"]])
        texts[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert texts[3] == ["user:", "assistant:Yes."]
    report = {r["conv_id"]: tuple(r)[1:] for r in C.repair_report(table).collect()}
    assert report == {i: (*want, hashlib.sha256("\n".join(texts[i]).encode()).hexdigest())
                      for i, (_, want) in CASES.items()}
    assert C.repair_report(table.limit(0)).count() == 0
