"""Rebuilt supervisor chains against a plain step-by-step walk in Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hierloom.operators import hierarchy as hi
from hierloom.schema import HISTORY_SCHEMA

OPEN = dt.date(9999, 12, 31)


def random_history(seed: int) -> list[tuple]:
    """Current and closed rows over a small id pool: loops, self-parents, NULL and '' parents, unknown ids."""
    rng = random.Random(seed)
    ids = [f"E{i}" for i in range(14)]
    parents = ids + ["", None, "U1", "U2"]
    rows = []
    for emp in ids[:12]:
        starts = rng.sample(range(1, 28), rng.choice([1, 1, 2, 3]))
        for day in starts:
            rows.append((emp, "G10", dt.date(2021, 1, day), OPEN, rng.choice(parents), None))
        rows.append((emp, "G9", dt.date(2020, 1, 1), dt.date(2020, 12, 31), rng.choice(parents), None))
    rows.append((None, "G9", dt.date(2021, 1, 1), OPEN, "E1", None))
    return rows


def brute_force_chains(rows: list[tuple]) -> set[tuple]:
    current = [r for r in rows if r[3] == OPEN]
    parent = {}
    for emp in {r[0] for r in current if r[0] is not None}:
        mine = [r for r in current if r[0] == emp]
        latest = max(r[2] for r in mine)
        parent[emp] = [r for r in mine if r[2] == latest][0][4]
    out = set()
    for emp, sup in {(r[0], r[4]) for r in current}:
        chain = []
        if sup not in (None, "") and sup != emp:
            chain = [sup]
            while chain[-1] in parent:
                nxt = parent[chain[-1]]
                if nxt in (None, "") or nxt == emp or nxt in chain:
                    break
                chain.append(nxt)
        out.add((emp, sup, tuple(chain)))
    return out


@pytest.mark.parametrize("seed", [3, 17])
def test_chains_match_step_by_step_walk(spark, seed):
    rows = random_history(seed)
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    for broadcast_rows in (0, 10_000):
        got = {(r["emp"], r["suprvsr"], tuple(r["chain"]))
               for r in hi.supervisor_chains(history, broadcast_rows).collect()}
        assert got == brute_force_chains(rows)


def test_long_line_with_loop_at_the_top(spark):
    # A line of 40 levels whose top two ids report to each other.
    line = [(f"L{i}", "G10", dt.date(2021, 1, 1), OPEN, f"L{i + 1}", None) for i in range(40)]
    line.append(("L40", "G10", dt.date(2021, 1, 1), OPEN, "L39", None))
    history = spark.createDataFrame(line, HISTORY_SCHEMA)
    got = {(r["emp"], r["suprvsr"], tuple(r["chain"])) for r in hi.supervisor_chains(history).collect()}
    assert got == brute_force_chains(line)
    assert len(dict((e, c) for e, _, c in got)["L0"]) == 40


def test_closure_is_the_same_without_broadcasts(spark, monkeypatch):
    history = spark.createDataFrame(random_history(2), HISTORY_SCHEMA)
    looked_up = []
    narrowed = hi.lookups_by_level
    monkeypatch.setattr(hi, "lookups_by_level", lambda *args: (looked_up.append(1) or x for x in narrowed(*args)))
    closures = [sorted(map(str, hi.hierarchy_closure(history, rows).collect())) for rows in (0, 1_000_000)]
    assert closures[0] == closures[1] and closures[0] and looked_up
