"""Hand-traced edge cases of the merges, walks and reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hierloom.functions import grade_ordinal
from hierloom.operators import hierarchy as hi
from hierloom.operators import history as hs
from hierloom.operators import workforce as wf
from hierloom.schema import EVENT_SCHEMA, HISTORY_SCHEMA

OPEN = dt.date(9999, 12, 31)
AS_OF = dt.date(2021, 3, 15)


def d(month: int, day: int, year: int = 2021) -> dt.date:
    return dt.date(year, month, day)


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame([
        ("R", "G18", d(1, 1, 2020), OPEN, "", ""),
        ("M", "G12", d(1, 1, 2020), OPEN, "R", "R"),
        ("X", "G8", d(1, 1, 2020), d(5, 31, 2020), "R", "R"),
        ("X", "G9", d(6, 1, 2020), OPEN, "M", "M-R"),
    ], HISTORY_SCHEMA)


def events(spark, rows):
    return spark.createDataFrame(
        [(e, g, eff, s, st, posted or eff) for e, g, eff, s, st, *rest in rows for posted in [rest[0] if rest else None]],
        EVENT_SCHEMA)


def rows_of(df, emp):
    return sorted((tuple(r) for r in df.where(F.col("emp") == emp).collect()), key=lambda r: (r[2] or d(1, 1, 1)))


def test_closed_version_moves_only_in_coded_merge(spark, base):
    ev = events(spark, [("X", "G10", d(3, 5), "R", "SUPERVISOR_CHANGE")])
    coded = rows_of(hs.merge_history_as_coded(base, ev, AS_OF), "X")
    assert [r[3] for r in coded] == [d(3, 4), d(3, 4), OPEN]
    assert coded[-1][5] == "R"
    sequenced = rows_of(hs.merge_history_sequenced(base, ev, AS_OF), "X")
    assert [r[3] for r in sequenced] == [d(5, 31, 2020), d(3, 4), OPEN]


def test_two_changes_in_one_window(spark, base):
    ev = events(spark, [("X", "G10", d(3, 5), "R", "SUPERVISOR_CHANGE"), ("X", "G11", d(3, 10), "M", "ROLE_CHANGE")])
    coded = rows_of(hs.merge_history_as_coded(base, ev, AS_OF), "X")
    assert [(r[1], r[3]) for r in coded] == [("G8", d(3, 9)), ("G9", d(3, 9)), ("G10", OPEN), ("G11", OPEN)]
    sequenced = rows_of(hs.merge_history_sequenced(base, ev, AS_OF), "X")
    assert [(r[1], r[3]) for r in sequenced] == [
        ("G8", d(5, 31, 2020)), ("G9", d(3, 4)), ("G10", d(3, 9)), ("G11", OPEN)]


def test_rerun(spark, base):
    ev = events(spark, [("X", "G10", d(3, 5), "R", "SUPERVISOR_CHANGE")])
    once = hs.merge_history_as_coded(base, ev, AS_OF)
    twice = rows_of(hs.merge_history_as_coded(once, ev, AS_OF), "X")
    assert ("X", "G10", d(3, 5), d(3, 4), "R", "R") in twice
    seq_once = hs.merge_history_sequenced(base, ev, AS_OF)
    seq_twice = hs.merge_history_sequenced(seq_once, ev, AS_OF)
    assert sorted(map(tuple, seq_once.collect()), key=str) == sorted(map(tuple, seq_twice.collect()), key=str)


def test_same_batch_supervisor_and_rebuilt_paths(spark, base):
    ev = events(spark, [("N1", "G10", d(3, 5), "M", "NEW"), ("N2", "G8", d(3, 6), "N1", "NEW")])
    merged = hs.merge_history_as_coded(base, ev, AS_OF)
    assert rows_of(merged, "N2")[0][5] == "N1"
    assert rows_of(hi.rebuild_paths(merged), "N2")[0][5] == "N1-M-R"


def test_move_to_unknown_supervisor(spark, base):
    ev = events(spark, [("M", "G12", d(3, 5), "Z", "SUPERVISOR_CHANGE")])
    merged = hs.merge_history_as_coded(base, ev, AS_OF)
    assert [r[5] for r in rows_of(merged, "M") if r[3] == OPEN] == ["Z"]
    assert [r[5] for r in rows_of(merged, "X") if r[3] == OPEN] == ["M-R"]
    rebuilt = hi.rebuild_paths(merged)
    assert [r[5] for r in rows_of(rebuilt, "X") if r[3] == OPEN] == ["M-Z"]


def test_posting_window_bounds(spark, base):
    ev = events(spark, [(f"H{i}", "G8", p, "R", "NEW", p) for i, p in
                        enumerate([d(2, 28), d(3, 1), d(3, 14), d(3, 15)])])
    merged = hs.merge_history_as_coded(base, ev, AS_OF)
    assert sorted(r[0] for r in merged.where(F.col("emp").startswith("H")).collect()) == ["H1", "H2"]


def test_no_supervisor_gives_empty_path(spark, base):
    ev = events(spark, [("A1", "G8", d(3, 5), None, "NEW"), ("A2", "G8", d(3, 5), "", "NEW")])
    merged = hs.merge_history_as_coded(base, ev, AS_OF)
    assert {r[5] for r in merged.where(F.col("emp").isin("A1", "A2")).collect()} == {""}


def test_cycle_walks(spark):
    cur = spark.createDataFrame([("A", "G10", d(1, 1), OPEN, "B", ""), ("B", "G10", d(1, 1), OPEN, "A", ""),
                                 ("T", "G8", d(1, 1), OPEN, "A", "")], HISTORY_SCHEMA)
    closure = hi.hierarchy_closure(cur)
    assert closure.count() == 10
    assert closure.where("cycle").count() == 3
    counts = {tuple(r) for r in hi.subordinate_counts(cur).collect()}
    assert counts == {("A", 2, 4), ("B", 1, 3)}
    clean = {tuple(r) for r in closure.where("NOT cycle AND depth >= 2").groupBy("ancestor").agg(
        F.count_if(F.col("depth") == 2), F.count(F.lit(1))).collect()}
    assert clean == {("A", 2, 2), ("B", 1, 2)}
    cycles = {tuple(r) for r in hi.find_reporting_cycles(cur).collect()}
    assert cycles == {("A", "A", 2), ("B", "A", 2)}


def test_grade_order(spark):
    grades = spark.createDataFrame([("G10",), ("G8",), ("G9",), ("g12",), (None,)], "grade string")
    ordered = [r.grade for r in grades.orderBy(grade_ordinal("grade").asc_nulls_last(), "grade").collect()]
    assert ordered[:3] == ["G8", "G9", "G10"]


def _loops_by_search(edges):
    """Loop membership by plain reachability search, for comparison."""
    succ = {}
    for a, b in edges:
        succ.setdefault(a, set()).add(b)

    def reach(a):
        seen, todo = set(), list(succ.get(a, ()))
        while todo:
            x = todo.pop()
            if x not in seen:
                seen.add(x)
                todo.extend(succ.get(x, ()))
        return seen

    reached = {a: reach(a) for a in {x for e in edges for x in e}}
    out = set()
    for a, r in reached.items():
        if a in r:
            group = {b for b in r if a in reached[b]}
            out.add((a, min(group), len(group)))
    return out


@pytest.mark.parametrize("edges", [
    # two loops joined by a bridge, with a tail feeding each
    [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "c"), ("t", "a"), ("u", "e")],
    # a self-loop next to a chain and a three-member loop entered from it
    [("s", "s"), ("x", "y"), ("y", "z"), ("z", "p"), ("p", "q"), ("q", "r"), ("r", "p")],
    # one member with two current rows: two loops sharing it form one group
    [("m", "n"), ("n", "m"), ("m", "o"), ("o", "m"), ("k", "m")],
    # a long loop whose least member sits mid-way
    [(f"v{i:02d}", f"v{(i + 1) % 12:02d}") for i in range(5, 17)],
    # a plain loop of 300, next to a loop of 40 with a second way through it
    [(f"w{i * 7 % 300}", f"w{(i + 1) * 7 % 300}") for i in range(300)]
    + [(f"c{i}", f"c{(i + 1) % 40}") for i in range(40)] + [("c5", "d"), ("d", "c20")],
    # most ids have one supervisor, some have several
    sorted({(f"r{i}", f"r{i * i % 23 if i % 3 else (i * 5 + k) % 30}") for i in range(30) for k in range(1 + (i % 7 == 0))}),
])
def test_reporting_cycles_match_search(spark, edges):
    rows = [(a, "G10", d(1, 1), OPEN, b, "") for a, b in edges]
    # a closed version, a NULL supervisor and a repeated row must not change the answer
    rows += [("z", "G10", d(1, 1, 2020), d(12, 31, 2020), "x", ""), ("w", "G10", d(1, 1), OPEN, None, "")]
    rows += rows[:1]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    got = {tuple(r) for r in hi.find_reporting_cycles(history).collect()}
    assert got == _loops_by_search(edges)


def _overlaps_by_pairs(rows):
    """Per emp, the valid intervals that share a day with another row's interval."""
    valid = [(i, r[0], r[2], r[3]) for i, r in enumerate(rows)
             if r[2] is not None and r[3] is not None and r[2] <= r[3]]
    out = {}
    for i, emp, s, e in valid:
        if any(j != i and emp == emp2 and s <= e2 and s2 <= e for j, emp2, s2, e2 in valid):
            out[emp] = out.get(emp, 0) + 1
    return out


def test_overlaps_with_repeated_rows_match_pairwise_check(spark):
    d = dt.date
    rows = [
        # exact copies overlap each other
        ("A", "G9", d(2020, 1, 1), d(2020, 6, 30), "S", "S"),
        ("A", "G9", d(2020, 1, 1), d(2020, 6, 30), "S", "S"),
        ("A", "G9", d(2020, 7, 1), d(2020, 12, 31), "S", "S"),
        # nested and touching intervals
        ("B", "G9", d(2020, 1, 1), d(2020, 12, 31), "S", "S"),
        ("B", "G9", d(2020, 3, 1), d(2020, 3, 31), "T", "T"),
        ("B", "G9", d(2020, 12, 31), d(2021, 1, 31), "T", "T"),
        ("B", "G9", d(2021, 3, 1), d(2021, 2, 1), "T", "T"),
        # disjoint intervals, a NULL end and a NULL emp pair
        ("C", "G9", d(2020, 1, 1), d(2020, 1, 31), "S", "S"),
        ("C", "G9", d(2020, 2, 1), None, "S", "S"),
        (None, "G9", d(2020, 1, 1), d(2020, 2, 1), "S", "S"),
        (None, "G9", d(2020, 1, 15), d(2020, 3, 1), "S", "S"),
    ]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    got = {r["emp"]: r["rows"] for r in wf.history_integrity_check(history).where(
        F.col("issue") == "overlap").collect()}
    assert got == _overlaps_by_pairs(rows)
