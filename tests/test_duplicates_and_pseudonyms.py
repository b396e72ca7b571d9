"""Probable duplicates against all pairs in plain Python; exports under pseudonyms against the real tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from hierloom.operators import duplicates
from hierloom.schema import EVENT_SCHEMA, HISTORY_SCHEMA
from hierloom.sources import tables

DAY = dt.date(2026, 1, 1)


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_pairs(rows):
    def plain(text):
        return None if text is None else text.strip(" ").upper()

    changes = defaultdict(set)
    for emp, day, grade, suprvsr in rows:
        if emp is not None and emp.strip(" "):
            changes[emp] |= {(day, plain(grade), plain(suprvsr))} if day else set()
    found = {}
    for a in changes:
        for b in changes:
            same = plain(a) == plain(b)
            if a < b and (same or one_apart(plain(a), plain(b))):
                first = [min((c[0] for c in changes[e]), default=None) for e in (a, b)]
                shared = sum(not first[0] == first[1] == c[0] for c in changes[a] & changes[b])
                fewer = min(len(changes[a]), len(changes[b]))
                similarity = shared / fewer if fewer else 0.0
                if same or similarity >= 0.5:
                    found[a, b] = (shared, similarity)
    return found


def test_duplicates_match_all_pairs(spark):
    # Made-up ids that are often equal but for case, blanks or one character, with few different changes.
    rng = random.Random(7)
    ids = ["E1", "e1", "E1 ", "E11", "E111", "E12", "E21", "E2", "X", "", " ", None, "E112", "1E1", "É1", "E1É"]
    days = [None, *(DAY + dt.timedelta(days=n) for n in range(3))]
    rows = [(rng.choice(ids), rng.choice(days), rng.choice(["G8", "g8 ", None]), rng.choice(["E9", None, ""])) for _ in range(300)] + [("LONE", None, None, None), ("lone", None, None, None)]
    history = spark.createDataFrame([(e, g, d, None, s, None) for e, d, g, s in rows[::2]], HISTORY_SCHEMA)
    log = spark.createDataFrame([(e, g, d, s, None, None) for e, d, g, s in rows[1::2]], EVENT_SCHEMA)
    found = duplicates.probable_duplicate_employees(history.union(history), log).collect()
    expected = all_pairs(rows)
    assert len(expected) >= 10 and any(one_apart(a.strip().upper(), b.strip().upper()) for a, b in expected)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected and len(found) == len(expected)
    for in_pairs in (1, 4):
        keyed = duplicates.probable_duplicate_employees(history, log, in_pairs=in_pairs).collect()
        assert {(r[0], r[1]): (r[2], r[3]) for r in keyed} == expected and len(keyed) == len(expected)
    assert duplicates.probable_duplicate_employees(history.limit(0), log.limit(0)).isEmpty()


def test_few_ids_of_a_change_are_not_spelled_out(spark, monkeypatch):
    """Ids that share a change with few others are compared as they are, without a row for each of their characters."""
    stored = []
    monkeypatch.setattr(duplicates, "materialise", lambda df: stored.append(df.localCheckpoint()) or stored[-1])
    rows = [(f"E{n}", "G8", DAY + dt.timedelta(days=n // 5), None, "E9", None) for n in range(100, 200)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    duplicates.probable_duplicate_employees(history, spark.createDataFrame([], EVENT_SCHEMA)).collect()
    assert max(df.count() for df in stored) <= len(rows)


def test_duplicates_in_the_tables(spark, root):
    history, log = tables.read_history(spark, f"{root}/sf0.001"), tables.read_change_log(spark, f"{root}/sf0.001")
    rows = [tuple(r) for r in history.select("emp", "rpt_st_dt", "grade", "suprvsr").union(log.select("emp", "effective_dt", "grade", "suprvsr")).collect()]
    found = duplicates.probable_duplicate_employees(history, log).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == all_pairs(rows)
