"""Reporting lines over time against a day-by-day walk in plain Python, on small made-up organisations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from hierloom.operators.careers import common_career_sequences
from hierloom.schema import EVENT_SCHEMA

OPEN = dt.date(9999, 12, 31)
FIRST = dt.date(2026, 1, 1)
IDS = ["A", "B", "C", "D", "E", "F", "G", ""]


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def random_history(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(24):
        start = rng.choice([None, *map(day, range(60))])
        end = rng.choice([None, OPEN, OPEN, *(day(n) for n in range(0, 80, 3))])
        rows.append((rng.choice([*IDS, None]), "G9", start, end, rng.choice([*IDS, "gone", None]), ""))
    return rows + rows[:3]


def supervisors_on(rows: list[tuple], on: dt.date) -> dict:
    valid = [r for r in rows if r[0] is not None and r[2] and r[3] and r[2] <= on <= r[3]]
    valid.sort(key=lambda r: (-r[2].toordinal(), r[4] is None, r[4] or ""))
    chosen: dict = {}
    for r in valid:
        chosen.setdefault(r[0], r[4])
    return chosen


def chain(supervisor: dict, emp: str) -> list[str]:
    found, at = [], supervisor[emp]
    while at and at != emp and at not in found:
        found.append(at)
        at = supervisor.get(at)
    return found


def test_common_career_sequences(spark):
    # Careers made up for this test; some changes take effect on one day.
    rng = random.Random(2)
    events = [
        (f"E{rng.randrange(20)}", rng.choice(["g9 ", "G10", None]), day(rng.randrange(6)), "", rng.choice(["new", " NEW", "RESIGNED", None]), None)
        for _ in range(110)]
    careers: dict = defaultdict(lambda: defaultdict(set))
    for emp, grade, effective, _, status, _ in events:
        if grade and status:
            careers[emp][effective].add(f"{status.strip().upper()}:{grade.strip().upper()}")
    followers = Counter()
    for days in careers.values():
        found = {()}
        for _, items in sorted(days.items()):
            found |= {(*sequence, item) for sequence in found for item in items}
        followers.update(found)
    expected = {(" > ".join(s), len(s), n, n / len(careers)) for s, n in followers.items() if len(s) >= 2 and n >= 0.1 * len(careers)}
    got = [tuple(r) for r in common_career_sequences(spark.createDataFrame(events, EVENT_SCHEMA), 0.1).collect()]
    assert set(got) == expected and len(got) == len(expected) > 3
