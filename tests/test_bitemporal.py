"""What was known when, against a plain Python merge repeated for every day, on small made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hierloom.operators import bitemporal
from hierloom.plans import refresh
from hierloom.schema import EVENT_SCHEMA, HISTORY_SCHEMA
from tests.test_reporting_lines import OPEN, chain, day, random_history

DAY = dt.timedelta(days=1)


def text(value):
    return value is None, value or ""


def random_events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    ids = ["A", "B", "C", "D", "E", "F", "G"]
    events = [
        (rng.choice([*ids, None]), rng.choice(["G9", "G10", None]), rng.choice([None, *map(day, range(0, 60, 2))]), rng.choice([*ids, "", None]),
         rng.choice(["NEW", "resigned", "ROLE_CHANGE", None]), rng.choice([None, *map(day, range(30, 44))]))
        for _ in range(40)]
    return events + events[:5]


def merged(history: list[tuple], events: list[tuple], on: dt.date) -> set[tuple]:
    """Distinct versions without paths after the sequenced merge of what was posted up to ``on``."""
    new = {}
    usable = [e for e in events if e[0] is not None and e[2] and e[5] and e[5] <= on]
    for e in sorted(usable, key=lambda e: (-e[5].toordinal(), text(e[4]), text(e[3]), text(e[1]))):
        end = e[2] if (e[4] or "").upper() == "RESIGNED" else OPEN
        new.setdefault((e[0], e[2]), (e[0], e[1], e[2], end, e[3]))
    rows = {r[:5] for r in history if (r[0], r[2]) not in new or r[0] is None} | set(new.values())
    found = set()
    for emp, grade, start, end, boss in rows:
        later = [r[2] for r in rows if r[0] == emp and r[2] and start and r[2] > start]
        if later:
            end = min(end or OPEN, min(later) - DAY)
        found.add((emp, grade, start, end, boss))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_versions_known_on_every_day(spark, seed, tmp_path):
    history, events = random_history(seed), random_events(seed)
    table = refresh.record_known_versions(spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(events, EVENT_SCHEMA), str(tmp_path))
    known = [tuple(r) for r in table.collect()]
    for n in range(28, 47):
        believed = [r[:5] for r in known if (r[5] is None or r[5] <= day(n)) and day(n) <= r[6]]
        assert len(believed) == len(set(believed)) and set(believed) == merged(history, events, day(n)), n
    # Runs are unbroken: no two of one version touch.
    assert not {(*r[:5], r[6] + DAY) for r in known if r[6] < OPEN} & {r[:6] for r in known}
    valid = {r for r in merged(history, events, day(36)) if r[2] and r[3] and r[2] <= day(20) <= r[3]}
    assert {tuple(r) for r in bitemporal.versions_known_on(table, day(36), day(20)).collect()} == valid


def paths(rows: set[tuple]) -> dict:
    parents = {}
    for r in sorted((r for r in rows if r[3] == OPEN and r[0] is not None), key=lambda r: (-(r[2] or dt.date.min).toordinal(), text(r[4]))):
        parents.setdefault(r[0], r[4])
    return {emp: "-".join(chain(parents, emp)) for emp in parents}


@pytest.mark.parametrize("seed", range(3))
def test_daily_path_updates(spark, seed, tmp_path):
    history, events, as_of = random_history(seed), random_events(seed), day(44)
    window = [e for e in events if e[5] and as_of - 14 * DAY <= e[5] < as_of]
    expected, before = set(), paths(merged(history, window, as_of - 15 * DAY))
    for n in range(30, 44):
        now = paths(merged(history, window, day(n)))
        expected |= {(day(n), emp, before.get(emp), now.get(emp)) for emp in before | now if before.get(emp) != now.get(emp)}
        before = now
    frames = spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(events, EVENT_SCHEMA)
    found = [tuple(r) for r in refresh.keep_paths(*frames, as_of, str(tmp_path)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    assert {tuple(r) for r in refresh.paths_on(spark, str(tmp_path), day(43)).collect()} == set(before.items())


def test_versions_are_shuffled_by_employee_and_start_once(spark, capsys):
    history = spark.createDataFrame(random_history(0), HISTORY_SCHEMA)
    bitemporal.known_versions(history, spark.createDataFrame(random_events(0), EVENT_SCHEMA)).explain()
    # One for the versions, one to find the next starts, one to bring these to the versions.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


def test_copies_and_corrections_of_an_event(spark):
    """Of the events posted on one day for one start the first counts; stored versions with equal starts all stay, once each."""
    first = dt.date(1, 1, 1)
    history = [("A", "G9", day(0), OPEN, "B", "B")] * 2 + [("A", "G8", day(0), OPEN, None, ""), (None, None, None, None, None, None)]
    events = [("A", "G9", day(0), "C", "NEW", day(30))] * 3 + [("A", "G9", day(0), "D", None, day(30)), ("A", "G9", day(9), "D", "NEW", first)]
    known = bitemporal.known_versions(spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(events, EVENT_SCHEMA))
    assert sorted((tuple(r) for r in known.collect()), key=str) == sorted([
        ("A", "G9", day(0), day(8), "B", None, day(29)), ("A", "G8", day(0), day(8), None, None, day(29)),
        ("A", "G9", day(0), day(8), "C", day(30), OPEN), ("A", "G9", day(9), OPEN, "D", None, OPEN), (None,) * 6 + (OPEN,)], key=str)
