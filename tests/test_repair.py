"""Repairing the history, catching up late changes and resignation alerts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from hierloom.operators import repair
from hierloom.operators.history import apply_versions
from hierloom.plans import refresh
from hierloom.schema import EVENT_COLUMNS, HISTORY_SCHEMA, RECORD_SCHEMA
from hierloom.sources import tables
from hierloom.streaming import alerts
from tests.compare import normalise

OPEN = dt.date(9999, 12, 31)


def d(month: int, day: int) -> dt.date:
    return dt.date(2026, month, day)


def rows(df):
    return normalise(map(tuple, df.collect()))


def test_repair_of_single_faults(spark, tmp_path):
    history = spark.createDataFrame([
        ("R", "G18", d(1, 1), OPEN, "", "stale"),
        (" m ", "g12", d(1, 1), None, "r", "x"),
        ("M", "G12", d(2, 1), d(1, 1), "R", None),
        ("X", "G99", d(1, 1), OPEN, "M", "M"),
        ("X", "G9", d(1, 1), d(1, 1), None, None),
        ("X", "G9", d(3, 1), OPEN, "m", None),
        ("TOO-LONG-AN-ID", "G9", d(1, 1), OPEN, "M", None),
        (None, "G9", d(1, 1), OPEN, "M", None),
        ("Y", "G9", None, OPEN, "M", None),
        ("Y", "G9", d(1, 1), OPEN, "TOO-LONG-AN-ID", None),
    ], HISTORY_SCHEMA)
    got = refresh.repair_run(history, str(tmp_path))
    assert rows(got) == normalise([
        ("R", "G18", d(1, 1), OPEN, "", ""),
        ("M", "G12", d(1, 1), d(1, 31), "R", "x"),
        ("M", "G12", d(2, 1), OPEN, "R", "R"),
        ("X", "G9", d(1, 1), d(1, 1), None, None),
        ("X", "G9", d(3, 1), OPEN, "M", "M-R"),
    ])
    rejected = {(r["emp"], r["reason"]) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert rejected == {("TOO-LONG-AN-ID", "emp too long"), (None, "no emp"), ("Y", "no start"), ("Y", "suprvsr too long")}


def record(offset: int, arrived: dt.datetime, **event) -> tuple:
    text = json.dumps({k: str(v) for k, v in event.items()})
    return (None, text.encode(), "emp_changes", 0, offset, arrived, 0)


def test_only_changes_after_their_run_are_missed(spark):
    # Runs on 4 and 18 March; postings of 1 March are due on the 4th, those of the 4th on the 18th.
    event = {"grade": "G9", "suprvsr": "R", "status": "ROLE_CHANGE"}
    at = dt.datetime
    records = spark.createDataFrame([
        record(0, at(2026, 3, 3, 23), emp="PUNCTUAL", effective_dt=d(3, 1), posted_dt=d(3, 1), **event),
        record(1, at(2026, 3, 9), emp="PUNCTUAL", effective_dt=d(3, 1), posted_dt=d(3, 1), **event),
        record(2, at(2026, 3, 4), emp="LATE", effective_dt=d(3, 1), posted_dt=d(3, 1), **event),
        record(3, at(2026, 3, 17), emp="NEXT", effective_dt=d(3, 1), posted_dt=d(3, 4), **event),
        record(4, at(2026, 3, 9), emp="NEXT", effective_dt=d(3, 1), posted_dt=d(3, 1), **event),
    ], RECORD_SCHEMA)
    missed = repair.missed_changes(records, d(3, 4) - dt.timedelta(days=28)).collect()
    assert [(r["emp"], r["due_run"]) for r in missed] == [("LATE", d(3, 4))]


def test_catching_up_again_changes_nothing(spark, root, tmp_path):
    history, records = (read(spark, f"{root}/sf0.001") for read in (tables.read_history, tables.read_records))
    first_run = dt.date(2025, 4, 15)
    once = refresh.late_change_catch_up(history, records, first_run, str(tmp_path))
    missed = spark.read.parquet(f"{tmp_path}/missed").select(*EVENT_COLUMNS)
    assert not missed.isEmpty()
    assert rows(apply_versions(once, missed)) == rows(once)
