"""Skipped records, sketches per day and teams left without a supervisor, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from hierloom.plans import refresh
from hierloom.schema import  HISTORY_SCHEMA, OPEN_DATE, RECORD_SCHEMA
from hierloom.sources import tables
from hierloom.streaming import alerts, source

FIRST = dt.date(2026, 1, 1)


def test_employees_of_any_range(spark, root, tmp_path):
    log = tables.read_change_log(spark, f"{root}/sf0.001")
    changed = defaultdict(set)
    for emp, posted in log.select("emp", "posted_dt").where("posted_dt is not null").collect():
        changed[posted].add(emp)
    found = refresh.changed_employees_any_range(log, (7, 90), str(tmp_path)).collect()
    assert {(r["first_day"], r["last_day"]) for r in found} == {(d - dt.timedelta(days=n - 1), d) for d in changed for n in (7, 90)}
    for first, last, estimate in found:
        exact = len(set().union(*(emps for d, emps in changed.items() if first <= d <= last)) - {None})
        assert abs(estimate - exact) <= 0.05 * exact


def test_unanswered_resignations_over_batches(spark, tmp_path):
    # Made-up events that arrive in three batches, answers partly long before or after the resignation they belong to.
    rng = random.Random(4)
    bosses, team = ["S1", "S2", "S3", "S4"], [f"E{i}" for i in range(12)]
    history = [(emp, "G9", FIRST, rng.choice([OPEN_DATE, OPEN_DATE, FIRST]), rng.choice(bosses), "") for emp in team * 2]
    days = [FIRST + dt.timedelta(days=n) for n in range(60)]
    events = [(b, rng.choice(days), "", "resigned") for b in bosses] + [(b, rng.choice(days), "S1", "RESIGNED") for b in bosses]
    events += [(rng.choice(team), rng.choice(days), rng.choice([*bosses, "", None]), rng.choice(["SUPERVISOR_CHANGE", "RESIGNED", None])) for _ in range(25)]
    rng.shuffle(events)
    landing, clocks = f"{tmp_path}/landing", [days[20], days[55], days[40]]
    for part in range(3):
        rows = []
        for n, (emp, day, boss, status) in enumerate(events[part::3]):
            value = json.dumps({"emp": emp, "effective_dt": day.isoformat(), "suprvsr": boss, "status": status})
            at = dt.datetime.combine(clocks[part], dt.time(3))
            rows.append((None, bytearray(value.encode()), "emp_changes", part, n, at, 0))
        names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
        frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
        frame.select(*[f for f in RECORD_SCHEMA.names if f in names]).coalesce(1).write.mode("append").parquet(landing)
        alerts.unanswered_resignations_stream(
            source.file_records(spark, landing), spark.createDataFrame(history, HISTORY_SCHEMA), f"{tmp_path}/table", f"{tmp_path}/cp").awaitTermination()

        seen = [e for p in range(part + 1) for e in events[p::3]]
        expected = set()
        for boss, day, _, status in seen:
            if (status or "").upper() != "RESIGNED" or day + dt.timedelta(days=14) >= max(clocks[: part + 1]):
                continue
            for emp in {r[0] for r in history if r[3] == OPEN_DATE and r[4] == boss}:
                near = [e for e in seen if e[0] == emp and abs((e[1] - day).days) <= 14]
                if not any((e[3] or "").upper() == "RESIGNED" or e[2] not in (None, "", boss) for e in near):
                    expected.add((boss, day, emp))
        found = [tuple(r) for r in alerts.read_unanswered_resignations(spark, f"{tmp_path}/table").collect()]
        assert set(found) == expected and len(found) == len(expected), part
    assert expected
