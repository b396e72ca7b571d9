"""Headcount forecasts against the months that followed; shifts in change rates against every division into periods."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from hierloom.operators import forecast, hierarchy, reorganisations, workforce
from hierloom.schema import EVENT_SCHEMA, GRADES, HISTORY_SCHEMA, OPEN_DATE
from hierloom.sources import tables

AS_OF = dt.date(2026, 3, 16)
MONDAY = dt.date(2025, 4, 7)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_unchanged_headcounts(spark, root, folder):
    history = tables.read_history(spark, f"{root}/{folder}")
    rows = forecast.grade_mix_forecast(history, AS_OF).collect()
    assert len(rows) == len({(r["grade"], r["month_end"]) for r in rows}) == len(GRADES) * 9
    assert all(0 <= r["low"] <= r["forecast"] <= r["high"] for r in rows)
    assert all((r["headcount"] is None) == (not r["is_held_out"]) == (r["month_end"] > AS_OF) for r in rows)
    held_out = [r for r in rows if r["is_held_out"]]
    counts = {day: dict(map(tuple, workforce.headcount_by_grade_as_of(history, day).collect()))
              for day in (dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 31), dt.date(2026, 2, 28))}
    assert all(r["headcount"] == counts[r["month_end"]].get(r["grade"], 0) for r in held_out)
    unchanged = sum(abs(r["headcount"] - counts[dt.date(2025, 11, 30)].get(r["grade"], 0)) for r in held_out)
    assert sum(abs(r["headcount"] - r["forecast"]) for r in held_out) < unchanged


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_four_in_five_ranges_hold(spark, root, folder):
    history = tables.read_history(spark, f"{root}/{folder}")
    quarters = [forecast.grade_mix_forecast(history, forecast.month_end(dt.date(2026, 2, 1), -3 * n), ahead=0) for n in range(7)]
    rows = functools.reduce(DataFrame.unionByName, quarters).collect()
    assert len(rows) == len(GRADES) * 21
    assert sum(r["low"] <= r["headcount"] <= r["high"] for r in rows) >= 0.8 * len(rows)


def test_forecasts_use_only_what_was_known(spark):
    before = [(f"E{i}", "G8", dt.date(2024, 1, 1) + dt.timedelta(days=20 * i), OPEN_DATE, "", "") for i in range(40)]
    later = [(f"N{i}", "G8", dt.date(2025, 12, 5), OPEN_DATE, "", "") for i in range(50)]
    ended = [(*row[:3], dt.date(2025, 12, 20), *row[4:]) if i % 2 else row for i, row in enumerate(before)]
    one, two = (forecast.grade_mix_forecast(spark.createDataFrame(rows, HISTORY_SCHEMA), AS_OF, ahead=0).orderBy("grade", "month_end").select(
        "forecast", "low", "high").collect() for rows in (before, ended + later))
    assert one == two


def cost(counts, cuts):
    ends = [0, *cuts, len(counts)]
    total = 0.0
    for a, b in itertools.pairwise(ends):
        y = sum(counts[a:b])
        total += 2 * math.log(len(counts)) - (2 * y * math.log(y / (b - a)) if y else 0)
    return total


def test_periods_are_the_best_division():
    rng = random.Random(3)
    teams = [[rng.choice([0, 0, 1, 2, 9]) for _ in range(8)] for _ in range(40)] + [[0] * 8, [3] * 8, [0, 0, 9, 0, 0, 9, 0, 0]]
    for counts, ends in zip(teams, reorganisations.steady_periods(np.array(teams))):
        cuts, start = [], ends[0]
        while start < 8:
            cuts.append(int(start))
            start = ends[start]
        every = [list(c) for n in range(8) for c in itertools.combinations(range(1, 8), n)]
        assert cuts == min(every, key=lambda c: (round(cost(counts, c), 7), len(c), c))


def test_team_weeks_match_the_chains(spark, root):
    history, log = tables.read_history(spark, f"{root}/sf0.001"), tables.read_change_log(spark, f"{root}/sf0.001")
    chains = {r["emp"]: r["chain"] for r in hierarchy.chains_of(hierarchy.parent_map(history)).collect()}
    weeks = {(r["emp"], (r["posted_dt"] - MONDAY).days // 7) for r in log.collect()
             if r["posted_dt"] and r["status"] and r["status"].upper() == "SUPERVISOR_CHANGE"}
    teams = {}
    for emp, chain in chains.items():
        for manager in chain:
            team = teams.setdefault(manager, [0] * 52)
            team[51] += 1
            for week in range(51):
                team[week] += (emp, week) in weeks
    expected = {manager: team[:51] for manager, team in teams.items() if team[51] >= 20}
    found = {r["manager"]: r["counts"] for r in reorganisations.weekly_team_changes(history, log, MONDAY, 51, 20).collect()}
    assert found == expected and any(map(any, expected.values()))


def test_a_reorganisation_is_dated(spark):
    # A made-up team of 120 in which, from the eleventh week on, ten people change supervisor every week.
    history = spark.createDataFrame([(f"E{i}", "G8", MONDAY, OPEN_DATE, "BOSS", "BOSS") for i in range(120)], HISTORY_SCHEMA)
    log = spark.createDataFrame([(f"E{i}", "G8", None, "BOSS", "Supervisor_Change", MONDAY + dt.timedelta(days=7 * week + i % 7))
                                 for week in range(10, 20) for i in range(10)], EVENT_SCHEMA)
    found = reorganisations.reorganisation_dates(history, log, MONDAY, weeks=20).collect()
    assert [tuple(r) for r in found] == [("BOSS", MONDAY + dt.timedelta(weeks=10), 0.0, 10.0)]
    assert reorganisations.reorganisation_dates(history, log, MONDAY, weeks=20, least_size=121).isEmpty()
