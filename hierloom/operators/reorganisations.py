"""Weeks in which the rate of supervisor changes in a large team shifted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.operators.hierarchy import chains_of, parent_map

SUPERVISOR_CHANGE = "SUPERVISOR_CHANGE"


def weekly_team_changes(history: DataFrame, events: DataFrame, first_week: dt.date, weeks: int, least_size: int) -> DataFrame:
    """(manager, counts): per team of ``least_size`` or more, how many members changed supervisor in each week.

    A team is everyone below a manager at any level.  A member's weeks travel with the
    member's chain, and each team is counted in one aggregate; week -1 counts its members.
    """
    week = F.floor(F.datediff("posted_dt", F.lit(first_week)) / 7).cast("int")
    changed = events.where(F.upper("status") == SUPERVISOR_CHANGE).select("emp", week.alias("week")).where(
        F.col("week").between(0, weeks - 1)).groupBy("emp").agg(F.collect_set("week").alias("weeks"))
    members = chains_of(parent_map(history)).where(F.col("emp").isNotNull()).join(changed, "emp", "left")
    member_weeks = F.array_append(F.coalesce("weeks", F.array().cast("array<int>")), F.lit(-1))
    counts = members.select(F.explode("chain").alias("manager"), member_weeks.alias("weeks")).select(
        "manager", F.explode("weeks").alias("week")).groupBy("manager", "week").agg(F.count(F.lit(1)).alias("n"))
    teams = counts.groupBy("manager").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("n"))
    every_week = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.col("n")[w], F.lit(0)))
    return teams.where(F.col("n")[F.lit(-1)] >= least_size).select("manager", every_week.alias("counts"))


def steady_periods(counts: np.ndarray) -> np.ndarray:
    """Per row of weekly counts, the end of the steady period that begins in each week.

    Following the ends from week 0 gives the division into periods with the least
    sum of 2 ln(weeks) - 2 Y ln(Y / k) over periods of k weeks with Y changes.  Of
    equal sums the fewest periods win, then the earliest starts.
    """
    teams, weeks = counts.shape
    before = np.concatenate([np.zeros((teams, 1)), counts.cumsum(axis=1)], axis=1)
    cost, periods = np.zeros((teams, weeks + 1)), np.zeros((teams, weeks + 1), int)
    ends = np.zeros((teams, weeks), int)
    every = np.arange(teams)
    for start in reversed(range(weeks)):
        total = before[:, start + 1:] - before[:, [start]]
        length = np.arange(1, weeks - start + 1)
        sums = 2 * np.log(weeks) - 2 * total * np.log(np.where(total > 0, total / length, 1)) + cost[:, start + 1:]
        least = sums.min(axis=1, keepdims=True)
        # Sums that differ only by rounding are equal.
        equal = sums <= least + 1e-9 + 1e-13 * np.abs(least)
        best = np.where(equal, periods[:, start + 1:], weeks + 1).argmin(axis=1)
        ends[:, start] = start + 1 + best
        cost[:, start] = sums[every, best]
        periods[:, start] = periods[every, ends[:, start]] + 1
    return ends


def reorganisation_dates(history: DataFrame, events: DataFrame, first_week: dt.date, weeks: int = 51, least_size: int = 100) -> DataFrame:
    """(manager, week_start, rate_before, rate_after): when a large team's weekly rate of supervisor changes shifted."""
    def shifts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            if len(batch):
                counts = np.stack(batch["counts"].to_numpy())
                for manager, weekly, ends in zip(batch["manager"], counts, steady_periods(counts)):
                    start, previous = 0, None
                    while start < weeks:
                        rate = float(weekly[start:ends[start]].mean())
                        if previous is not None:
                            found.append((manager, first_week + dt.timedelta(weeks=start), previous, rate))
                        start, previous = int(ends[start]), rate
            yield pd.DataFrame(found, columns=["manager", "week_start", "rate_before", "rate_after"])

    return weekly_team_changes(history, events, first_week, weeks, least_size).mapInPandas(
        shifts, "manager string, week_start date, rate_before double, rate_after double")
