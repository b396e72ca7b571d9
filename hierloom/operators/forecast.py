"""Headcount per grade in the coming months."""

from __future__ import annotations

import calendar
import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.schema import GRADES

# Monthly changes that a forecast learns from.
MONTHS_LEARNT = 12
# Quantile of Student's distribution with 11 degrees of freedom that leaves a tenth on either side.
TENTH = 1.363


def month_end(day: dt.date, months: int = 0) -> dt.date:
    """The last day of the month that lies ``months`` after that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def _earlier(day: dt.date, months: int) -> dt.date:
    end = month_end(day, -months)
    return end if day == month_end(day) else end.replace(day=min(day.day, end.day))


def headcounts_on(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """One row per listed grade and a column per day (named by ISO date) with the employees in the grade that day.

    An employee is reduced to one row per grade before the shuffle, however many days are asked for.
    """
    held = history.where(F.col("emp").isNotNull()).groupBy("emp", "grade").agg(
        *[F.coalesce(F.bool_or(F.lit(d).between(F.col("rpt_st_dt"), F.col("rpt_end_dt"))), F.lit(False)).alias(str(d)) for d in days])
    counts = held.groupBy("grade").agg(*[F.count_if(F.col(str(d))).alias(str(d)) for d in days])
    listed = history.sparkSession.createDataFrame([(g,) for g in GRADES], "grade string")
    return listed.join(counts, "grade", "left").na.fill(0)


def _outlook(origin: dt.date, target: dt.date) -> list[Column]:
    """Forecast and 80 % range for ``target`` from the headcounts on ``origin`` and the same day of earlier months.

    The headcount drifts by its mean monthly change.  The range widens with the months
    ahead and with the doubt about the mean; one further change by one employee is taken as
    seen, so that a grade that never changed isn't taken for unchangeable.
    """
    level = [F.col(str(_earlier(origin, n))) for n in range(MONTHS_LEARNT + 1)]
    drift = (level[0] - level[-1]) / MONTHS_LEARNT
    squares = [F.pow(later - earlier - drift, 2) for later, earlier in zip(level, level[1:])]
    variance = (functools.reduce(operator.add, squares) + 1) / (MONTHS_LEARNT - 1)
    ahead = (target.year - origin.year) * 12 + target.month - origin.month + (target.day - origin.day) / 31
    if origin == month_end(origin):
        ahead = (target.year - origin.year) * 12 + target.month - origin.month
    expected = F.greatest(F.lit(0.0), level[0] + drift * ahead)
    margin = TENTH * F.sqrt(variance * (ahead + ahead ** 2 / MONTHS_LEARNT))
    return [expected.alias("forecast"), F.greatest(F.lit(0.0), F.floor(expected - margin).cast("double")).alias("low"),
            F.ceil(expected + margin).cast("double").alias("high")]


def grade_mix_forecast(history: DataFrame, as_of: dt.date, ahead: int = 6, held_out: int = 3) -> DataFrame:
    """Headcount forecasts per grade for ``ahead`` month ends after ``as_of`` and, as a test, the last ``held_out`` before.

    The held-out months are forecast from the month end before them, so their
    ``headcount`` shows how far the forecasts can be trusted.
    """
    last = as_of if as_of == month_end(as_of) else month_end(as_of, -1)
    tested = [month_end(last, -n) for n in reversed(range(held_out))]
    origins = {day: month_end(last, -held_out) for day in tested} | {month_end(last, n): as_of for n in range(1, ahead + 1)}
    learnt = {_earlier(origin, n) for origin in origins.values() for n in range(MONTHS_LEARNT + 1)}
    counts = headcounts_on(history, sorted(learnt | set(tested)))
    months = [F.struct(F.lit(day).alias("month_end"), F.lit(day in tested).alias("is_held_out"),
                       (F.col(str(day)) if day in tested else F.lit(None)).cast("bigint").alias("headcount"), *_outlook(origin, day))
              for day, origin in origins.items()]
    return counts.select("grade", F.inline(F.array(*months)))
