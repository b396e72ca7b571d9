"""How long employees stay: a survival curve per joining grade."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention_curve(history: DataFrame, as_of: dt.date, period_days: int = 30) -> DataFrame:
    """Per joining grade and period since joining, the estimated share of employees still there.

    A Kaplan-Meier estimate: an employee whose last version ends by ``as_of`` has
    left, everyone else is only known to have stayed until then and counts as at
    risk up to that period.  Periods in which nobody of the grade left have no row.
    An employee's grade is that of the first version, the greatest if several start
    that day.  Employees without a start or an end, with an end before the first
    start, or who join after ``as_of`` are left out.
    """
    start, day = F.col("rpt_st_dt"), F.lit(as_of)
    # The greatest pair has the earliest start and, of its grades, the greatest; NULLs lose.
    first = F.max(F.struct(-F.unix_date(start), "grade"))["grade"]
    spells = history.where(F.col("emp").isNotNull()).groupBy("emp").agg(
        F.min(start).alias("_joined"), F.max("rpt_end_dt").alias("_last"), first.alias("grade"),
    ).where((F.col("_joined") <= day) & (F.col("_last") >= F.col("_joined")))
    days = F.datediff(F.least("_last", day), F.col("_joined"))
    periods = spells.groupBy("grade", F.floor(days / period_days).alias("period")).agg(
        F.count(F.lit(1)).alias("_employees"), F.count_if(F.col("_last") <= day).alias("leavers"))
    # From here on there is one row per grade and period.
    onwards = Window.partitionBy("grade").orderBy(F.col("period").desc())
    so_far = Window.partitionBy("grade").orderBy("period")
    at_risk = periods.withColumn("at_risk", F.sum("_employees").over(onwards))
    stayed = F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far)
    return at_risk.withColumn("retained", stayed).where(F.col("leavers") > 0).select(
        "grade", "period", "at_risk", "leavers", "retained")
