"""Operators over the change-event log: posting window, latest events, profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.operators.ordering import asc, desc, first_per_group
from hierloom.schema import EVENT_COLUMNS, OPEN_DATE, RESIGNED

# Days before the run date that a run picks up: postings from as_of-14 to as_of-1.
POSTING_WINDOW_DAYS = 14
# Binary logarithm of a sketch's registers: estimates are within 2.5 % in nearly all cases.
SKETCH_SIZE = 14


def latest_event_order() -> list[Column]:
    return [desc("posted_dt"), desc("effective_dt"), asc("status"), asc("suprvsr"), asc("grade")]


def posting_window(events: DataFrame, as_of: dt.date, days: int = POSTING_WINDOW_DAYS) -> DataFrame:
    """Events recorded in the ``days`` days before ``as_of``; effective dates are not tested."""
    lo = as_of - dt.timedelta(days=days)
    hi = as_of - dt.timedelta(days=1)
    return events.where(F.col("posted_dt").between(F.lit(lo), F.lit(hi)))


def latest_events(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Each employee's most recently posted event within the posting window."""
    return first_per_group(posting_window(events, as_of), ["emp"], latest_event_order()).select(*EVENT_COLUMNS)


def is_resignation(status: Column) -> Column:
    """Upper-cased status equals exactly RESIGNED ('resigned' counts, ' RESIGNED' does not)."""
    return F.upper(status) == F.lit(RESIGNED)


def version_end(status: Column, effective_dt: Column) -> Column:
    """End of a version made from an event: its start for a resignation, else OPEN."""
    return F.when(is_resignation(status), effective_dt).otherwise(F.lit(OPEN_DATE))


def open_versions(events: DataFrame, as_of: dt.date) -> DataFrame:
    """One new version per windowed event, open-ended unless it is a resignation."""
    return posting_window(events, as_of).select(
        "emp",
        "grade",
        F.col("effective_dt").alias("rpt_st_dt"),
        version_end(F.col("status"), F.col("effective_dt")).alias("rpt_end_dt"),
        "suprvsr",
    )


def dedupe_change_log(events: DataFrame) -> DataFrame:
    """Collapse rows repeated by retried appends, counting the copies (NULLs equal).

    Nearly all rows differ, so a task that counts them holds as many as it reads.  They are
    dealt out evenly first: else that would be all rows of a file's block, which are many.
    """
    dealt = events.withColumn("_row", F.monotonically_increasing_id()).hint("rebalance", "_row")
    return dealt.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def daily_change_volume(events: DataFrame) -> DataFrame:
    """Events and distinct employees per posting day and exact status."""
    return events.groupBy("posted_dt", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.countDistinct("emp").cast("bigint").alias("employees"),
    )


def event_lag_profile(events: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per posting day: all events, back-dated, future-dated and undated ones."""
    eff, posted = F.col("effective_dt"), F.col("posted_dt")
    return events.groupBy("posted_dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(eff < F.date_sub(posted, lag_days)).cast("bigint").alias("backdated"),
        F.count_if(eff > posted).cast("bigint").alias("future_dated"),
        F.count_if(eff.isNull()).cast("bigint").alias("undated"),
    )


def approx_weekly_changed_employees(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per Monday-started posting week: a HyperLogLog estimate of distinct employees and the exact event count."""
    return (
        events.where(F.col("posted_dt").isNotNull())
        .groupBy(F.date_trunc("week", F.col("posted_dt")).cast("date").alias("week_start"))
        .agg(
            F.approx_count_distinct("emp", relative_sd).cast("double").alias("estimated_employees"),
            F.count(F.lit(1)).cast("bigint").alias("events"),
        )
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """(posted_dt, employees): a small sketch of the distinct employees with a change posted on each day.

    Sketches of a day are made from that day's rows alone, so a new day leaves the others as they are.
    """
    return events.where(F.col("posted_dt").isNotNull()).groupBy("posted_dt").agg(
        F.hll_sketch_agg("emp", SKETCH_SIZE).alias("employees"))


def changed_employees_in_ranges(sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimated distinct employees over the last ``span`` days up to every day of ``daily_sketches``, for each span."""
    span = F.explode(F.array(*map(F.lit, spans)))
    reached = sketches.select("posted_dt", "employees", span.alias("span")).select(
        "employees", "span", F.explode(F.sequence("posted_dt", F.date_add("posted_dt", F.col("span") - 1))).alias("last_day"))
    return reached.join(sketches.select(F.col("posted_dt").alias("last_day")), "last_day", "left_semi").groupBy("last_day", "span").agg(
        F.hll_sketch_estimate(F.hll_union_agg("employees")).cast("double").alias("estimated_employees")).select(
        F.date_sub("last_day", F.col("span") - 1).alias("first_day"), "last_day", "estimated_employees")
