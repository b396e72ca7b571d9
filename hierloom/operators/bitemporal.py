"""What the history said on one day about another: versions with the days on which they were believed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.operators.events import version_end
from hierloom.operators.history import history_as_of, is_current
from hierloom.operators.lines import FIRST_DAY, lines_over_time, timelines
from hierloom.operators.ordering import asc, first_per_group
from hierloom.schema import OPEN_DATE

VERSION = ["emp", "grade", "rpt_st_dt", "rpt_end_dt", "suprvsr"]
# Longer than any text.
MAX_TEXT = 2**31 - 1


def _day(value: str | dt.date) -> Column:
    return F.lit(value).cast("date")


def _id() -> Column:
    """The emp as a key that is never NULL: '' stands for NULL, other ids follow a mark."""
    return F.coalesce(F.concat(F.lit("="), F.col("emp")), F.lit("")).alias("id")


def known_versions(history: DataFrame, events: DataFrame) -> DataFrame:
    """Every version that the sequenced merge of ``events`` ever gave, and from which to which day it did.

    On a day, the events posted up to it have been merged; ``history`` is known from the
    start (known_from NULL), and what still holds is known to the open-ended marker date.
    A version gets a new row when its end moves or when it comes back.  Each event changes
    only the versions with its own start and the one before it, so nothing is merged day
    by day.  All steps work on an employee's distinct starts, at most one per calendar day.
    """
    usable = events.where(F.col("emp").isNotNull() & F.col("effective_dt").isNotNull() & F.col("posted_dt").isNotNull())
    recorded = usable.select(
        _id(), "grade", F.col("effective_dt").alias("rpt_st_dt"), version_end(F.col("status"), F.col("effective_dt")).alias("rpt_end_dt"),
        "suprvsr", "status", F.unix_date("posted_dt").alias("day"), F.lit(False).alias("stored"))
    opening = history.select(
        _id(), *VERSION[1:], F.lit(None).cast("string").alias("status"), F.unix_date(_day(FIRST_DAY)).alias("day"), F.lit(True).alias("stored"))
    # One shuffle by employee and start serves every step from here to the joined runs.
    rows = opening.unionByName(recorded).repartition("id", "rpt_st_dt")
    # One event counts for each start and posting day, but every stored version does.
    stored = F.when(F.col("stored"), F.struct("grade", "rpt_end_dt", "suprvsr"))
    versions = first_per_group(rows.withColumn("stored", stored), ["id", "rpt_st_dt", "day", "stored"], [asc("status"), asc("suprvsr"), asc("grade")])
    later = Window.partitionBy("id", "rpt_st_dt").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    versions = versions.select(
        "id", *VERSION[1:], F.date_from_unix_date("day").alias("lo"),
        F.coalesce(F.date_from_unix_date(F.min("day").over(later) - 1), _day(OPEN_DATE)).alias("hi"))

    starts = history.select(_id(), F.col("rpt_st_dt").alias("st"), _day(FIRST_DAY).alias("known")).unionByName(
        usable.select(_id(), F.col("effective_dt").alias("st"), F.col("posted_dt").alias("known")))
    nexts = _next_starts(starts).select(F.col("id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in ("st", "next", "lo", "hi")])
    cut = versions.join(
        nexts, (F.col("id") == F.col("_id")) & (F.col("rpt_st_dt") == F.col("_st")) & (F.col("_lo") <= F.col("hi")) & (F.col("_hi") >= F.col("lo")),
        "left",
    ).select(
        "id", "grade", "rpt_st_dt",
        # least skips the NULL of a version that nothing follows, but a missing end stays missing in a row without a start.
        F.when(F.col("rpt_st_dt").isNull(), F.col("rpt_end_dt")).otherwise(F.least("rpt_end_dt", F.date_sub("_next", 1))).alias("rpt_end_dt"),
        "suprvsr", F.greatest("lo", "_lo").alias("lo"), F.least("hi", "_hi").alias("hi"))
    return _joined_runs(cut)


def _next_starts(starts: DataFrame) -> DataFrame:
    """(id, st, next, lo, hi): the employee's next start after each start, by the days on which it was the next known one.

    ``starts`` has id, st and a day on which the start was known.  Both are calendar days, so
    an employee's distinct pairs fit in one row; a later start counts from the day it is
    known until a nearer one is.  Starts that nothing ever follows have no row.
    """
    every = starts.where(F.col("st").isNotNull()).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("st", "known"))).alias("days"))
    # Each start with the first day on which it was known.
    first = every.select("id", F.filter("days", lambda day, i: ~day["st"].eqNullSafe(F.get("days", i - 1)["st"])).alias("starts"))

    def add(found: Column, start: Column) -> Column:
        nearer = F.get(found, F.size(found) - 1)["lo"]
        farther = F.array_append(found, F.struct(start["st"].alias("next"), start["known"].alias("lo")))
        return F.when(nearer.isNull() | (start["known"] < nearer), farther).otherwise(found)

    nothing = F.array().cast("array<struct<next:date,lo:date>>")
    followed = F.transform("starts", lambda start, i: F.struct(
        start["st"].alias("st"), F.aggregate(F.slice("starts", i + 2, F.size("starts")), nothing, add).alias("nexts")))
    # A start is shuffled to its versions in one row, and only there gets a row for each next start.
    sent = first.select("id", F.explode(followed).alias("start")).select("id", "start.*").where(F.size("nexts") > 0).repartition("id", "st")
    # Before any later start was known, nothing followed.
    none = F.struct(F.lit(None).cast("date").alias("next"), _day(FIRST_DAY).alias("lo"))
    until = F.transform(F.array_append("nexts", none), lambda n, i: F.struct(
        n["next"].alias("next"), n["lo"].alias("lo"), F.coalesce(F.date_sub(F.get("nexts", i - 1)["lo"], 1), _day(OPEN_DATE)).alias("hi")))
    return sent.select("id", "st", F.explode(until).alias("n")).select("id", "st", "n.next", "n.lo", "n.hi").where(F.col("lo") <= F.col("hi"))


def _joined_runs(pieces: DataFrame) -> DataFrame:
    """One row per version and unbroken run of days from its pieces, which may touch or overlap."""
    version = ["id", *VERSION[1:]]
    in_order = Window.partitionBy(*version).orderBy("lo", "hi")
    reached = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new_run = F.coalesce(F.datediff("lo", reached) > 1, F.lit(True)).cast("int")
    numbered = pieces.withColumn("_new", new_run).withColumn("_run", F.sum("_new").over(in_order))
    emp = F.when(F.col("id") != "", F.substring("id", 2, MAX_TEXT)).alias("emp")
    return numbered.groupBy(*version, "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("known_to")).select(
        emp, *VERSION[1:], F.when(F.col("lo") > _day(FIRST_DAY), F.col("lo")).alias("known_from"), "known_to")


def versions_known_on(known: DataFrame, known_on: dt.date, valid_on: dt.date) -> DataFrame:
    """The versions that were on ``known_on`` believed to be valid on ``valid_on``, from the table of ``known_versions``."""
    believed = (F.coalesce("known_from", _day(FIRST_DAY)) <= F.lit(known_on)) & (F.col("known_to") >= F.lit(known_on))
    return history_as_of(known.where(believed), valid_on).select(*VERSION)


def daily_paths(history: DataFrame, events: DataFrame) -> DataFrame:
    """(emp, day, path): the rebuilt supervisor path of every employee, from each day on which it became another.

    The first row of an employee tells the path before any event.  On a day, the events
    posted up to it have been merged and all current paths rebuilt.  The path is NULL while
    the employee has no current row.  Changes reach all levels below a moved manager, yet
    employees whose line does not change are walked once, not once a day.
    """
    st, sup = F.col("rpt_st_dt"), F.col("suprvsr")
    current = known_versions(history, events).where(is_current() & F.col("emp").isNotNull()).select(
        F.col("emp").alias("id"), F.coalesce("known_from", _day(FIRST_DAY)).alias("lo"), F.col("known_to").alias("hi"),
        F.struct(st.isNull().alias("undated"), (-F.unix_date(st)).alias("age"), sup.isNull().alias("none"), sup.alias("sup")).alias("choice"))
    periods = timelines(current)
    lines = lines_over_time(periods).select("emp", F.col("lo").alias("day"), F.array_join("chain", "-").alias("path"))
    absent = periods.where(~F.col("employed")).select(F.col("id").alias("emp"), F.col("lo").alias("day"), F.lit(None).cast("string").alias("path"))
    every = lines.unionByName(absent)
    in_time = Window.partitionBy("emp").orderBy("day")
    earlier = every.withColumn("_first", F.row_number().over(in_time) == 1).withColumn("_earlier", F.lag("path").over(in_time))
    return earlier.where(F.col("_first") | ~F.col("path").eqNullSafe(F.col("_earlier"))).select("emp", "day", "path")


def path_updates(paths: DataFrame) -> DataFrame:
    """(posted_dt, emp, old_path, new_path) of the paths that each day altered, from ``daily_paths``."""
    in_time = Window.partitionBy("emp").orderBy("day")
    return paths.withColumn("old_path", F.lag("path").over(in_time)).where(F.col("day") > _day(FIRST_DAY)).select(
        F.col("day").alias("posted_dt"), "emp", "old_path", F.col("path").alias("new_path"))
