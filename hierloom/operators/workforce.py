"""Workforce analytics over the history: headcount, movement, careers, data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.functions.grades import grade_ordinal
from hierloom.operators.history import chosen_current_row, current_rows, history_as_of
from hierloom.operators.ordering import asc, desc
from hierloom.schema import OPEN_DATE

# Order of an employee's versions for consecutive-pair comparisons.
VERSION_ORDER = ("rpt_st_dt", "rpt_end_dt", "suprvsr", "grade", "suprvsr_hier")


def headcount_by_grade_as_of(history: DataFrame, on: dt.date) -> DataFrame:
    """Distinct employees per grade among the versions valid on ``on``."""
    return history_as_of(history, on).groupBy("grade").agg(
        F.countDistinct("emp").cast("bigint").alias("headcount")
    )


def _month_start(year_month: str) -> dt.date:
    year, month = (int(x) for x in year_month.split("-"))
    return dt.date(year, month, 1)


def monthly_headcount_trend(history: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Headcount per grade on every month end from ``first_month`` to ``last_month`` (yyyy-MM).

    Each version is expanded to the month ends it covers (at most one per
    month of the range), so no range join is needed.
    """
    lo = F.lit(_month_start(first_month))
    hi = F.lit(_month_start(last_month))
    st, end = F.col("rpt_st_dt"), F.col("rpt_end_dt")
    first_cover = F.greatest(F.trunc(st, "month"), lo)
    end_month = F.trunc(end, "month")
    last_cover = F.least(
        F.when(end == F.last_day(end), end_month).otherwise(F.add_months(end_month, -1)), hi
    )
    covered = history.where(st.isNotNull() & end.isNotNull()).select(
        "emp", "grade",
        F.when(first_cover <= last_cover,
               F.sequence(first_cover, last_cover, F.expr("INTERVAL 1 MONTH"))).alias("_months"),
    )
    return (
        covered.select("emp", "grade", F.explode("_months").alias("_m"))
        .groupBy(F.last_day("_m").alias("month_end"), "grade")
        .agg(F.countDistinct("emp").cast("bigint").alias("headcount"))
    )


def _employee_bounds(history: DataFrame) -> DataFrame:
    return history.groupBy(F.col("emp").alias("_emp")).agg(
        F.min("rpt_st_dt").alias("_first"), F.max("rpt_end_dt").alias("_last")
    )


def monthly_joiners_leavers(history: DataFrame) -> DataFrame:
    """Joins and leaves per calendar month and grade over the whole history.

    A join is a row starting on its emp's first start; a leave is a row ending
    on its emp's last end when that end is not OPEN.
    """
    bounds = _employee_bounds(history)
    rows = history.join(bounds, history["emp"].eqNullSafe(bounds["_emp"]), "left")
    joins = rows.where(F.col("rpt_st_dt") == F.col("_first")).select(
        F.trunc("rpt_st_dt", "month").alias("month"), "grade", F.lit(1).alias("j"), F.lit(0).alias("l"))
    leaves = rows.where((F.col("rpt_end_dt") == F.col("_last")) & (F.col("_last") != F.lit(OPEN_DATE))).select(
        F.trunc("rpt_end_dt", "month").alias("month"), "grade", F.lit(0).alias("j"), F.lit(1).alias("l"))
    return joins.unionByName(leaves).groupBy("month", "grade").agg(
        F.sum("j").cast("bigint").alias("joined"), F.sum("l").cast("bigint").alias("left")
    )


def attrition_rate_by_grade(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Leavers over the year to ``as_of`` relative to the mean of start and end headcount."""
    period_start = as_of - dt.timedelta(days=364)
    bounds = history.groupBy(F.col("emp").alias("_emp")).agg(F.max("rpt_end_dt").alias("_last"))
    leaver_rows = history.join(
        bounds.where(F.col("_last").between(F.lit(period_start), F.lit(as_of))),
        history["emp"].eqNullSafe(F.col("_emp")),
    ).where(F.col("rpt_end_dt") == F.col("_last"))
    leavers = leaver_rows.select("emp", "grade").distinct().groupBy("grade").agg(
        F.count(F.lit(1)).alias("n")).select("grade", F.col("n").alias("leavers"),
                                             F.lit(0).alias("hs"), F.lit(0).alias("he"))
    start = headcount_by_grade_as_of(history, as_of - dt.timedelta(days=365)).select(
        "grade", F.lit(0).alias("leavers"), F.col("headcount").alias("hs"), F.lit(0).alias("he"))
    end = headcount_by_grade_as_of(history, as_of).select(
        "grade", F.lit(0).alias("leavers"), F.lit(0).alias("hs"), F.col("headcount").alias("he"))
    combined = leavers.unionByName(start).unionByName(end).groupBy("grade").agg(
        F.sum("leavers").cast("bigint").alias("leavers"),
        F.sum("hs").cast("bigint").alias("headcount_start"),
        F.sum("he").cast("bigint").alias("headcount_end"),
    )
    denominator = (F.col("headcount_start") + F.col("headcount_end")) / F.lit(2.0)
    return combined.withColumn(
        "attrition_rate", F.when(denominator > 0, F.col("leavers") / denominator).cast("double")
    )


def _consecutive(history: DataFrame) -> DataFrame:
    """Distinct dated versions with their copies and the previous distinct version of the emp.

    ``VERSION_ORDER`` covers every column but ``emp``, so exact copies of a row
    sit next to each other and never differ; they are counted into ``_copies``
    by a partially aggregated group-by before the window, which then sees each
    distinct version once even when one emp repeats a row a great many times.

    Windows span one emp and month of start, so the rows without an emp, which
    grow with the table, are spread over its months.  The first version of a
    month follows the last one of the emp's month before.
    """
    version = F.struct("grade", "suprvsr")
    distinct = history.where(F.col("rpt_st_dt").isNotNull()).groupBy("emp", *VERSION_ORDER).agg(
        F.count(F.lit(1)).alias("_copies")).withColumn("_month", F.trunc("rpt_st_dt", "month"))
    w = Window.partitionBy("emp", "_month").orderBy(*[asc(c) for c in VERSION_ORDER])
    rows = distinct.select(
        "emp", "grade", "suprvsr", "_copies", "_month",
        F.lag(version).over(w).alias("_before"),
        F.lead(F.lit(True)).over(w).isNull().alias("_closes_month"),
    )
    carried = rows.where("_closes_month").select(
        F.col("emp").alias("_emp"),
        F.lead("_month").over(Window.partitionBy("emp").orderBy("_month")).alias("_next_month"),
        version.alias("_carried"),
    )
    follows = F.col("_before").isNull() & (F.col("_month") == F.col("_next_month"))
    previous = F.coalesce("_before", "_carried")
    return rows.join(carried, rows["emp"].eqNullSafe(carried["_emp"]) & follows, "left").select(
        "emp", "grade", "suprvsr", "_copies",
        previous["grade"].alias("_prev_grade"),
        previous["suprvsr"].alias("_prev_suprvsr"),
        previous.isNotNull().alias("_has_prev"),
    )


def _changed(current: str, previous: str) -> Column:
    """A consecutive pair differs; NULL equals NULL and differs from any value."""
    return F.col("_has_prev") & ~F.col(current).eqNullSafe(F.col(previous))


def career_moves(history: DataFrame) -> DataFrame:
    """Per emp: versions, supervisor changes and grade changes between consecutive versions."""
    pairs = _consecutive(history)
    return pairs.groupBy("emp").agg(
        F.sum("_copies").cast("bigint").alias("versions"),
        F.count_if(_changed("suprvsr", "_prev_suprvsr")).cast("bigint").alias("supervisor_changes"),
        F.count_if(_changed("grade", "_prev_grade")).cast("bigint").alias("grade_changes"),
    )


def grade_progression(history: DataFrame) -> DataFrame:
    """Counts of grade-to-grade moves between consecutive versions of every employee."""
    pairs = _consecutive(history).where(F.col("_has_prev") & ~F.col("grade").eqNullSafe(F.col("_prev_grade")))
    return pairs.groupBy(F.col("_prev_grade").alias("from_grade"), F.col("grade").alias("to_grade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("moves")
    )


def tenure_in_role(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Days current employees have spent in their present version, by grade."""
    chosen = chosen_current_row(history, [desc("rpt_st_dt"), desc("grade")])
    valid = chosen.where(F.col("rpt_st_dt").isNotNull() & (F.col("rpt_st_dt") <= F.lit(as_of)))
    days = F.datediff(F.lit(as_of), F.col("rpt_st_dt"))
    return valid.groupBy("grade").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("bigint").alias("max_days"),
    )


def rehires(history: DataFrame) -> DataFrame:
    """Resignations followed by a later version of the same emp, with the gap in days.

    The next start after a resignation is found among the emp's distinct start
    dates, so no pairs of rows are formed.
    """
    starts = history.where(F.col("rpt_st_dt").isNotNull()).select("emp", "rpt_st_dt").distinct()
    w = Window.partitionBy("emp").orderBy("rpt_st_dt")
    nxt = starts.select("emp", "rpt_st_dt", F.lead("rpt_st_dt").over(w).alias("rehired_on"))
    resignations = (
        history.where(F.col("rpt_st_dt").isNotNull() & (F.col("rpt_st_dt") == F.col("rpt_end_dt")))
        .select("emp", "rpt_st_dt").distinct()
    )
    joined = resignations.join(
        nxt.withColumnRenamed("emp", "_emp").withColumnRenamed("rpt_st_dt", "_st"),
        resignations["emp"].eqNullSafe(F.col("_emp")) & (resignations["rpt_st_dt"] == F.col("_st")),
    )
    return joined.where(F.col("rehired_on").isNotNull()).select(
        "emp",
        F.col("rpt_st_dt").alias("resigned_on"),
        "rehired_on",
        F.datediff("rehired_on", "rpt_st_dt").cast("bigint").alias("gap_days"),
    )


def history_integrity_check(history: DataFrame) -> DataFrame:
    """Per emp and issue, the rows breaking the model: several open rows, overlaps, bad dates.

    Open rows and bad dates are plain per-emp counts.  For overlaps, valid
    intervals are reduced to one row per (emp, start) with their number and
    latest end.  Intervals of one start overlap each other; a single one
    overlaps if an earlier start reaches it or the next start lies within it.
    So an emp has at most one row per calendar day in the window, whatever it
    holds, the rows without an emp included.
    """
    st, end = F.col("rpt_st_dt"), F.col("rpt_end_dt")
    counts = history.groupBy("emp").agg(
        F.count_if(end == F.lit(OPEN_DATE)).alias("_open"),
        F.count_if(end < st).alias("end_before_start"),
        F.count_if(st.isNull()).alias("null_start"),
        F.count_if(end.isNull()).alias("null_end"),
    )
    starts = history.where(st.isNotNull() & end.isNotNull() & (st <= end)).groupBy(
        "emp", F.col("rpt_st_dt").alias("_s")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("rpt_end_dt").alias("_e"))
    w = Window.partitionBy("emp").orderBy("_s")
    reached = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("_s")
    entered = F.lead("_s").over(w) <= F.col("_e")
    flagged = starts.withColumn(
        "_flag", (F.col("_rows") >= 2) | F.coalesce(reached, F.lit(False)) | F.coalesce(entered, F.lit(False)))
    overlaps = flagged.where(F.col("_flag")).groupBy(F.col("emp").alias("_emp")).agg(F.sum("_rows").alias("overlap"))
    joined = counts.join(overlaps, counts["emp"].eqNullSafe(overlaps["_emp"]), "left").select(
        "emp",
        F.when(F.col("_open") >= 2, F.col("_open")).otherwise(F.lit(0)).alias("multiple_open"),
        F.coalesce(F.col("overlap"), F.lit(0)).alias("overlap"),
        "end_before_start", "null_start", "null_end",
    )
    issues = ["multiple_open", "overlap", "end_before_start", "null_start", "null_end"]
    stacked = joined.select(
        "emp",
        F.explode(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("rows"))
                            for i in issues])).alias("_x"),
    )
    return stacked.select("emp", "_x.issue", "_x.rows").where(F.col("rows") > 0)


def span_distribution(history: DataFrame) -> DataFrame:
    """Supervisors per grade and number of distinct direct current reports."""
    cur = current_rows(history)
    direct = cur.where(F.col("suprvsr").isNotNull()).groupBy(F.col("suprvsr").alias("emp")).agg(
        F.countDistinct("emp").cast("bigint").alias("direct"))
    grades = chosen_current_row(history, [desc("rpt_st_dt"), desc("grade")]).select("emp", "grade")
    return grades.join(direct, "emp").groupBy("grade", "direct").agg(
        F.count(F.lit(1)).cast("bigint").alias("supervisors"))


def grade_inversions(history: DataFrame) -> DataFrame:
    """Current reporting lines whose supervisor holds a lower listed grade."""
    chosen = chosen_current_row(history, [desc("rpt_st_dt"), desc("grade"), asc("suprvsr")]).select(
        "emp", "grade", "suprvsr")
    sup = chosen.select(F.col("emp").alias("_sup"), F.col("grade").alias("suprvsr_grade"))
    joined = chosen.join(sup, chosen["suprvsr"] == sup["_sup"])
    return joined.where(grade_ordinal("suprvsr_grade") < grade_ordinal("grade")).select(
        "emp", "grade", "suprvsr", "suprvsr_grade")


def orphaned_supervisors(history: DataFrame) -> DataFrame:
    """Supervisor ids on current rows that have no current row of their own."""
    cur = current_rows(history)
    named = cur.where(F.col("suprvsr").isNotNull() & (F.col("suprvsr") != F.lit(""))).groupBy("suprvsr").agg(
        F.count(F.lit(1)).cast("bigint").alias("orphans"))
    current_ids = cur.where(F.col("emp").isNotNull()).select(F.col("emp").alias("suprvsr")).distinct()
    known_ids = history.where(F.col("emp").isNotNull()).select(
        F.col("emp").alias("suprvsr"), F.lit(True).alias("_known")).distinct()
    orphans = named.join(current_ids, "suprvsr", "left_anti").join(known_ids, "suprvsr", "left")
    return orphans.select(
        "suprvsr",
        F.when(F.col("_known"), F.lit("departed")).otherwise(F.lit("unknown")).alias("kind"),
        "orphans",
    )


def approx_span_quantiles(counts: DataFrame, history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per grade: supervisors and approximate 50th, 90th and 99th percentiles of total subordinates.

    Uses the mergeable quantile sketch of ``percentile_approx``; with
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    grades = chosen_current_row(history, [desc("rpt_st_dt"), desc("grade")]).select("emp", "grade")
    per_sup = counts.join(grades, "emp")
    pct = F.percentile_approx("total_reportees", [0.5, 0.9, 0.99], accuracy)
    agg = per_sup.groupBy("grade").agg(F.count(F.lit(1)).cast("bigint").alias("n"), pct.alias("_p"))
    return agg.select(
        "grade", "n",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p90"),
        F.col("_p")[2].cast("bigint").alias("p99"),
    )


def org_chart(history: DataFrame, depth: DataFrame, counts: DataFrame) -> DataFrame:
    """One line per current employee: grade, supervisor, start, levels and subordinate counts."""
    chosen = chosen_current_row(history, [desc("rpt_st_dt"), asc("suprvsr"), desc("grade")]).select(
        "emp", "grade", "suprvsr", "rpt_st_dt")
    return (
        chosen.join(depth.select("emp", "levels"), chosen["emp"].eqNullSafe(depth["emp"]), "left")
        .drop(depth["emp"])
        .join(counts, "emp", "left")
        .select(
            "emp", "grade", "suprvsr", "rpt_st_dt", "levels",
            F.coalesce(F.col("direct_reportees"), F.lit(0)).cast("bigint").alias("direct_reportees"),
            F.coalesce(F.col("total_reportees"), F.lit(0)).cast("bigint").alias("total_reportees"),
        )
    )
