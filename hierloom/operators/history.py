"""Operators over the effective-dated history: selections and the two merges.

The coded merge reproduces the original job (it moves the end of every
version of a changed employee and inserts one version per event).  The
sequenced merge is the documented behaviour: one version per (employee,
start), each ending the day before the next begins, so a re-run changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.operators.events import latest_events, posting_window, version_end
from hierloom.operators.lineage import broadcast_within, materialise
from hierloom.operators.ordering import asc, desc, first_per_group
from hierloom.schema import HISTORY_COLUMNS, OPEN_DATE


def is_current(end: Column | None = None) -> Column:
    """A version is current when its end is the OPEN marker date."""
    return (F.col("rpt_end_dt") if end is None else end) == F.lit(OPEN_DATE)


def current_rows(history: DataFrame) -> DataFrame:
    """Current versions; future starts and several current rows per employee are kept."""
    return history.where(is_current())


def history_as_of(history: DataFrame, on: dt.date) -> DataFrame:
    """Versions valid on ``on``, both ends inclusive; NULL starts or ends are excluded."""
    day = F.lit(on)
    return history.where((F.col("rpt_st_dt") <= day) & (F.col("rpt_end_dt") >= day))


def reporting_edges(history: DataFrame) -> DataFrame:
    """Distinct (emp, suprvsr) pairs of current rows; NULL and '' supervisors kept."""
    return current_rows(history).select("emp", "suprvsr").distinct()


def distinct_supervisors(history: DataFrame) -> DataFrame:
    """Every non-NULL id ever named as a supervisor, '' included."""
    return history.where(F.col("suprvsr").isNotNull()).select("suprvsr").distinct()


def employee_span(history: DataFrame) -> DataFrame:
    """First start, last end and number of versions per employee."""
    return history.groupBy("emp").agg(
        F.min("rpt_st_dt").alias("first_start"),
        F.max("rpt_end_dt").alias("last_end"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )


def latest_version(history: DataFrame) -> DataFrame:
    """Each employee's latest-ending version (a NULL end counts as latest)."""
    order = [
        F.col("rpt_end_dt").desc_nulls_first(),
        desc("rpt_st_dt"),
        asc("suprvsr_hier"),
        asc("suprvsr"),
        asc("grade"),
    ]
    return first_per_group(history, ["emp"], order).select(*HISTORY_COLUMNS)


def chosen_current_row(history: DataFrame, order: list[Column]) -> DataFrame:
    """One current row per employee, the first in ``order``."""
    return first_per_group(current_rows(history), ["emp"], order)


def close_versions(history: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """End every version of each changed employee the day before its latest windowed change.

    Closed versions move too, even when that makes them end before they start.
    """
    closing = (
        latest_events(events, as_of)
        .where(F.col("emp").isNotNull() & F.col("effective_dt").isNotNull())
        .select(F.col("emp").alias("_emp"), F.date_sub("effective_dt", 1).alias("_close"))
    )
    joined = history.join(closing, history["emp"] == closing["_emp"], "left")
    return joined.select(
        "emp", "grade", "rpt_st_dt",
        F.coalesce(F.col("_close"), F.col("rpt_end_dt")).alias("rpt_end_dt"),
        "suprvsr", "suprvsr_hier",
    )


def with_supervisor_path(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Add suprvsr_hier = suprvsr, '-', the path of the supervisor's latest stored version.

    An unknown supervisor gives its bare id; trailing dashes are removed, so
    a NULL or '' supervisor gives ''.  The history is reduced to the
    supervisors that ``versions`` name before their latest versions are ranked.
    """
    named = materialise(versions.where(F.col("suprvsr").isNotNull()).select(F.col("suprvsr").alias("emp")).distinct())
    reference = latest_version(history.join(broadcast_within(named), "emp", "left_semi")).select(
        F.col("emp").alias("_ref_emp"), F.col("suprvsr_hier").alias("_ref_path")
    )
    joined = versions.join(reference, versions["suprvsr"] == reference["_ref_emp"], "left")
    path = F.concat(F.coalesce(F.col("suprvsr"), F.lit("")), F.lit("-"), F.coalesce(F.col("_ref_path"), F.lit("")))
    return joined.withColumn("suprvsr_hier", F.regexp_replace(path, "-+$", "")).drop("_ref_emp", "_ref_path")


def supervisor_path(history: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """The windowed events as new versions with their supervisor paths."""
    versions = posting_window(events, as_of).select(
        "emp",
        "grade",
        F.col("effective_dt").alias("rpt_st_dt"),
        version_end(F.col("status"), F.col("effective_dt")).alias("rpt_end_dt"),
        "suprvsr",
    )
    return with_supervisor_path(versions, history).select(*HISTORY_COLUMNS)


def merge_history_as_coded(history: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """The next history as the original job builds it: closed versions plus new ones, distinct."""
    closed = close_versions(history, events, as_of).select(*HISTORY_COLUMNS)
    opened = supervisor_path(history, events, as_of)
    return closed.unionByName(opened).distinct()


def winning_events(events: DataFrame) -> DataFrame:
    """One event per exact (emp, effective_dt): the latest posted, then status, suprvsr, grade."""
    dated = events.where(F.col("emp").isNotNull() & F.col("effective_dt").isNotNull())
    order = [desc("posted_dt"), asc("status"), asc("suprvsr"), asc("grade")]
    return first_per_group(dated, ["emp", "effective_dt"], order)


def sequence_versions(history: DataFrame) -> DataFrame:
    """End each dated version no later than the day before the employee's next greater start.

    The next start is found among an employee's distinct starts, at most one per calendar
    day, so even an employee with a third of all rows gives a small array.  Only starts
    with a next one are sent to the history.  Rows with a NULL start are unchanged.
    """
    starts = history.where(F.col("rpt_st_dt").isNotNull()).groupBy("emp").agg(F.sort_array(F.collect_set("rpt_st_dt")).alias("starts"))
    followed = F.transform("starts", lambda start, i: F.struct(start.alias("_st"), F.get("starts", i + 1).alias("_next")))
    nxt = starts.select(F.col("emp").alias("_emp"), F.inline(followed)).where(F.col("_next").isNotNull())
    joined = history.join(
        nxt, history["emp"].eqNullSafe(nxt["_emp"]) & (history["rpt_st_dt"] == nxt["_st"]), "left"
    )
    end = F.least(F.col("rpt_end_dt"), F.date_sub(F.col("_next"), 1))
    return joined.select(
        "emp", "grade", "rpt_st_dt",
        F.when(F.col("rpt_st_dt").isNull(), F.col("rpt_end_dt")).otherwise(end).alias("rpt_end_dt"),
        "suprvsr", "suprvsr_hier",
    )


def apply_versions(history: DataFrame, events: DataFrame, in_sequence: bool = False) -> DataFrame:
    """Merge already-selected events into the history, the sequenced way.

    Each winning event replaces all stored versions with the same emp and
    start; it keeps the least stored path among replaced rows with the same
    supervisor, otherwise it takes a path built from the stored history.  The
    new versions are bounded by the events, not the history: they are
    materialised and, within a row limit, broadcast to the history's joins.

    Say ``in_sequence`` if ``history`` itself comes from such a merge: then only the
    employees with new versions are put in sequence again, and all other rows pass
    without a shuffle.
    """
    win = materialise(winning_events(events).select(
        "emp", "grade",
        F.col("effective_dt").alias("rpt_st_dt"),
        version_end(F.col("status"), F.col("effective_dt")).alias("rpt_end_dt"),
        "suprvsr",
    ))
    new = with_supervisor_path(win, history)
    replaced_paths = (
        history.alias("h")
        .join(
            broadcast_within(win.select("emp", "rpt_st_dt", "suprvsr")).alias("n"),
            (F.col("h.emp") == F.col("n.emp"))
            & (F.col("h.rpt_st_dt") == F.col("n.rpt_st_dt"))
            & (F.col("h.suprvsr") == F.col("n.suprvsr")),
            "inner",
        )
        .groupBy(F.col("h.emp").alias("_emp"), F.col("h.rpt_st_dt").alias("_st"))
        .agg(F.min("h.suprvsr_hier").alias("_kept_path"))
    )
    new = materialise(
        new.join(replaced_paths, (new["emp"] == F.col("_emp")) & (new["rpt_st_dt"] == F.col("_st")), "left")
        .withColumn("suprvsr_hier", F.coalesce(F.col("_kept_path"), F.col("suprvsr_hier")))
        .select(*HISTORY_COLUMNS)
    )
    replaced = broadcast_within(new.select("emp", "rpt_st_dt"))
    if not in_sequence:
        kept = history.join(replaced, ["emp", "rpt_st_dt"], "left_anti").select(*HISTORY_COLUMNS)
        return sequence_versions(kept.unionByName(new))
    changed = broadcast_within(new.select("emp").distinct())
    kept = history.join(changed, "emp", "left_semi").join(replaced, ["emp", "rpt_st_dt"], "left_anti").select(*HISTORY_COLUMNS)
    others = history.join(changed, "emp", "left_anti").select(*HISTORY_COLUMNS)
    return sequence_versions(kept.unionByName(new)).unionByName(others)


def merge_history_sequenced(history: DataFrame, events: DataFrame, as_of: dt.date, in_sequence: bool = False) -> DataFrame:
    """The next history as documented: versions follow one another without overlap; idempotent.

    ``in_sequence`` is that of ``apply_versions``.
    """
    return apply_versions(history, posting_window(events, as_of), in_sequence)


def merge_diff(coded: DataFrame, sequenced: DataFrame) -> DataFrame:
    """Rows in exactly one of two merged histories, tagged by side (NULLs compare equal).

    Both sides go through one group-by, so each merge is computed once.
    """
    both = coded.select(*HISTORY_COLUMNS, F.lit("coded_only").alias("side")).unionByName(
        sequenced.select(*HISTORY_COLUMNS, F.lit("sequenced_only").alias("side")))
    sides = both.groupBy(*HISTORY_COLUMNS).agg(F.min("side").alias("side"), F.max("side").alias("_other"))
    return sides.where(F.col("side") == F.col("_other")).select("side", *HISTORY_COLUMNS)
