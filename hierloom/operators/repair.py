"""Mending the history: damaged rows, and changes that came too late for their run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.functions.grades import grade_ordinal
from hierloom.operators.hierarchy import rebuild_paths
from hierloom.operators.history import sequence_versions, winning_events
from hierloom.operators.lineage import materialise
from hierloom.operators.ordering import asc, desc, first_per_group
from hierloom.operators.records import decode_events
from hierloom.schema import EVENT_COLUMNS, HISTORY_COLUMNS, MAX_ID_LENGTH, OPEN_DATE

RUN_EVERY_DAYS = 14


def standardised(history: DataFrame) -> DataFrame:
    """The history with trimmed, upper-case ids and grades, unlisted grades as NULL.

    Adds reason, what makes a row unusable ('' if nothing does), and original, the row as it was.
    """
    clean = {name: F.upper(F.trim(name)) for name in ("emp", "suprvsr", "grade")}
    rows = history.select(F.struct(*HISTORY_COLUMNS).alias("original"), *HISTORY_COLUMNS).withColumns(clean)
    emp = F.col("emp")
    reason = (
        F.when(emp.isNull() | (emp == ""), "no emp")
        .when(F.char_length(emp) > MAX_ID_LENGTH, "emp too long")
        .when(F.char_length("suprvsr") > MAX_ID_LENGTH, "suprvsr too long")
        .when(F.col("rpt_st_dt").isNull(), "no start")
        .otherwise("")
    )
    return rows.withColumns({"grade": F.when(grade_ordinal("grade").isNotNull(), F.col("grade")), "reason": reason})


def repair_history(rows: DataFrame) -> DataFrame:
    """One version per (emp, start) from ``standardised`` rows, without overlaps and with rebuilt current paths.

    Of several rows a resignation wins, then the latest end.  A missing end, or
    one before the start, becomes open.  Unusable rows are left out.
    """
    start, end = F.col("rpt_st_dt"), F.col("rpt_end_dt")
    order = [end.eqNullSafe(start).desc(), desc("rpt_end_dt"), asc("suprvsr"), asc("grade"), asc("suprvsr_hier")]
    chosen = first_per_group(rows.where(F.col("reason") == "").select(*HISTORY_COLUMNS), ["emp", "rpt_st_dt"], order)
    dated = chosen.withColumn("rpt_end_dt", F.when(end >= start, end).otherwise(F.lit(OPEN_DATE)))
    return rebuild_paths(materialise(sequence_versions(dated))).select(*HISTORY_COLUMNS)


def missed_changes(records: DataFrame, first_run: dt.date) -> DataFrame:
    """Winning events that reached the topic only after the run that was due to merge them.

    Runs start at midnight UTC on ``first_run`` and every fortnight before and
    after it; an event is due at the first one after its posting day.  It
    arrived with the earliest record of the same values, so a late retry of a
    punctual message is not late.  Adds arrived and due_run.
    """
    complete = F.col("emp").isNotNull() & F.col("effective_dt").isNotNull() & F.col("posted_dt").isNotNull()
    events = decode_events(records, keep=("timestamp",)).where(complete)
    arrivals = events.groupBy(*EVENT_COLUMNS).agg(F.min("timestamp").alias("arrived"))
    fortnights = F.floor(F.datediff("posted_dt", F.lit(first_run)) / RUN_EVERY_DAYS) + 1
    due = F.date_add(F.lit(first_run), (fortnights * RUN_EVERY_DAYS).cast("int"))
    winners = winning_events(arrivals).withColumn("due_run", due)
    midnight = F.unix_date("due_run").cast("bigint") * 86_400_000_000
    return winners.where(F.unix_micros("arrived") >= midnight).select(*EVENT_COLUMNS, "arrived", "due_run")
