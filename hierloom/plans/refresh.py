"""The scheduled refresh and the jobs around it.

``refresh_run`` merges a run's events into the history, publishes the new
history as a snapshot and writes the four reports computed from exactly that
published snapshot.  ``biweekly_backfill`` replays the refresh over a range of
run dates, each merging onto the previous run's published history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.functions.checks import violation_codes
from hierloom.operators import reports
from hierloom.operators.bitemporal import daily_paths, known_versions, path_updates
from hierloom.operators.events import changed_employees_in_ranges, daily_sketches, posting_window
from hierloom.operators.history import apply_versions, current_rows, merge_history_as_coded, merge_history_sequenced
from hierloom.operators.lineage import broadcast_within, materialise
from hierloom.operators.lines import FIRST_DAY
from hierloom.operators.ordering import first_per_group, number_within_groups
from hierloom.operators.pseudonyms import assign_pseudonyms, check_no_real_id, ids_in, pseudonymised
from hierloom.operators.records import offset_ranges, skipped_events, skipped_records
from hierloom.operators.repair import missed_changes, repair_history, standardised
from hierloom.schema import EVENT_COLUMNS, EVENT_SCHEMA, HISTORY_COLUMNS, HISTORY_SCHEMA
from hierloom.sources import snapshots

MERGES: dict[str, Callable[[DataFrame, DataFrame, dt.date], DataFrame]] = {
    "sequenced": merge_history_sequenced,
    "coded": merge_history_as_coded,
}


def coded_reports(history: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Reports A-D as the original job computes them."""
    return {
        "ranking": reports.supervisor_ranking(history),
        "span": reports.span_of_control(history),
        "eligible": reports.eligible_without_reports(history),
        "movement": reports.joiners_leavers(history, as_of),
    }


def refresh_run(history: DataFrame, events: DataFrame, as_of: dt.date, store: str,
                merge: str = "sequenced") -> DataFrame:
    """Merge, publish the new history under ``store``/history, then write reports A-D.

    Returns the published history as a reader sees it.
    """
    merged = MERGES[merge](history, events, as_of).select(*HISTORY_COLUMNS)
    spark = history.sparkSession
    snapshots.publish(merged, f"{store}/history")
    published = snapshots.read_published(spark, f"{store}/history", HISTORY_SCHEMA)
    for name, report in coded_reports(published, as_of).items():
        report.write.mode("overwrite").parquet(
            f"{store}/reports/{name}/as_of={as_of.isoformat()}")
    return published


def run_dates(start: dt.date, end: dt.date, every_days: int = 14) -> list[dt.date]:
    out, day = [], start
    while day <= end:
        out.append(day)
        day += dt.timedelta(days=every_days)
    return out


# Bits for the day in a number that holds an id and a run date; every date up to the year 9999 fits.
DAY_BITS = 22


def coded_reports_by_run(histories: DataFrame) -> dict[str, DataFrame]:
    """Reports A-D of many histories at once, with the run date ``as_of`` beside every row.

    Ids and grades carry their run date, so rows of different runs never meet.  An id
    and its run date are one number, in the order of the ids, so all joins and walks
    shuffle and sort numbers instead of texts.
    """
    texts = histories.select(F.col("emp").alias("id")).unionByName(histories.select(F.col("suprvsr").alias("id")))
    ids = texts.where(F.col("id").isNotNull()).distinct().withColumn("all", F.lit(True))
    ids = broadcast_within(materialise(number_within_groups(ids, "all", [F.col("id")], "no").select("id", "no")))

    first_day = F.lit(FIRST_DAY).cast("date")

    def of_run(name: str) -> Column:
        return (F.shiftleft(name, DAY_BITS) + F.datediff("as_of", first_day)).alias(name)

    def named(report: DataFrame) -> DataFrame:
        """``report`` with the texts of its ids again."""
        numbered = report.withColumn("no", F.shiftright("emp", DAY_BITS)).drop("emp")
        return numbered.join(ids.withColumnRenamed("id", "emp"), "no", "left")

    rows = histories.select("as_of", "emp", "grade", "rpt_st_dt", "rpt_end_dt", "suprvsr")
    for name in ("emp", "suprvsr"):
        rows = rows.withColumnRenamed(name, "id").join(ids.withColumnRenamed("no", name), "id", "left").drop("id")
    rows = materialise(rows.select(
        of_run("emp"), F.struct("as_of", F.col("grade").alias("value")).alias("grade"), "rpt_st_dt", "rpt_end_dt", of_run("suprvsr"), "as_of"))
    grade = [F.col("grade.as_of").alias("as_of"), F.col("grade.value").alias("grade")]
    plain = rows.withColumn("grade", F.col("grade.value"))
    day = F.date_add(first_day, F.col("emp").bitwiseAND(2**DAY_BITS - 1).cast("int")).alias("as_of")
    return {
        "ranking": named(reports.ranked_supervisors(rows)).select("emp", *grade, "count", "rank"),
        "span": reports.span_over(current_rows(rows)).select(*grade, "avg_dir_reportees", "avg_total_reportees"),
        "eligible": named(reports.eligible_without_reports(plain).select(day, "emp", "grade")).select("as_of", "emp", "grade"),
        "movement": reports.joiners_leavers(rows, F.col("as_of")).select(*grade, "resigned", "joined"),
    }


def biweekly_backfill(history: DataFrame, events: DataFrame, start: dt.date, end: dt.date,
                      store: str, every_days: int = 14) -> DataFrame:
    """Replay the fortnightly refresh from ``start`` to ``end``; each run merges onto the last.

    Every run's history is published as its own snapshot, which also cuts the lineage
    between runs.  From the second run on, only changed employees are put in sequence
    again.  The four reports are then computed once over all snapshots and
    written partitioned by run date.  Returns every run's joiner and leaver report.
    """
    spark, root, paths, current = history.sparkSession, f"{store}/history", [], history
    latest = snapshots.latest_version(spark, root)
    first = 0 if latest is None else latest + 1
    for version, as_of in enumerate(run_dates(start, end, every_days), first):
        merged = merge_history_sequenced(current, events, as_of, in_sequence=version > first)
        snapshots.publish(merged.select(*HISTORY_COLUMNS), root, version)
        paths.append(snapshots.version_path(root, version))
        current = spark.read.schema(HISTORY_SCHEMA).parquet(paths[-1])
    published = spark.read.schema(HISTORY_SCHEMA).option("basePath", root).parquet(*paths)
    days = (F.col("v") - F.lit(first)).cast("int") * every_days
    for name, report in coded_reports_by_run(published.withColumn("as_of", F.date_add(F.lit(start), days))).items():
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(
            f"{store}/reports/{name}")
    return spark.read.parquet(f"{store}/reports/movement").select(
        F.col("as_of").cast("date").alias("as_of"), "grade", "resigned", "joined")


# Declared key of each documented report.
REPORT_KEYS = {"ranking": "emp", "span": "grade", "eligible": "emp", "movement": "grade"}


def documented_reports(history: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "ranking": reports.supervisor_ranking_by_seniority(history),
        "span": reports.span_of_control(history),
        "eligible": reports.eligible_current(history),
        "movement": reports.joiners_leavers(history, as_of),
    }


def persist_reports(history: DataFrame, as_of: dt.date, store: str) -> DataFrame:
    """Write the documented reports after checking that their keys are non-NULL and unique.

    Rows with a NULL or repeated key are not stored.  Returns per report the
    rows written and rejected.
    """
    spark = history.sparkSession
    results = []
    for name, report in documented_reports(history, as_of).items():
        report, key = materialise(report), REPORT_KEYS[name]
        # A group-by counts copies with a map-side partial count; a window over
        # the key would send every copy of a repeated key to one task.
        copies = report.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_copies"))
        checked = report.join(copies, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
        valid = F.col(key).isNotNull() & (F.col("_copies") == 1)
        checked.where(valid).drop("_copies").write.mode("overwrite").parquet(f"{store}/{name}")
        checked.where(~valid).drop("_copies").write.mode("overwrite").parquet(f"{store}/_rejected/{name}")
        written = spark.read.parquet(f"{store}/{name}").select(F.lit(True).alias("_stored"))
        rejected = spark.read.parquet(f"{store}/_rejected/{name}").select(F.lit(False).alias("_stored"))
        results.append(written.unionByName(rejected).agg(
            F.count_if(F.col("_stored")).cast("bigint").alias("rows_written"),
            F.count_if(~F.col("_stored")).cast("bigint").alias("rows_rejected"),
        ).select(F.lit(name).alias("report"), "rows_written", "rows_rejected"))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def preview_reports(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The first twenty rows of each coded report in report order, one JSON text per row."""
    grade = reports.grade_order()
    a = reports.supervisor_ranking(history)
    b = reports.span_of_control(history)
    c = reports.eligible_without_reports(history)
    d = reports.joiners_leavers(history, as_of)
    return (
        reports.preview(a, [*grade, F.col("rank")], "A")
        .unionByName(reports.preview(b, grade, "B"))
        .unionByName(reports.preview(c, [*grade, F.col("emp").asc_nulls_last()], "C"))
        .unionByName(reports.preview(d, grade, "D"))
    )


def seed_history_load(history: DataFrame, store: str) -> DataFrame:
    """Create and empty the history and event-log tables, load the opening history.

    Returns the loaded history as read back, with the codes of the declared
    constraints each row breaks ('' when none).
    """
    spark = history.sparkSession
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("overwrite").parquet(f"{store}/org_history")
    spark.createDataFrame([], EVENT_SCHEMA).write.mode("overwrite").parquet(f"{store}/change_log")
    history.select(*HISTORY_COLUMNS).write.mode("append").parquet(f"{store}/org_history")
    loaded = spark.read.schema(HISTORY_SCHEMA).parquet(f"{store}/org_history")
    return loaded.withColumn("violations", violation_codes(not_null=("rpt_st_dt", "rpt_end_dt")))


def repair_run(history: DataFrame, store: str) -> DataFrame:
    """Publish the repaired history under ``store``/history; unusable rows go to ``store``/quarantine as they were."""
    spark = history.sparkSession
    rows = standardised(history)
    rows.where(F.col("reason") != "").select("original.*", "reason").write.parquet(f"{store}/quarantine")
    snapshots.publish(repair_history(rows), f"{store}/history")
    return snapshots.read_published(spark, f"{store}/history", HISTORY_SCHEMA)


def late_change_catch_up(history: DataFrame, records: DataFrame, first_run: dt.date, store: str) -> DataFrame:
    """Merge the changes that came too late for their run and publish the history under ``store``/history.

    The changes, with arrival time and due run, are kept in ``store``/missed.
    """
    spark = history.sparkSession
    missed_changes(records, first_run).write.parquet(f"{store}/missed")
    missed = spark.read.parquet(f"{store}/missed").select(*EVENT_COLUMNS)
    snapshots.publish(apply_versions(history, missed).select(*HISTORY_COLUMNS), f"{store}/history")
    return snapshots.read_published(spark, f"{store}/history", HISTORY_SCHEMA)


def record_known_versions(history: DataFrame, events: DataFrame, store: str) -> DataFrame:
    """Write what was known when to ``store``/known_versions and read it back; ``versions_known_on`` answers from it."""
    known_versions(history, events).write.parquet(f"{store}/known_versions")
    return history.sparkSession.read.parquet(f"{store}/known_versions")


def keep_paths(history: DataFrame, events: DataFrame, as_of: dt.date, store: str) -> DataFrame:
    """Keep the supervisor paths of the fortnight before ``as_of`` in ``store``/paths and list what each day altered.

    The table holds all paths once, and then only the altered ones of each day in a
    partition of its own.  ``paths_on`` reads it as of any day.
    """
    daily_paths(history, posting_window(events, as_of)).hint("rebalance", "day").write.partitionBy("day").parquet(f"{store}/paths")
    return path_updates(_stored_paths(history.sparkSession, store))


def paths_on(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """(emp, path) of every current employee on ``day``, from the table of ``keep_paths``."""
    latest = first_per_group(_stored_paths(spark, store).where(F.col("day") <= F.lit(day)), ["emp"], [F.col("day").desc()])
    return latest.where(F.col("path").isNotNull()).select("emp", "path")


def _stored_paths(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("emp string, path string, day date").parquet(f"{store}/paths")


def recover_skipped_records(records: DataFrame, log: DataFrame, store: str) -> DataFrame:
    """Append every event that the log lacks to ``store``/log, once, and list them, as kept in ``store``/events.

    ``store``/outages names the unbroken ranges of skipped offsets.
    """
    spark = records.sparkSession
    skipped_records(records, log).write.parquet(f"{store}/skipped")
    skipped = spark.read.parquet(f"{store}/skipped")
    offset_ranges(skipped).write.parquet(f"{store}/outages")
    skipped_events(skipped).write.parquet(f"{store}/events")
    events = spark.read.parquet(f"{store}/events")
    events.select(*EVENT_COLUMNS).write.mode("append").parquet(f"{store}/log")
    return events


def changed_employees_any_range(events: DataFrame, spans: Sequence[int], store: str) -> DataFrame:
    """Store one sketch per posting day under ``store``/sketches and answer every range from the sketches alone."""
    daily_sketches(events).write.parquet(f"{store}/sketches")
    return changed_employees_in_ranges(events.sparkSession.read.parquet(f"{store}/sketches"), spans)


def pseudonymised_export(history: DataFrame, events: DataFrame, vault: str, target: str, secret: bytes) -> DataFrame:
    """Publish the history and the change log with pseudonyms under ``target`` and read the history back.

    ``vault`` holds the ids with their pseudonyms; keep it from those who get the
    export.  A later export with the same vault gives known ids the same pseudonyms.
    """
    given = materialise(assign_pseudonyms(ids_in(history, events), vault, secret))
    for name, table in (("change_log", events), ("org_history", history)):
        snapshots.publish(pseudonymised(table, given), f"{target}/{name}", check=lambda written: check_no_real_id(written, given))
    return snapshots.read_published(history.sparkSession, f"{target}/org_history", HISTORY_SCHEMA)
