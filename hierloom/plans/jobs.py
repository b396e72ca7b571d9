"""Named jobs over a folder of domain tables, each a function of (spark, data_dir).

Each job reads the whole tables it needs from ``data_dir`` and returns a lazy
DataFrame with the documented parameters at their defaults.  Jobs that write
tables use a fresh location under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.functions import grades
from hierloom.operators import attrition_risk as risk
from hierloom.operators import careers
from hierloom.operators import duplicates
from hierloom.operators import events as ev
from hierloom.operators import forecast
from hierloom.operators import hierarchy as hi
from hierloom.operators import history as hs
from hierloom.operators import lines as ln
from hierloom.operators import records as rc
from hierloom.operators import reorganisations
from hierloom.operators import reports as rp
from hierloom.operators import retention
from hierloom.operators import workforce as wf
from hierloom.plans import refresh
from hierloom.schema import EVENT_COLUMNS, HISTORY_COLUMNS, HISTORY_SCHEMA
from hierloom.session import scratch_path
from hierloom.sources import snapshots
from hierloom.sources import tables as tb
from hierloom.sources.writer import write_table as _write_table
from hierloom.streaming import alerts as stream_alerts
from hierloom.streaming import ingest as stream_ingest
from hierloom.streaming import merge as stream_merge
from hierloom.streaming import source as stream_source
from hierloom.streaming import state as stream_state

# Default run date of the merge and the reports.
AS_OF = dt.date(2026, 3, 16)
# Default day of point-in-time views.
ON = dt.date(2026, 1, 1)
# First of the fortnightly runs.
FIRST_RUN = dt.date(2025, 4, 15)
# Monday of the first whole week of postings.
FIRST_WEEK = dt.date(2025, 4, 7)
# Most record files that one micro-batch reads, so a backlog comes in steps.
FILES_PER_BATCH = 1000
# Default manager whose organisation is listed.
SUBTREE_ROOT = "E2"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_history(spark, data_dir)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_change_log(spark, data_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_records(spark, data_dir)


# Selections and history basics

def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.current_rows(_history(spark, data_dir))


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.history_as_of(_history(spark, data_dir), ON)


def reporting_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.reporting_edges(_history(spark, data_dir))


def distinct_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.distinct_supervisors(_history(spark, data_dir))


def employee_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.employee_span(_history(spark, data_dir))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.latest_version(_history(spark, data_dir))


def grade_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    values = _history(spark, data_dir).select("grade").unionByName(_log(spark, data_dir).select("grade"))
    return values.distinct().select("grade", grades.grade_ordinal("grade").alias("grade_no"))


# Change-log jobs

def posting_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.posting_window(_log(spark, data_dir), AS_OF)


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_events(_log(spark, data_dir), AS_OF)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.open_versions(_log(spark, data_dir), AS_OF)


def dedupe_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts the log into a new table partitioned by posting day and reads it back."""
    target = scratch_path(spark, "change_log_compacted")
    compacted = ev.dedupe_change_log(_log(spark, data_dir)).hint("rebalance", "posted_dt")
    compacted.write.partitionBy("posted_dt").parquet(target)
    back = spark.read.parquet(target)
    return back.select(*EVENT_COLUMNS[:-1], F.col("posted_dt").cast("date").alias("posted_dt"), "copies")


def daily_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_change_volume(_log(spark, data_dir))


def event_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_lag_profile(_log(spark, data_dir), 14)


def approx_weekly_changed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_weekly_changed_employees(_log(spark, data_dir))


def validate_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.validate_change_log(_log(spark, data_dir))


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.validate_history(_history(spark, data_dir))


# Topic records

def decode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.decode_events(_records(spark, data_dir), keep=("partition", "offset"))


def decode_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.decode_events_mixed_dates(_records(spark, data_dir), keep=("partition", "offset"))


# Merge steps and merges

def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.close_versions(_history(spark, data_dir), _log(spark, data_dir), AS_OF)


def supervisor_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.supervisor_path(_history(spark, data_dir), _log(spark, data_dir), AS_OF)


def merge_history_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the history as the original job merges it and returns it as readers see it."""
    merged = hs.merge_history_as_coded(_history(spark, data_dir), _log(spark, data_dir), AS_OF)
    store = scratch_path(spark, "history")
    snapshots.publish(merged, store)
    return snapshots.read_published(spark, store, HISTORY_SCHEMA)


def merge_history_sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the merged history as a new snapshot and returns it as readers see it."""
    merged = hs.merge_history_sequenced(_history(spark, data_dir), _log(spark, data_dir), AS_OF)
    store = scratch_path(spark, "history")
    snapshots.publish(merged, store)
    return snapshots.read_published(spark, store, HISTORY_SCHEMA)


def merge_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    history, log = _history(spark, data_dir), _log(spark, data_dir)
    return hs.merge_diff(
        hs.merge_history_as_coded(history, log, AS_OF), hs.merge_history_sequenced(history, log, AS_OF)
    )


def publish_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the sequenced merge next to the opening history and reads the newest snapshot."""
    history = _history(spark, data_dir)
    store = scratch_path(spark, "published_history")
    snapshots.publish(history, store)
    merged = hs.merge_history_sequenced(snapshots.read_published(spark, store, HISTORY_SCHEMA),
                                        _log(spark, data_dir), AS_OF)
    snapshots.publish(merged, store)
    return snapshots.read_published(spark, store, HISTORY_SCHEMA)


def refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.refresh_run(_history(spark, data_dir), _log(spark, data_dir), AS_OF,
                               scratch_path(spark, "refresh"), "sequenced")


def biweekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.biweekly_backfill(_history(spark, data_dir), _log(spark, data_dir),
                                     FIRST_RUN, dt.date(2026, 3, 31), scratch_path(spark, "backfill"))


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.repair_run(_history(spark, data_dir), scratch_path(spark, "repair"))


def late_change_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.late_change_catch_up(_history(spark, data_dir), _records(spark, data_dir), FIRST_RUN,
                                        scratch_path(spark, "catch_up"))


def history_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records on which days every version of the history was believed."""
    return refresh.record_known_versions(_history(spark, data_dir), _log(spark, data_dir), scratch_path(spark, "known_versions"))


def path_updates_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervisor paths that each posting day of the last fortnight altered."""
    return refresh.keep_paths(_history(spark, data_dir), _log(spark, data_dir), AS_OF, scratch_path(spark, "paths"))


def recover_skipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the topic's events that the log lacks to a log of their own and lists them."""
    return refresh.recover_skipped_records(_records(spark, data_dir), _log(spark, data_dir), scratch_path(spark, "recovered"))


def changed_employees_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated employees with a change in the 7, 30, 90 and 365 days up to every posting day."""
    return refresh.changed_employees_any_range(_log(spark, data_dir), (7, 30, 90, 365), scratch_path(spark, "sketches"))


def rebuild_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.rebuild_paths(_history(spark, data_dir))


# Reports

def supervisor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.supervisor_ranking(_history(spark, data_dir))


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.span_of_control(_history(spark, data_dir))


def span_of_control_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.span_of_control_as_of(_history(spark, data_dir), ON)


def eligible_without_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.eligible_without_reports(_history(spark, data_dir))


def joiners_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.joiners_leavers(_history(spark, data_dir), AS_OF)


def supervisor_ranking_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.supervisor_ranking_by_seniority(_history(spark, data_dir))


def eligible_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.eligible_current(_history(spark, data_dir))


def persist_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.persist_reports(_history(spark, data_dir), AS_OF, scratch_path(spark, "reports"))


def preview_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.preview_reports(_history(spark, data_dir), AS_OF)


# Hierarchy

def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.hierarchy_closure(_history(spark, data_dir))


def subordinate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.subordinate_counts(_history(spark, data_dir))


def largest_orgs_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.top_managers(hi.subordinate_counts(_history(spark, data_dir)), 100)


def find_reporting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.find_reporting_cycles(_history(spark, data_dir))


def org_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.org_depth(_history(spark, data_dir))


def subtree_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.subtree_members(_history(spark, data_dir), SUBTREE_ROOT)


def stale_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.stale_paths(_history(spark, data_dir))


def org_chart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    history = _history(spark, data_dir)
    counts = hi.subordinate_counts(history)
    return wf.org_chart(history, hi.org_depth(history), counts)


def approx_span_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    history = _history(spark, data_dir)
    return wf.approx_span_quantiles(hi.subordinate_counts(history), history)


def reporting_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.reporting_line_changes(_history(spark, data_dir))


def attrition_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers per team over the year up to the run date, against those that its grades explain."""
    return ln.attrition_hotspots(_history(spark, data_dir), AS_OF - dt.timedelta(days=364), AS_OF)


def common_manager_of_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.common_manager_of_moves(_history(spark, data_dir))


def reassign_orphaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.reassign_orphaned_reports(_history(spark, data_dir))


def team_headcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount changes per manager over the fortnight before the run date."""
    return ln.team_headcount_bridge(_history(spark, data_dir), AS_OF - dt.timedelta(days=14), AS_OF)


# Workforce analytics

def headcount_by_grade_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.headcount_by_grade_as_of(_history(spark, data_dir), ON)


def monthly_headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.monthly_headcount_trend(_history(spark, data_dir), "2025-04", "2026-03")


def monthly_joiners_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.monthly_joiners_leavers(_history(spark, data_dir))


def attrition_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.attrition_rate_by_grade(_history(spark, data_dir), AS_OF)


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.career_moves(_history(spark, data_dir))


def common_career_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.common_career_sequences(_log(spark, data_dir))


def grade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.grade_progression(_history(spark, data_dir))


def tenure_in_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.tenure_in_role(_history(spark, data_dir), AS_OF)


def rehires(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.rehires(_history(spark, data_dir))


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.history_integrity_check(_history(spark, data_dir))


def span_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.span_distribution(_history(spark, data_dir))


def grade_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.grade_inversions(_history(spark, data_dir))


def orphaned_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.orphaned_supervisors(_history(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_curve(_history(spark, data_dir), AS_OF)


def grade_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per grade for the next six months, and for the last three to test the method."""
    return forecast.grade_mix_forecast(_history(spark, data_dir), AS_OF)


def reorganisation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorganisations.reorganisation_dates(_history(spark, data_dir), _log(spark, data_dir), FIRST_WEEK)


def probable_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.probable_duplicate_employees(_history(spark, data_dir), _log(spark, data_dir))


def resignation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the resignation classifier on past cutoffs and scores the employees of the run date."""
    return risk.resignation_risk(_history(spark, data_dir), _log(spark, data_dir), AS_OF)


def resignation_risk_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the classifier on older cutoffs and measures its ranking on the newest ones."""
    return risk.holdout_evaluation(_history(spark, data_dir), _log(spark, data_dir), AS_OF)


# Storage jobs

def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    views = tb.register_views(_history(spark, data_dir), _log(spark, data_dir))
    counts = [spark.sql(f"SELECT '{v}' AS view_name, COUNT(*) AS row_count FROM {v}") for v in views]
    return counts[0].unionByName(counts[1])


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrites an empty target with the history, appends it again, reads it back."""
    history = _history(spark, data_dir)
    target = scratch_path(spark, "written_history")
    _write_table(history, target, "parquet", "overwrite")
    _write_table(history, target, "parquet", "append")
    return spark.read.schema(HISTORY_SCHEMA).parquet(target).select(*HISTORY_COLUMNS)


def pseudonymised_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports history and log for outsiders with a vault and a secret of its own."""
    store = scratch_path(spark, "pseudonyms")
    return refresh.pseudonymised_export(_history(spark, data_dir), _log(spark, data_dir), f"{store}/vault", f"{store}/export",
                                        secrets.token_bytes(32))


def seed_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.seed_history_load(_history(spark, data_dir), scratch_path(spark, "seed"))


# Streaming jobs over the change topic.  The topic is read from the record
# files in ``data_dir``; each job runs until every available record is
# consumed and returns the table it maintains, as a reader sees it.

def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_source.table_records(spark, f"{data_dir}/{tb.RECORDS_TABLE}.parquet", FILES_PER_BATCH)


def ingest_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "ingest")
    query = stream_ingest.ingest_change_stream(_record_stream(spark, data_dir), f"{store}/log", f"{store}/_checkpoint")
    query.awaitTermination()
    return stream_ingest.read_event_log(spark, f"{store}/log")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits records between the event log and the quarantine, and reports every record's reason."""
    store = scratch_path(spark, "quarantine")
    checked = rc.quarantine_reasons(_records(spark, data_dir))
    checked.write.parquet(f"{store}/checked")
    checked = spark.read.parquet(f"{store}/checked")
    stream_ingest.write_event_batch(checked.where(F.col("reason") == ""), 0, f"{store}/log")
    checked.where(F.col("reason") != "").write.parquet(f"{store}/quarantine")
    return checked.select("partition", "offset", *EVENT_COLUMNS, "reason")


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "latest_state")
    stream_state.latest_state_stream(_record_stream(spark, data_dir), f"{store}/state",
                                     f"{store}/_checkpoint").awaitTermination()
    return stream_state.read_latest_state(spark, f"{store}/state")


def stream_daily_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "daily_volume")
    stream_state.daily_volume_stream(_record_stream(spark, data_dir), f"{store}/volume",
                                     f"{store}/_checkpoint").awaitTermination()
    return stream_state.read_daily_volume(spark, f"{store}/volume")


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "dedupe")
    stream_state.dedupe_records_stream(_record_stream(spark, data_dir), f"{store}/records",
                                       f"{store}/_checkpoint").awaitTermination()
    return stream_state.read_distinct_records(spark, f"{store}/records")


def stream_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "stream_history")
    stream_merge.stream_merge_history(_record_stream(spark, data_dir), _history(spark, data_dir), store,
                                      f"{store}/_checkpoint").awaitTermination()
    return stream_merge.current_history(spark, store)


def stream_resignation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "resignation_clusters")
    stream_alerts.resignation_clusters_stream(_record_stream(spark, data_dir), store,
                                              f"{store}/_checkpoint").awaitTermination()
    return stream_alerts.read_resignation_clusters(spark, store)


def unanswered_resignations(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "unanswered_resignations")
    stream_alerts.unanswered_resignations_stream(_record_stream(spark, data_dir), _history(spark, data_dir), store,
                                                 f"{store}/_checkpoint").awaitTermination()
    return stream_alerts.read_unanswered_resignations(spark, store)
