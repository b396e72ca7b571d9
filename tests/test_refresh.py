"""The scheduled refresh, its replay over several runs, previews and estimates."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hierloom.operators import events as ev
from hierloom.operators import history as hs
from hierloom.operators import workforce as wf
from hierloom.operators.history import merge_history_sequenced
from hierloom.plans import jobs, refresh
from hierloom.schema import EVENT_SCHEMA, HISTORY_SCHEMA, OPEN_DATE
from hierloom.sources import tables
from tests.compare import normalise


def rows(df):
    return normalise(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def small(spark, root):
    folder = f"{root}/sf0.001"
    return tables.read_history(spark, folder), tables.read_change_log(spark, folder)


@pytest.mark.parametrize("merge", ["sequenced", "coded"])
def test_refresh_reports_on_the_published_history(spark, small, tmp_path, merge):
    history, log = small
    published = refresh.refresh_run(history, log, jobs.AS_OF, str(tmp_path), merge)
    assert rows(published) == rows(refresh.MERGES[merge](history, log, jobs.AS_OF).select(*HISTORY_SCHEMA.names))
    for name, report in refresh.coded_reports(published, jobs.AS_OF).items():
        stored = spark.read.parquet(f"{tmp_path}/reports/{name}/as_of={jobs.AS_OF}")
        assert rows(stored.select(*report.columns)) == rows(report)


def test_backfill_puts_only_changed_employees_in_sequence_again(spark, tmp_path, monkeypatch):
    """The second run re-orders the versions of the one employee it changes; the rest of the history passes as it is."""
    day = dt.date(2026, 3, 2)
    history = spark.createDataFrame(
        [(f"E{i}", "G9", dt.date(2025, 1, 1), OPEN_DATE, "E1", "E1") for i in range(9)] + [(None, None, None, None, None, None)], HISTORY_SCHEMA)
    log = spark.createDataFrame([
        ("E3", "G10", dt.date(2026, 2, 25), "E2", "ROLE_CHANGE", dt.date(2026, 2, 25)),
        ("E4", "G10", dt.date(2026, 3, 10), "E2", "ROLE_CHANGE", dt.date(2026, 3, 10))], EVENT_SCHEMA)
    sequenced = []
    plain = hs.sequence_versions
    monkeypatch.setattr(hs, "sequence_versions", lambda versions: sequenced.append(versions.count()) or plain(versions))
    refresh.biweekly_backfill(history, log, day, day + dt.timedelta(days=14), str(tmp_path))
    assert sequenced == [11, 2]
    expected = merge_history_sequenced(merge_history_sequenced(history, log, day), log, day + dt.timedelta(days=14))
    assert rows(spark.read.schema(HISTORY_SCHEMA).parquet(f"{tmp_path}/history/v=1")) == rows(expected)


def test_preview_shows_the_top_of_each_report(small):
    history, _ = small
    shown = refresh.preview_reports(history, jobs.AS_OF).collect()
    for name, report in zip("ABCD", refresh.coded_reports(history, jobs.AS_OF).values()):
        part = sorted((r.position, r.row) for r in shown if r.report == name)
        assert [position for position, _ in part] == list(range(1, min(20, report.count()) + 1))
        whole = {json.dumps(json.loads(x), sort_keys=True) for x in report.toJSON().collect()}
        assert {json.dumps(json.loads(x), sort_keys=True) for _, x in part} <= whole


def test_estimates_are_close(spark, small):
    _, log = small
    exact = log.groupBy(F.date_trunc("week", "posted_dt").cast("date").alias("week_start")).agg(
        F.count_distinct("emp").alias("n"), F.count("*").alias("all"))
    pairs = ev.approx_weekly_changed_employees(log).join(exact, "week_start").collect()
    assert pairs and all(abs(r.estimated_employees - r.n) <= 0.05 * r.n + 1 and r.events == r["all"] for r in pairs)

    history = spark.createDataFrame(
        [(f"S{i}", "G9", dt.date(2025, 1, 1), OPEN_DATE, "", "") for i in range(100)], HISTORY_SCHEMA)
    counts = spark.createDataFrame([(f"S{i}", 1, i + 1) for i in range(100)],
                                   "emp string, direct_reportees long, total_reportees long")
    assert [tuple(r) for r in wf.approx_span_quantiles(counts, history).collect()] == [("G9", 100, 50, 90, 99)]
