"""Resignation risk: a classifier scoring current employees for leaving within 30 days.

Examples are (employee, cutoff) pairs for cutoff days ``stride`` days apart:
every employee with a version valid on the cutoff is one example.  Features
use only what was known on the cutoff -- the valid version, earlier versions
and change events posted before the cutoff -- and the label says whether a
resignation event takes effect within ``horizon`` days after it.

There are many more examples than employees, so examples are never shuffled
or stored.  What they rest on is gathered once into one row per employee, with
equal versions and equal events counted before, so that an employee with a
third of all events still gives a short row.  Each pass of the fit makes the
examples of every cutoff anew from these rows.  The model is a logistic
regression on standardised features, fitted on every example whose label is
fully known by the run date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.functions.grades import grade_ordinal
from hierloom.operators import risk_features as rf
from hierloom.operators.events import is_resignation
from hierloom.operators.lineage import materialise
from hierloom.operators.logistic import LogisticModel, fit_logistic, probability
from hierloom.session import scratch_path

# Days after a cutoff in which a resignation makes the example positive.
HORIZON_DAYS = 30
# Days between training cutoffs: the fortnightly run cadence.
STRIDE_DAYS = 14
# Days of change events before a cutoff that feed the event features.
LOOKBACK_DAYS = 90

FEATURES = [
    "grade_no", "unlisted_grade", "tenure_days", "days_in_role", "versions_so_far", "open_versions",
    "direct_reports", "events_recent", "supervisor_changes", "role_changes", "transfers",
    "days_since_event", "notice_given",
]


@dataclass(frozen=True)
class Cutoffs:
    """``count`` cutoff days: ``first``, ``first + stride``, ..."""

    first: dt.date
    count: int
    stride: int = STRIDE_DAYS

    @property
    def last(self) -> dt.date:
        return self.first + dt.timedelta(days=self.stride * (self.count - 1))

    @property
    def days(self) -> range:
        """The cutoffs as days since 1970-01-01."""
        first = (self.first - dt.date(1970, 1, 1)).days
        return range(first, first + self.stride * self.count, self.stride)


def training_cutoffs(first_posting: dt.date, as_of: dt.date, stride: int = STRIDE_DAYS,
                     horizon: int = HORIZON_DAYS, lookback: int = LOOKBACK_DAYS) -> Cutoffs:
    """Cutoffs whose look-back lies inside the posted log and whose label is known by ``as_of``.

    They run backwards from ``as_of - horizon`` so the newest example is as
    recent as its label allows.
    """
    last = as_of - dt.timedelta(days=horizon)
    earliest = first_posting + dt.timedelta(days=lookback)
    count = max((last - earliest).days // stride + 1, 0)
    return Cutoffs(last - dt.timedelta(days=stride * max(count - 1, 0)), count, stride)


def _cutoffs_within(lo: Column, hi: Column, cutoffs: Cutoffs) -> Column:
    """The cutoffs c with lo <= c <= hi, as an array (empty when none)."""
    base = F.lit(cutoffs.first)
    stride = F.lit(cutoffs.stride)
    first_k = F.greatest(F.ceil(F.datediff(lo, base) / stride), F.lit(0)).cast("int")
    last_k = F.least(F.floor(F.datediff(hi, base) / stride), F.lit(cutoffs.count - 1)).cast("int")
    ks = F.when(lo.isNotNull() & hi.isNotNull() & (first_k <= last_k), F.sequence(first_k, last_k))
    return F.transform(F.coalesce(ks, F.array().cast("array<int>")), lambda k: F.date_add(base, k * stride))


def employee_records(history: DataFrame, log: DataFrame, cutoffs: Cutoffs,
                     lookback: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per employee with a dated version: all that the examples of ``cutoffs`` rest on, as short lists."""
    def day(name: str, missing: int) -> Column:
        return F.coalesce(F.unix_date(name), F.lit(missing))

    dated = history.where(F.col("emp").isNotNull() & (F.col("rpt_st_dt") <= F.lit(cutoffs.last)))
    versions = dated.groupBy("emp", "grade", "rpt_st_dt", "rpt_end_dt").agg(F.count(F.lit(1)).alias("copies")).select("emp", F.struct(
        F.unix_date("rpt_st_dt").alias("start"), "grade", F.coalesce(grade_ordinal("grade"), F.lit(0)).alias("grade_no"),
        day("rpt_end_dt", rf.LONG_OVER).alias("end"), "copies").alias("version"))

    status, posted, effective = F.upper(F.trim("status")), F.col("posted_dt"), F.col("effective_dt")
    kind = F.when(is_resignation(F.col("status")), rf.RESIGNATION).when(status == "SUPERVISOR_CHANGE", rf.SUPERVISOR_CHANGE).when(
        status == "ROLE_CHANGE", rf.ROLE_CHANGE).when(status == "TRANSFER", rf.TRANSFER).otherwise(0)
    resigns = is_resignation(F.col("status")) & (effective > F.lit(cutoffs.first))
    seen = posted.between(F.lit(cutoffs.first - dt.timedelta(days=lookback)), F.lit(cutoffs.last))
    used = log.where(F.col("emp").isNotNull() & (seen | resigns)).select(
        "emp", day("posted_dt", rf.NEVER_BEGUN).alias("posted"), kind.alias("kind"),
        F.when(resigns, F.unix_date(effective)).otherwise(rf.LONG_OVER).alias("effective"))
    events = used.groupBy("emp", "posted", "kind", "effective").agg(F.count(F.lit(1)).alias("copies")).select(
        "emp", F.struct("posted", "kind", "effective", "copies").alias("event"))

    lists = versions.unionByName(events, allowMissingColumns=True).unionByName(_reports(dated, cutoffs), allowMissingColumns=True)
    return lists.groupBy("emp").agg(
        F.sort_array(F.collect_list("version")).alias("versions"), F.sort_array(F.collect_list("event")).alias("events"),
        F.collect_list("report").alias("reports")).where(F.size("versions") > 0)


def _reports(versions: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """(emp, report): how many different people reported to each supervisor from one cutoff to another."""
    covered = versions.where(F.col("suprvsr") != F.col("emp")).select(
        "emp", "suprvsr", _cutoffs_within(F.col("rpt_st_dt"), F.col("rpt_end_dt"), cutoffs).alias("days")).where(F.size("days") > 0)
    spans = covered.groupBy("emp", "suprvsr").agg(
        F.collect_set(F.struct(F.element_at("days", 1).alias("since"), F.element_at("days", -1).alias("until"))).alias("spans"))
    # Spans of one person may overlap; each cutoff in them counts once.
    days = F.array_distinct(F.flatten(F.transform("spans", lambda s: _cutoffs_within(s["since"], s["until"], cutoffs))))
    single = F.transform(days, lambda d: F.struct(d.alias("since"), d.alias("until")))
    apart = spans.select("suprvsr", F.explode(F.when(F.size("spans") == 1, F.col("spans")).otherwise(single)).alias("span"))
    return apart.groupBy("suprvsr", "span").agg(F.count(F.lit(1)).alias("people")).select(F.col("suprvsr").alias("emp"), F.struct(
        F.unix_date("span.since").alias("since"), F.unix_date("span.until").alias("until"), "people").alias("report"))


def examples_of(employees: DataFrame, cutoffs: Cutoffs, lookback: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per (emp, cutoff) with a version valid on the cutoff, its features and its label, from ``employee_records``."""
    days = cutoffs.days

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            emps, grades = batch.column("emp"), batch.column("versions").flatten().field("grade")
            for found in rf.examples(batch, days, lookback, horizon):
                yield pa.RecordBatch.from_arrays([
                    emps.take(pa.array(found.rows)), pa.array(np.full(len(found.rows), found.day, "int32")).cast(pa.date32()),
                    grades.take(pa.array(found.versions)), *map(pa.array, np.ascontiguousarray(found.features.T)),
                    pa.array(found.resigned.astype("float64"))], names=["emp", "cutoff", "grade", *FEATURES, "label"])

    numbers = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    return employees.mapInArrow(rows, f"emp string, cutoff date, grade string, {numbers}")


def labelled_examples(history: DataFrame, log: DataFrame, cutoffs: Cutoffs,
                      horizon: int = HORIZON_DAYS) -> DataFrame:
    return examples_of(employee_records(history, log, cutoffs), cutoffs, horizon=horizon)


def fit_model(history: DataFrame, log: DataFrame, cutoffs: Cutoffs, horizon: int = HORIZON_DAYS) -> LogisticModel:
    """Logistic regression on standardised features; unweighted, so its scores are probabilities."""
    spark, days = history.sparkSession, cutoffs.days
    path = scratch_path(spark, "risk_employees")
    employee_records(history, log, cutoffs).write.parquet(path)

    def labelled(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for found in rf.examples(batch, days, LOOKBACK_DAYS, horizon):
            yield found.features, found.resigned

    return fit_logistic(spark.read.parquet(path), labelled, len(FEATURES))


def _holdout_split(as_of: dt.date, first_posting: dt.date, holdout_cutoffs: int,
                   horizon: int) -> tuple[Cutoffs, Cutoffs]:
    """Training and held-out cutoffs; training ends ``horizon`` days before the first held-out one."""
    every = training_cutoffs(first_posting, as_of, horizon=horizon)
    test = Cutoffs(every.last - dt.timedelta(days=every.stride * (holdout_cutoffs - 1)), holdout_cutoffs)
    train_last = test.first - dt.timedelta(days=horizon)
    train_count = (train_last - every.first).days // every.stride + 1
    if train_count <= 0:
        raise ValueError("the change log is too short to hold out cutoffs after a training period")
    train = Cutoffs(train_last - dt.timedelta(days=every.stride * (train_count - 1)), train_count)
    return train, test


def _auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="log_odds", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)


def _scored(model: LogisticModel, history: DataFrame, log: DataFrame, test: Cutoffs, horizon: int) -> DataFrame:
    """The label and the log odds of every held-out example."""
    return materialise(labelled_examples(history, log, test, horizon).select("label", model.log_odds(FEATURES).alias("log_odds")))


def holdout_auc(history: DataFrame, log: DataFrame, as_of: dt.date, first_posting: dt.date,
                holdout_cutoffs: int = 4, horizon: int = HORIZON_DAYS) -> float:
    """Area under the ROC curve on the newest cutoffs, with the model fitted on older ones.

    The training cutoffs end ``horizon`` days before the first held-out one,
    so no training label looks into the held-out period.
    """
    train, test = _holdout_split(as_of, first_posting, holdout_cutoffs, horizon)
    return _auc(_scored(fit_model(history, log, train, horizon), history, log, test, horizon))


def holdout_evaluation(history: DataFrame, log: DataFrame, as_of: dt.date,
                       holdout_cutoffs: int = 4, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row describing how well the model ranks resignations on cutoffs it never saw.

    Fits on the older cutoffs exactly as ``holdout_auc`` does and reports the
    cutoff ranges, example and resignation counts of both sides and the
    held-out area under the ROC curve, the mean predicted probability and the
    share that did resign (the first two NULL when a side holds only one
    class), so model quality can be tracked from run to run.
    """
    first_posting = first_posting_day(log)
    if first_posting is None:
        raise ValueError("the change log has no posting dates to learn from")
    train, test = _holdout_split(as_of, first_posting, holdout_cutoffs, horizon)
    model = fit_model(history, log, train, horizon)
    scored = _scored(model, history, log, test, horizon)
    tested, test_pos, mean_probability = scored.agg(
        F.count(F.lit(1)), F.count_if(F.col("label") == 1.0), F.avg(probability(F.col("log_odds")))).first()
    auc = None
    if 0 < test_pos < tested and model.positives > 0:
        auc = _auc(scored)
    else:
        mean_probability = None
    return history.sparkSession.createDataFrame(
        [(train.first, train.last, test.first, test.last, model.examples, model.positives, tested, test_pos, auc,
          mean_probability, test_pos / tested if tested else None)],
        "first_train_cutoff date, last_train_cutoff date, first_test_cutoff date, last_test_cutoff date, "
        "train_examples bigint, train_resignations bigint, test_examples bigint, "
        "test_resignations bigint, auc double, mean_probability double, resigned_share double",
    )


def first_posting_day(log: DataFrame) -> dt.date | None:
    return log.agg(F.min("posted_dt").alias("d")).first()["d"]


def resignation_risk(history: DataFrame, log: DataFrame, as_of: dt.date,
                     horizon: int = HORIZON_DAYS) -> DataFrame:
    """Current employees on ``as_of`` with their probability of resigning within ``horizon`` days.

    The model is fitted on every cutoff from the start of the posted log up to
    ``as_of - horizon``; the scored features are computed the same way with
    ``as_of`` as the only cutoff.
    """
    first_posting = first_posting_day(log)
    if first_posting is None:
        raise ValueError("the change log has no posting dates to learn from")
    cutoffs = training_cutoffs(first_posting, as_of, horizon=horizon)
    if cutoffs.count == 0:
        raise ValueError("the change log is too short for a training cutoff before the run date")
    model = fit_model(history, log, cutoffs, horizon)
    current = labelled_examples(history, log, Cutoffs(as_of, 1), horizon)
    return current.select(
        "emp", "grade",
        F.col("tenure_days").cast("int").alias("tenure_days"),
        F.col("days_in_role").cast("int").alias("days_in_role"),
        F.col("events_recent").cast("int").alias("events_recent"),
        (F.col("notice_given") == 1.0).alias("notice_given"),
        probability(model.log_odds(FEATURES)).alias("resign_probability"),
    )
