"""Resignation risk: cutoff expansion against brute force, features by hand, held-out accuracy."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from hierloom.operators import attrition_risk as risk
from hierloom.operators import logistic
from hierloom.schema import EVENT_SCHEMA, HISTORY_SCHEMA, OPEN_DATE

D = dt.date


def test_cutoffs_within_matches_brute_force(spark):
    cutoffs = risk.Cutoffs(D(2025, 3, 3), 9, 14)
    every = [cutoffs.first + dt.timedelta(days=14 * k) for k in range(cutoffs.count)]
    rng = random.Random(7)
    spans = [(D(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 200)), rng.randint(-5, 90)) for _ in range(300)]
    rows = [(i, lo, lo + dt.timedelta(days=n)) for i, (lo, n) in enumerate(spans)]
    rows += [(900, None, D(2025, 5, 1)), (901, D(2025, 5, 1), None), (902, D(2000, 1, 1), OPEN_DATE)]
    df = spark.createDataFrame(rows, "i int, lo date, hi date")
    got = {r["i"]: r["c"] for r in df.select("i", risk._cutoffs_within(F.col("lo"), F.col("hi"), cutoffs)
                                              .alias("c")).collect()}
    for i, lo, hi in rows:
        want = [c for c in every if lo is not None and hi is not None and lo <= c <= hi]
        assert got[i] == want, (i, lo, hi)


def test_features_and_labels_by_hand(spark):
    history = spark.createDataFrame([
        ("E1", "G10", D(2020, 1, 1), D(2025, 3, 19), "E2", "E2"),
        ("E1", "G11", D(2025, 3, 20), D(2025, 5, 10), "E2", "E2"),
        ("E2", "G12", D(2019, 6, 1), OPEN_DATE, None, ""),
        ("E3", "G8", D(2025, 4, 1), OPEN_DATE, "E2", "E2"),
    ], HISTORY_SCHEMA)
    log = spark.createDataFrame([
        ("E1", "G11", D(2025, 3, 20), "E2", "ROLE_CHANGE", D(2025, 3, 22)),
        ("E1", "G11", D(2025, 5, 10), "E2", "resigned", D(2025, 4, 20)),
        ("E3", "G8", D(2025, 4, 1), "E2", "NEW", D(2025, 4, 2)),
    ], EVENT_SCHEMA)
    cutoffs = risk.Cutoffs(D(2025, 4, 14), 2, 14)
    rows = {(r["emp"], r["cutoff"]): r for r in risk.labelled_examples(history, log, cutoffs).collect()}
    assert set(rows) == {(e, c) for e in ("E1", "E2", "E3") for c in (D(2025, 4, 14), D(2025, 4, 28))}
    e1 = rows[("E1", D(2025, 4, 28))]
    assert (e1["grade"], e1["tenure_days"], e1["days_in_role"], e1["versions_so_far"]) == ("G11", 1944.0, 39.0, 2.0)
    assert (e1["events_recent"], e1["role_changes"], e1["days_since_event"]) == (2.0, 1.0, 8.0)
    assert (e1["notice_given"], e1["label"]) == (1.0, 1.0)
    early = rows[("E1", D(2025, 4, 14))]
    assert (early["notice_given"], early["label"], early["events_recent"]) == (0.0, 1.0, 1.0)
    assert rows[("E3", D(2025, 4, 28))]["label"] == 0.0
    assert rows[("E2", D(2025, 4, 14))]["direct_reports"] == 2.0
    assert rows[("E3", D(2025, 4, 14))]["days_since_event"] == 12.0
    assert rows[("E2", D(2025, 4, 14))]["days_since_event"] == float(risk.LOOKBACK_DAYS + 1)


def _planted(spark, n: int = 600):
    """Made-up staff where a supervisor change is followed by a resignation 35 days later."""
    rng = random.Random(11)
    versions, events = [], []
    for i in range(n):
        emp = f"E{i}"
        day = D(2025, 1, 1) + dt.timedelta(days=rng.randint(100, 330))
        if i % 3 == 0:
            quit_day = day + dt.timedelta(days=35)
            versions.append((emp, "G9", D(2020, 1, 1), quit_day, "E0", "E0"))
            events.append((emp, "G9", day, "E7", "SUPERVISOR_CHANGE", day))
            events.append((emp, "G9", quit_day, "E7", "RESIGNED", quit_day + dt.timedelta(days=2)))
        else:
            versions.append((emp, "G9", D(2020, 1, 1), OPEN_DATE, "E0", "E0"))
            events.append((emp, "G9", day, "E0", "ROLE_CHANGE", day))
    return spark.createDataFrame(versions, HISTORY_SCHEMA), spark.createDataFrame(events, EVENT_SCHEMA)


def test_holdout_accuracy_on_planted_signal(spark):
    history, log = _planted(spark)
    auc = risk.holdout_auc(history, log, D(2026, 1, 20), D(2025, 1, 1), holdout_cutoffs=6)
    assert auc > 0.75


def test_scores_current_employees(spark):
    history, log = _planted(spark)
    as_of = D(2025, 11, 20)
    scored = risk.resignation_risk(history, log, as_of)
    assert scored.columns == ["emp", "grade", "tenure_days", "days_in_role", "events_recent", "notice_given",
                              "resign_probability"]
    employed = history.where((F.col("rpt_st_dt") <= as_of) & (F.col("rpt_end_dt") >= as_of)).select("emp")
    assert sorted(r[0] for r in scored.select("emp").collect()) == sorted(r[0] for r in employed.collect())
    assert scored.where(~F.col("resign_probability").between(0.0, 1.0)).count() == 0


def test_holdout_evaluation_row(spark):
    history, log = _planted(spark)
    as_of = D(2026, 1, 20)
    row = risk.holdout_evaluation(history, log, as_of, holdout_cutoffs=6).collect()
    assert len(row) == 1
    r = row[0]
    assert r["last_train_cutoff"] <= r["first_test_cutoff"] - dt.timedelta(days=risk.HORIZON_DAYS)
    assert r["last_test_cutoff"] == as_of - dt.timedelta(days=risk.HORIZON_DAYS)
    spans = [(v["rpt_st_dt"], v["rpt_end_dt"]) for v in history.collect()]
    day, expected = r["first_test_cutoff"], 0
    while day <= r["last_test_cutoff"]:
        expected += sum(1 for st, end in spans if st <= day <= end)
        day += dt.timedelta(days=risk.STRIDE_DAYS)
    assert r["test_examples"] == expected
    assert 0 < r["test_resignations"] < r["test_examples"]
    assert r["auc"] > 0.75
    # Unweighted scores are probabilities: their mean is close to the share that resigned.
    assert abs(r["mean_probability"] - r["resigned_share"]) < 0.3 * r["resigned_share"]


def test_fit_matches_the_library_model_without_storing_examples(spark):
    history, log = _planted(spark)
    cutoffs = risk.training_cutoffs(D(2025, 1, 1), D(2025, 11, 20))
    model = risk.fit_model(history, log, cutoffs)
    examples = VectorAssembler(inputCols=risk.FEATURES, outputCol="features").transform(risk.labelled_examples(history, log, cutoffs))
    expected = LogisticRegression(regParam=0.001, tol=1e-12, maxIter=500).fit(examples)
    assert (model.examples, model.positives) == (examples.count(), examples.where("label = 1").count())
    own = [r[0] for r in examples.select(logistic.probability(model.log_odds(risk.FEATURES))).collect()]
    other = [r["probability"][1] for r in expected.transform(examples).collect()]
    assert max(abs(a - b) for a, b in zip(own, other, strict=True)) < 1e-4


def test_repeated_rows_keep_an_employee_short(spark):
    history = spark.createDataFrame([("E1", "G8", D(2020, 1, 1), OPEN_DATE, "E2", str(i)) for i in range(50)], HISTORY_SCHEMA)
    log = spark.createDataFrame([("E1", "G8", D(2025, 3, 1), "E2", "TRANSFER", D(2025, 3, 1))] * 500, EVENT_SCHEMA)
    cutoffs = risk.Cutoffs(D(2025, 3, 10), 3)
    [row] = risk.employee_records(history, log, cutoffs).collect()
    assert (len(row["versions"]), len(row["events"])) == (1, 1)
    found = risk.labelled_examples(history, log, cutoffs).collect()
    assert [(r["open_versions"], r["transfers"]) for r in found] == [(50.0, 500.0)] * 3


def test_holdout_without_resignations_has_no_accuracy(spark):
    history, log = _planted(spark, 60)
    [r] = risk.holdout_evaluation(history, log.where("status != 'RESIGNED'"), D(2026, 1, 20), holdout_cutoffs=6).collect()
    assert (r["train_resignations"], r["test_resignations"], r["auc"], r["mean_probability"], r["resigned_share"]) == (0, 0, None, None, 0.0)
    assert r["train_examples"] > 0 and r["test_examples"] > 0
