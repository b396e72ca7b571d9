"""Stored reports hold exactly the rows with a non-NULL, unrepeated key; the rest are rejected."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hierloom.plans import refresh
from hierloom.sources import tables

AS_OF = dt.date(2026, 3, 16)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_persisted_reports_split_by_key(spark, root, tmp_path):
    history = tables.read_history(spark, f"{root}/odd")
    store = str(tmp_path / "reports")
    summary = {r["report"]: (r["rows_written"], r["rows_rejected"])
               for r in refresh.persist_reports(history, AS_OF, store).collect()}
    assert set(summary) == set(refresh.REPORT_KEYS)
    for name, report in refresh.documented_reports(history, AS_OF).items():
        key = refresh.REPORT_KEYS[name]
        rows = report.collect()
        copies = Counter(r[key] for r in rows)
        keep = Counter(tuple(r) for r in rows if r[key] is not None and copies[r[key]] == 1)
        drop = Counter(tuple(r) for r in rows) - keep
        stored = spark.read.parquet(f"{store}/{name}")
        rejected = spark.read.parquet(f"{store}/_rejected/{name}")
        assert stored.columns == report.columns
        assert _rows(stored) == keep
        assert _rows(rejected) == drop
        assert summary[name] == (sum(keep.values()), sum(drop.values()))
