"""Every query with reference SQL returns the same multiset of rows as that SQL."""

from __future__ import annotations

import pytest

from hierloom.operators import sql as reference
from hierloom.plans import jobs
from tests.compare import duckdb_rows, normalise, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sql(spark, root, name, folder):
    data_dir = f"{root}/{folder}"
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, data_dir))
    d_cols, d_rows = duckdb_rows(data_dir, reference.load(name))
    assert s_cols == d_cols
    left, right = normalise(s_rows), normalise(d_rows)
    assert len(left) == len(right)
    assert left == right
