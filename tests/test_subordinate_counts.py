"""Subordinate counts against the stored walks of the whole closure."""

import datetime as dt
import random

import pytest

from hierloom.operators import hierarchy as hi
from hierloom.schema import HISTORY_SCHEMA, OPEN_DATE
from pyspark.sql import functions as F


def _by_closure(history):
    closure = hi.hierarchy_closure(history).where("depth >= 2")
    return {tuple(r) for r in closure.groupBy("ancestor").agg(F.count_if(F.col("depth") == 2), F.count(F.lit(1))).collect()}


@pytest.mark.parametrize("seed", range(4))
def test_random_organisation(spark, seed):
    rng = random.Random(seed)
    rows = [(None, "G9", dt.date(2025, 1, 1), OPEN_DATE, "E0", "")]
    for i in range(20):
        for _ in range(rng.choice([1, 1, 1, 2])):  # repeated current rows branch the walk
            boss = rng.randrange(i) if i and rng.random() < 0.9 else rng.randrange(20)  # the latter may close a loop
            rows.append((f"E{i}", "G9", dt.date(2025, 1, 1), OPEN_DATE, rng.choice([f"E{boss}"] * 9 + [None]), ""))
    # A plain loop with a line leading in, and a long line that ends.
    ring = [(f"R{i}", f"R{(i + 1) % 5}") for i in range(5)] + [("R9", "R0")] + [(f"L{i}", f"L{i + 1}") for i in range(9)]
    rows += [(emp, "G9", dt.date(2025, 1, 1), OPEN_DATE, boss, "") for emp, boss in ring]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    assert {tuple(r) for r in hi.subordinate_counts(history).collect()} == _by_closure(history)
