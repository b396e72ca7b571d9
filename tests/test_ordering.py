"""Numbering within groups matches a window row_number, including a hot group and a NULL group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from hierloom.operators.ordering import number_within_groups


def test_numbering_matches_window(spark):
    # One grade holds most rows, one group is NULL, and counts tie so the id decides.
    rows = [("G9" if i % 10 else None if i % 20 == 0 else "G12", i % 7, f"E{i}") for i in range(3000)]
    rows += [("G8", 1, "E-only")]
    df = spark.createDataFrame(rows, "grade string, n int, emp string").repartition(7)
    order = [F.col("n").desc(), F.col("emp").asc_nulls_last()]
    got = number_within_groups(df, "grade", order, "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("grade").orderBy(*order)).cast("bigint"))
    assert got.columns == ["grade", "n", "emp", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_numbering_without_broadcast(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), (None, 5), (None, 4)], "g string, v int")
    got = number_within_groups(df, "g", [F.col("v").asc()], "pos", broadcast_rows=0)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [("a", 1, 1), ("a", 3, 2), ("b", 2, 1), (None, 4, 1), (None, 5, 2)], key=repr)


def test_numbering_empty(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert number_within_groups(df, "g", [F.col("v").asc()], "pos").count() == 0
