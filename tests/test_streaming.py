"""Streaming jobs: restarts lose and repeat nothing, and results match their batch forms."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from hierloom.operators.events import daily_change_volume
from hierloom.schema import RECORD_SCHEMA
from hierloom.sources import tables as tb
from hierloom.streaming import  state


def _split_records(spark, data_dir: str, parts: int):
    """The record table cut into ``parts`` files of consecutive offsets, in a fresh folder."""
    records = tb.read_records(spark, data_dir)
    folder = tempfile.mkdtemp(prefix="records-")
    bounded = records.withColumn("_part", F.ntile(parts).over(Window.orderBy("partition", "offset")))
    for i in range(1, parts + 1):
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return records, folder


def _stream(spark, folder: str, batch: int):
    return spark.readStream.schema(RECORD_SCHEMA).parquet(f"{folder}/part{batch}")


@pytest.fixture(scope="module")
def small(root):
    return f"{root}/sf0.001"


def test_batches_store_only_what_they_change(spark, tmp_path):
    table, keys = str(tmp_path / "t"), ["id"]
    batches = [[(1, "a"), (2, "a")], [(2, "b"), (None, "b")], [(3, "c")], [(1, "d")]]
    for i, rows in enumerate(batches):
        for _ in range(2):  # the second time, the batch is replayed
            state.upsert(spark.createDataFrame(rows, "id int, x string"), i, table, keys, compact_after=3)

    def read(**limits):
        return {tuple(r) for r in state.read_upserted(spark, table, keys, **limits).collect()}

    assert read() == {(1, "d"), (2, "b"), (None, "b"), (3, "c")}
    assert read(below=3) == {(1, "a"), (2, "b"), (None, "b"), (3, "c")}
    assert read(below=1) == {(1, "a"), (2, "a")}
    assert spark.read.parquet(f"{table}/changes/v=3").count() == 1
    assert spark.read.parquet(f"{table}/base/v=2").count() == 4
