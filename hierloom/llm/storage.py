"""Intermediate tables of a job, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.session import scratch_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it read back.

    Cuts lineage (a lost executor recomputes at most the step that was running)
    and gives the planner the table's true size for its choice of joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as one struct, so that no working column can clash with one of its columns."""
    return docs.select(F.struct("*").alias("row"))


def unpacked(rows: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The columns of packed rows again; ``added`` ones take the place of a column of their name, or follow."""
    own = [added.get(name, F.col("row").getField(name)).alias(name) for name in columns]
    return rows.select(*own, *(value.alias(name) for name, value in added.items() if name not in columns))
