"""Top-1-per-group selection and explicit NULL ordering.

Every ordering in this library states where NULLs go, because Spark sorts
NULL first when ascending.  A ``row_number() == 1`` filter is planned as a
WindowGroupLimit, which keeps one row per group on the map side before the
shuffle, so a group holding a third of all rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.operators.lineage import materialise

# Largest (slice, group) table that is broadcast when numbering within groups.
NUMBERING_BROADCAST_ROWS = 1_000_000


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group in ``order`` (NULL keys form a group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_within_groups(df: DataFrame, group: str, order: Sequence[Column], name: str,
                         broadcast_rows: int = NUMBERING_BROADCAST_ROWS) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY order)`` for keys with few values.

    A window partitioned by a key such as a grade sends each whole group to
    one task, however large it is.  Here the rows are instead range-partitioned
    and sorted on (group, order), so every task holds a contiguous sorted slice
    of similar size.  ``monotonically_increasing_id`` gives each row its place
    in its slice; one row per (slice, group) -- at most slices + groups rows --
    carries how many of the group's rows lie in earlier slices.  The sorted rows
    are checkpointed once so both reads see the same slices.  ``order`` must be
    a total order within a group for the numbering to be deterministic.
    """
    key = F.col(group)
    sorted_rows = df.orderBy(key.asc_nulls_last(), *order).withColumn("_pos", F.monotonically_increasing_id())
    tagged = materialise(sorted_rows.withColumn("_slice", F.shiftright("_pos", 33)))
    slices = tagged.groupBy("_slice", key.alias("_group")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialise(slices.select(
        F.col("_slice").alias("_o_slice"), "_group", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    if offsets.count() <= broadcast_rows:
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, (F.col("_slice") == F.col("_o_slice")) & key.eqNullSafe(F.col("_group")))
    number = F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)
    return joined.select(*[tagged[c] for c in df.columns], number.cast("bigint").alias(name))
