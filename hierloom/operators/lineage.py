"""Materialised intermediate results: checkpoints in the shared folder and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.session import checkpoint_dir

# Largest narrow table (rows) that is broadcast to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the shared checkpoint folder and read it from there.

    Used for intermediate results that later steps read several times (so the
    plan does not recompute them) and for each level of iterative walks (so
    lineage stays short and a lost executor recomputes at most one step).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_within(df: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``broadcast_rows``; pass it materialised."""
    return F.broadcast(df) if df.count() <= broadcast_rows else df
