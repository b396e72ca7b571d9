"""The generic table writer: any frame, a format and a save mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

SAVE_MODES = ("append", "overwrite", "error", "errorifexists", "ignore")


def write_table(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "error",
                partition_by: list[str] | None = None, as_table: bool = False) -> None:
    """Write ``df`` to ``target``, a path (default) or a catalog table name.

    ``mode`` is append, overwrite, error (fail when the target exists, leaving
    it unchanged) or ignore (do nothing when it exists).
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)
