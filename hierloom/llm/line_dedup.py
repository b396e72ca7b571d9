"""Removal of lines that repeat across documents, against levelled sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.storage import packed, store, unpacked

WHITE_SPACE = " \t\n\x0b\x0c\r"
CLEANED = "text string, n_lines long, n_dropped long"


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a stripped, A-Z lower-cased line; None if it has under ``min_chars`` characters."""
    line = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


class LineRuns:
    """The line hashes seen so far, as sorted runs of distinct keys in levels.

    A new batch adds one run to level 0.  When a level holds ``fanout`` runs, they
    are merged into one run of the next level, so a lookup reads few runs and every
    key is rewritten only once a level.  No key stands in two runs.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = []

    def seen(self) -> DataFrame:
        runs = [run for level in self.levels for run in level]
        return _union(runs) if runs else self.spark.createDataFrame([], "key binary")

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Store distinct, unseen keys as one sorted run and compact full levels."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(store(keys.repartition("key").sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = _union(self.levels[level]), []
            self.add(merged, level + 1)


def repeated_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """(doc_id, key) of the lines of one batch that an earlier document holds; adds the new keys to ``runs``.

    ``lines`` has distinct (doc_id, key) rows.  The smallest doc_id of the batch
    keeps a key that no run holds; a NULL doc_id comes after all others.
    """
    firsts = lines.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    fresh = store(firsts.join(runs.seen(), "key", "left_anti").withColumn("fresh", F.lit(True)), "fresh-lines")
    runs.add(fresh.select("key"))
    return (
        lines.join(fresh, "key", "left")
        .where(F.col("fresh").isNull() | ~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("doc_id", "key")
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, batches: int = 4, runs: LineRuns | None = None
) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id holds too.

    Lines are what stands between line feeds; two lines are the same if they agree
    after stripping ASCII white space and lower-casing A-Z.  Lines under
    ``min_chars`` characters always stay, as do repeats within the first document
    that holds them.  Adds n_lines (before) and n_dropped.  A NULL text counts as
    one empty line and becomes ''.  Rows that share a doc_id count as one document.

    The table is taken in ``batches`` ranges of doc_id, smallest first, each
    compared with the runs that the earlier ones left.  Pass ``runs`` to continue
    from earlier tables; their lines then count as held by earlier documents.
    """
    runs = runs or LineRuns(docs.sparkSession)

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({line_key(x, min_chars) for x in (text or "").split("\n")} - {None}))

    @F.pandas_udf(CLEANED)
    def clean(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        cleaned = [_without(text, lines, min_chars) for text, lines in zip(texts, repeated)]
        return pd.DataFrame(cleaned, columns=["text", "n_lines", "n_dropped"])

    lines = docs.select("doc_id", F.explode(keys("text")).alias("key")).distinct()
    lines = store(lines, "lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    repeated = store(
        _union([repeated_lines(lines.where(_between(F.col("doc_id"), *pair)), runs) for pair in zip(bounds, bounds[1:])]),
        "repeated-lines",
    )
    drops = repeated.groupBy("doc_id").agg(F.collect_set("key").alias("keys")).withColumnRenamed("doc_id", "dropped_id")
    rows = packed(docs)
    cleaned = rows.join(drops, F.col("row.doc_id").eqNullSafe(drops["dropped_id"]), "left").select(
        "row", clean("row.text", "keys").alias("cleaned")
    )
    return unpacked(cleaned, docs.columns, **{name: F.col("cleaned")[name] for name in ("text", "n_lines", "n_dropped")})


def _without(text: str | None, repeated: Iterable[bytes] | None, min_chars: int) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    if repeated is None:
        return text or "", len(lines), 0
    repeated = set(repeated)
    kept = [line for line in lines if line_key(line, min_chars) not in repeated]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def _between(value: Column, low: int | None, high: int | None) -> Column:
    """Above ``low`` and up to ``high``; the last range also takes NULLs."""
    above = F.lit(True) if low is None else value > low
    return F.coalesce(above, F.lit(True)) if high is None else above & (value <= high)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
