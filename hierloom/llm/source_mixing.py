"""Mixing of sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key, scaled by its quality weight: -ln(u) / w.
A source's documents taken in the order of their keys are a weighted sample without
replacement, of any size.  Here they are taken until the source's word budget is met.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from hierloom.llm.storage import packed, store, unpacked

SLICES = 4096
LEAST_WEIGHT = 0.25
SYMBOLS = b"!#$%&*+/<=>@\\^_`{|}~"


def measure(text: str | None) -> tuple[int, float]:
    """Words of a text, and its quality weight: from 1 for plain prose down to 0.25 with one symbol a word."""
    raw = (text or "").encode()
    size = len(raw.split())
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return size, max(LEAST_WEIGHT, 1 - symbols / max(1, size))


@F.pandas_udf(StructType().add("size", LongType()).add("weight", DoubleType()))
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=["size", "weight"])


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2
) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row per source.

    Sources ordered by code point (NULL last) take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``max_epochs`` times its source's
    size; the excess is shared anew by weight among the others.  In the end, sources
    are full from the least size per weight upwards, so one pass over that order
    finds how many are full: source k is full if the words left for it and all
    after it, by weight, exceed its limit.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    before = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    onwards = before.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("open_level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("open_level") * F.col("weight"))).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """``docs`` with size, source_size, target and taken: the words that the mix takes of each row.

    A source whose target exceeds its size gives whole epochs first: each document
    once for every time that the source fits in the target.  The rest is a weighted
    sample of whole documents, in the order of their keys, up to the document that
    comes nearest the target.  So ``taken`` is a multiple of ``size``.  Keys depend
    on doc_id, text and ``seed`` alone: reruns agree, and exact repeats of a row are
    taken or left together.  NULL texts have size 0; a NULL source is a source.
    ``targets`` goes to ``source_targets``.

    No source is sorted as a whole.  Words are summed by source and slice of the key
    range; only the slice in which a budget ends is put in order.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = packed(docs).withColumn("source", F.col("row.source")).withColumn("measured", _measured("row.text"))
    rows = rows.withColumn("size", F.col("measured.size")).withColumn("key", -F.log(uniform) / F.col("measured.weight"))
    # exp(-key) lies between 0 and 1, evenly for documents of weight 1.
    rows = rows.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES))
    slim = store(rows.select("source", "size", "key", "slice"), "mixing-keys")
    slices = slim.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    budgets = source_targets(totals, **targets).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    budgets = store(budgets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "budgets")

    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    ends = slices.withColumn("reached", F.sum("words").over(in_source))
    budget = budgets.select(F.col("source").alias("end_source"), "budget")
    ends = ends.join(budget, ends["source"].eqNullSafe(budget["end_source"]))
    ends = ends.where((F.col("reached") >= F.col("budget")) & (F.col("reached") - F.col("words") < F.col("budget"))).select(
        "end_source", F.col("slice").alias("end_slice"), "budget", (F.col("reached") - F.col("words")).alias("base")
    )
    last = slim.join(ends, slim["source"].eqNullSafe(ends["end_source"]) & (slim["slice"] == ends["end_slice"]))
    ties = last.groupBy("source", "key").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"), F.first("base").alias("base"))
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("base") + F.sum("words").over(by_key)
    cuts = (
        ties.withColumn("over", reached - F.col("budget"))
        # The document that crosses the budget is taken if that comes nearer than leaving it.
        .where(F.col("over") <= F.col("words") / 2)
        .groupBy(F.col("source").alias("cut_source"))
        .agg(F.max("key").alias("last_key"))
    )
    ends = ends.select("end_source", "end_slice")
    plan = budgets.join(ends, budgets["source"].eqNullSafe(ends["end_source"]), "left")
    plan = plan.join(cuts, plan["source"].eqNullSafe(cuts["cut_source"]), "left")
    plan = store(
        plan.select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "end_slice", "last_key"),
        "mixing-plan",
    )
    # Without a last key, the budget ends before the first document of its slice.
    chosen = F.coalesce(F.col("key") <= F.col("last_key"), F.col("slice") < F.col("end_slice"), F.lit(False))
    return unpacked(
        rows.join(plan, rows["source"].eqNullSafe(plan["plan_source"]), "left"),
        docs.columns,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.col("size") * (F.col("epochs") + chosen.cast("long")),
    )
