"""SimHash near-duplicate detection by a grid over per-segment bit counts.

A fingerprint's 64 bits are cut into 32 segments of two bits.  The vector of bit
counts (0, 1 or 2 per segment) is an embedding whose Manhattan distance never
exceeds the number of differing bits, so fingerprints within the limit are near
each other on the grid of count vectors.  The grid is joined part by part: if two
vectors differ by at most ``max_bits`` in all, then they differ by at most one in
one of ``max_bits // 2 + 1`` parts.  There, one of the two stands in its own cell
and the other in the same cell or one step below it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.llm.components import connected_components
from hierloom.llm.storage import packed, store, unpacked

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
BLOCK = 1 << 16


def simhash(text: str | None, width: int) -> int:
    """The 64-bit fingerprint of a text as a signed number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    total = max(1, len(words) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    for start in range(0, total, BLOCK):
        block = np.fromiter(digests, dtype="<u8", count=min(BLOCK, total - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, width: int) -> Column:
    """``simhash`` of whole texts; the words are lower-cased (A-Z) runs without white space."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: simhash(text, width)).astype("int64")

    return of(text)


def group_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, kept) for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable through links.  NULL, empty
    and blank texts have fingerprint zero and link like any other.  A row without a
    doc_id takes part, but names its component only if no member has an id (then it
    is NULL).  ``kept`` marks the one (doc_id, text) of each component that stands
    for it; exact repeats of that row share the mark.
    """
    prints = store(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text", width).alias("fingerprint")),
        "fingerprints",
    )
    distinct = store(
        prints.groupBy("fingerprint").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
        ),
        "distinct-fingerprints",
    )
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = members.groupBy("component").agg(F.min("first").alias("kept"))
    named = members.join(firsts, "component").select("fingerprint", "kept")
    return prints.join(named, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("kept.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_hash") == F.col("kept.text_hash"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id."""
    kept = store(
        group_near_duplicates(docs, width, max_bits)
        .where("kept")
        .select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
        .distinct(),
        "kept",
    )
    rows = packed(docs).withColumns({"doc_id": F.col("row.doc_id"), "text_hash": F.xxhash64("row.text")})
    same = rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["text_hash"] == kept["kept_hash"])
    return unpacked(rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]), docs.columns)


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints within ``max_bits`` of each other.

    A cell of many close fingerprints is not expanded into pairs: each member is
    first compared with the cell's least resident, its hub, and only members that
    were linked to no common hub anywhere are then compared pair by pair.
    """
    hubs = _cells(prints, max_bits, steps=False).groupBy("part", "cell").agg(F.min("fingerprint").alias("hub"))
    met = store(
        _cells(prints, max_bits).join(hubs.hint("shuffle_hash"), ["part", "cell"]).where(F.col("fingerprint") != F.col("hub")),
        "grid-meetings",
    )
    to_hubs = met.where(_near(F.col("fingerprint"), F.col("hub"), max_bits)).select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b")
    )
    groups = to_hubs.groupBy(F.col("a").alias("fingerprint")).agg(F.min("b").alias("group"))
    rest = met.join(groups, "fingerprint", "left").withColumn("group", F.least("fingerprint", "group"))
    a, b = rest.where("resident").alias("a"), rest.alias("b")
    between = a.join(
        b,
        (F.col("a.part") == F.col("b.part"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.group") != F.col("b.group"))
        & _near(F.col("a.fingerprint"), F.col("b.fingerprint"), max_bits),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    return to_hubs.unionByName(between)


def _cells(prints: DataFrame, max_bits: int, steps: bool = True) -> DataFrame:
    """Each fingerprint in its own cell of every part of the grid and, with ``steps``, one step above it.

    A segment's count is written in unary (00, 01, 11), so the bits that differ
    between two embeddings number their Manhattan distance.
    """
    parts = max_bits // 2 + 1
    places = []
    for part in range(parts):
        segments = range(SEGMENTS * part // parts, SEGMENTS * (part + 1) // parts)
        mask = _signed(sum(3 << 2 * s for s in segments))
        lows = [0, *(_signed(1 << 2 * s) for s in segments)] if steps else [0]
        places += [F.struct(F.lit(part).alias("part"), F.lit(mask).alias("mask"), F.lit(low).alias("low")) for low in lows]
    counts, low = F.col("counts"), F.col("place.low")
    # A few megabytes of fingerprints become dozens of rows each: spread them before, not after.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    return (
        spread.select("fingerprint", _unary_counts(F.col("fingerprint")).alias("counts"))
        .withColumn("place", F.explode(F.array(*places)))
        .withColumn("moved", counts.bitwiseOR(low).bitwiseOR(F.shiftleft(counts.bitwiseAND(low), 1)))
        .where((low == 0) | (F.col("moved") != counts))
        .select(
            "fingerprint",
            F.col("place.part").alias("part"),
            F.col("moved").bitwiseAND(F.col("place.mask")).alias("cell"),
            (low == 0).alias("resident"),
        )
    )


def _near(a: Column, b: Column, max_bits: int) -> Column:
    """The Manhattan distance of the embeddings as a lower bound, then the differing bits themselves."""
    bound = F.bit_count(_unary_counts(a).bitwiseXOR(_unary_counts(b))) <= max_bits
    return bound & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)


def _unary_counts(bits: Column) -> Column:
    high = F.shiftrightunsigned(bits, 1)
    both = bits.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    either = bits.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(either)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value
