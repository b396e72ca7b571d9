"""Near-duplicate embeddings by a forest of random-projection trees with spill overlap.

Every tree splits the vectors again and again along random projections.  Vectors nearer
to a split than a link is wide go to both sides, so linked vectors seldom part, and
several trees make up for those that do.  Vectors that share a leaf are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.components import connected_components
from hierloom.llm.storage import store

BLOCK = 2000


@dataclass
class ProjectionTree:
    """nodes: (low side, high side, threshold, level) per split; a negative side is leaf -(leaf + 1)."""

    directions: np.ndarray
    nodes: list[tuple[int, int, float, int]]
    leaves: int
    spill: float

    @classmethod
    def grow(cls, sample: np.ndarray, leaf: float, spill: float, rng: np.random.Generator) -> ProjectionTree:
        """Split nodes of more than ``leaf`` sampled vectors where that saves most comparisons; dense nodes stay whole."""
        levels = 2 * max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf))))
        directions = rng.normal(size=(sample.shape[1], max(1, levels)))
        directions /= np.linalg.norm(directions, axis=0)
        tree = cls(directions, [], 0, spill)
        tree._split(sample @ directions, 0, levels, leaf)
        return tree

    def _split(self, points: np.ndarray, level: int, levels: int, leaf: float) -> int:
        if level < levels and len(points) > leaf:
            along = points[:, level]
            places, ordered = np.quantile(along, np.linspace(0.1, 0.9, 17)), np.sort(along)
            below = np.searchsorted(ordered, places + self.spill, "right")
            above = len(points) - np.searchsorted(ordered, places - self.spill, "left")
            work = (below / len(points)) ** 2 + (above / len(points)) ** 2
            if work.min() <= 0.9:
                threshold = float(places[work.argmin()])
                low, high = along <= threshold + self.spill, along >= threshold - self.spill
                at = len(self.nodes)
                self.nodes.append((0, 0, threshold, level))
                sides = self._split(points[low], level + 1, levels, leaf), self._split(points[high], level + 1, levels, leaf)
                self.nodes[at] = (*sides, threshold, level)
                return at
        self.leaves += 1
        return -self.leaves

    def assign(self, unit: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """(rows, leaf) for every leaf that holds a row."""
        along, found, open_nodes = unit @ self.directions, [], [(np.arange(len(unit)), 0 if self.nodes else -1)]
        while open_nodes:
            rows, at = open_nodes.pop()
            if not len(rows):
                continue
            if at < 0:
                found.append((rows, -at - 1))
                continue
            low, high, threshold, level = self.nodes[at]
            value = along[rows, level]
            open_nodes += [(rows[value <= threshold + self.spill], low), (rows[value >= threshold - self.spill], high)]
        return found


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def group_near_vectors(
    embeddings: DataFrame,
    least_cosine: float = 0.98,
    trees: int = 4,
    leaf_size: int = 2000,
    sample: int = 20000,
    seed: int = 0,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors link if their labels are equal and their cosine, in double precision, is at
    least ``least_cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable, and ``kept`` marks the row that
    bears it.  A row links with nothing if its label or vector is NULL, or if the vector
    is empty, zero or has a NULL or non-finite component.  Equal vectors are compared once.

    Splits are fitted on about ``sample`` vectors chosen by a hash; all vectors go
    through the trees.  A leaf is compared in blocks of bounded size, whatever it
    holds, so dense groups need no cap.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", vector.alias("embedding"), F.coalesce(whole, F.lit(False)).alias("whole"))
    rows = rows.withColumn("digest", F.when(F.col("whole"), F.xxhash64("label", "embedding")))
    distinct = store(
        rows.where("whole")
        .groupBy("label", "embedding", "digest")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.struct("first_id", "digest"))
        .withColumn("dimension", F.size("embedding")),
        "distinct-vectors",
    )
    total = distinct.count()
    draw = F.shiftrightunsigned(F.xxhash64("digest"), 11) / float(1 << 53)
    fitted = distinct.where(draw < min(1.0, sample / max(1, total))).select("embedding", "dimension").toPandas()
    rng = np.random.default_rng(seed)
    leaf = max(8.0, leaf_size * min(1.0, sample / max(1, total)))
    # The spill is the typical width of a link at the least cosine, seen along a random direction.
    forests = {
        int(size): [ProjectionTree.grow(_unit(group["embedding"]), leaf, np.sqrt((1 - least_cosine) * 2 / size), rng) for _ in range(trees)]
        for size, group in fitted.groupby("dimension")
    }

    @F.pandas_udf("array<int>")
    def leaves(vectors: pd.Series) -> pd.Series:
        found: list[list[int]] = [[] for _ in range(len(vectors))]
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit, offset = _unit(vectors.iloc[at]), 0
            for tree in forests.get(int(size), [ProjectionTree(np.zeros((size, 1)), [], 1, 0.0)]):
                for members, leaf in tree.assign(unit):
                    for row in at[members]:
                        found[row].append(offset + leaf)
                offset += tree.leaves
        return pd.Series([sorted(x) for x in found])

    placed = store(distinct.withColumn("leaves", leaves("embedding")), "placed-vectors")
    spread = placed.select("*", F.explode("leaves").alias("leaf"))
    keys = ["label", "dimension", "leaf"]
    sizes = spread.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("digest", F.lit(1)), F.col("blocks")).cast("int")
    pairs = (
        spread.join(sizes, keys)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _compare(group, int(key[2]), key[3] == key[4], least_cosine)

    met = pairs.select(*keys, "low", "high", "own", "node", "copies", "embedding", "leaves")
    links = store(
        met.groupBy(*keys, "low", "high").applyInPandas(
            compare, "node struct<first_id: long, digest: long>, root struct<first_id: long, digest: long>, links long"
        ),
        "vector-links",
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "node", "root").withColumnRenamed("component", "root")
    named = (
        placed.select("label", "embedding", "digest", "node", "copies", "first_id")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    named = store(named, "grouped-vectors")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "root").select(
        "label", "embedding", "digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = rows.join(named, ["digest", "label", "embedding"], "left")
    component = F.when(F.col("whole"), F.col("component_id")).otherwise(F.col("vec_id"))
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _compare(group: pd.DataFrame, leaf: int, one_block: bool, least_cosine: float) -> pd.DataFrame:
    """Links found in one block or between two: per vector their number and the least vector of its local group.

    A pair that shares several leaves counts in the first of them only.
    """
    unit, own = _unit(group["embedding"]), group["own"].to_numpy()
    copies, leaves = group["copies"].to_numpy(), group["leaves"].to_numpy()
    earlier = np.full((len(group), max(1, max(int((x < leaf).sum()) for x in leaves))), -1)
    for row, x in enumerate(leaves):
        x = x[x < leaf]
        earlier[row, : len(x)] = x
    counts, roots = np.zeros(len(group), dtype=np.int64), np.arange(len(group))
    found = []
    for a, b in _linked(unit, own, one_block, least_cosine):
        met = np.zeros(len(a), dtype=bool)
        for column in earlier.T:
            met |= ((earlier[b] == column[a][:, None]) & (column[a] >= 0)[:, None]).any(axis=1)
        a, b = a[~met], b[~met]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        found.append((a, b))
    changed = bool(found)
    while changed:
        before = roots.copy()
        for a, b in found:
            least = np.minimum(roots[a], roots[b])
            np.minimum.at(roots, a, least)
            np.minimum.at(roots, b, least)
        roots = roots[roots]
        changed = (roots != before).any()
    linked = np.flatnonzero(counts)
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"node": nodes[linked], "root": nodes[roots[linked]], "links": counts[linked]})


def _linked(unit: np.ndarray, own: np.ndarray, one_block: bool, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with at least the cosine: each pair of one block once, or those between two blocks."""
    left = np.arange(len(unit)) if one_block else np.flatnonzero(own == own.min())
    right = left if one_block else np.flatnonzero(own != own.min())
    for start in range(0, len(left), 256):
        rows = left[start : start + 256]
        a, b = np.nonzero(unit[rows] @ unit[right].T >= least_cosine)
        a, b = rows[a], right[b]
        if one_block:
            a, b = a[a < b], b[a < b]
        if len(a):
            yield a, b
