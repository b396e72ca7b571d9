"""Quality classifier from weak labels.

Heuristic labellers with overlapping tasks object to documents that look like junk.
Expectation-maximisation over the counts of all patterns of objections estimates how
often each labeller objects to junk and to good text, and gives each pattern a
posterior.  A linear scorer over hashed text features learns those posteriors and
decides on its own.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from hierloom.llm.storage import packed, unpacked

LABELLERS = ("symbols", "symbol_ends", "capitals", "repeats", "sentences", "word_length", "variety")
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~!"
MARKS = bytes.maketrans(SYMBOLS, b"#" * len(SYMBOLS))
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLOTS = 2048
BLOCK = 1 << 20


def objections(text: str | None) -> list[bool]:
    """Whether each labeller objects to a text; none objects to a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return [False] * len(LABELLERS)
    marked = raw.translate(MARKS)
    ends = raw.count(b".") + raw.count(b"?") + raw.count(b"!")
    return [
        (len(raw) - len(raw.translate(None, SYMBOLS))) / n > 0.4,
        (marked.count(b"# ") + marked.count(b"#\n") + marked.endswith(b"#")) / n > 0.25,
        (len(raw) - len(raw.translate(None, CAPITALS))) / n > 2,
        sum(map(eq, words, words[1:])) / n > 0.2,
        n > 100 * max(1, ends),
        not 2 < len(raw) / n < 20,
        n >= 20 and len(set(words)) < 2.5 * n**0.5,
    ]


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """P(good) of each pattern of objections, by expectation-maximisation with independent labellers.

    ``patterns`` has one row of objections per pattern, ``counts`` its documents.  The
    start trusts every objection; rates keep off 0 and 1 by one document of each kind.
    """
    good = np.where(patterns.any(1), 0.1, 0.9)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for weight, sign in ((good * counts, 1), ((1 - good) * counts, -1)):
            rates = (weight @ patterns + 1) / (weight.sum() + 2)
            odds += sign * (np.log(weight.sum() + 1) + patterns @ np.log(rates) + ~patterns @ np.log(1 - rates))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def features(text: str | None) -> np.ndarray:
    """Hashed counts of byte triples and of directly repeated words, as square roots of their shares."""
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    counts = np.zeros(SLOTS)
    for start in range(0, max(0, len(raw) - 2), BLOCK):
        block = raw[start : start + BLOCK + 2].astype(np.uint32)
        triples = (block[:-2] << 16) | (block[1:-1] << 8) | block[2:]
        counts += np.bincount((triples * np.uint32(2654435761)) >> np.uint32(21), minlength=SLOTS)
    words = (text or "").split()
    counts[-1] += 5 * sum(map(eq, words, words[1:]))
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_scorer(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-5) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression on soft labels, by Adam."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        gradient = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(x) + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


@F.pandas_udf(ArrayType(BooleanType()))
def _objections(texts: pd.Series) -> pd.Series:
    return texts.map(objections)


@F.pandas_udf(BinaryType())
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: features(text).astype(np.float16).tobytes())


def score_quality(docs: DataFrame, sample: int = 4000, threshold: float = 0.5) -> DataFrame:
    """``docs`` with quality (0 to 1) and accepted (quality of at least ``threshold``).

    Objections are counted over all documents.  The scorer is fitted on about
    ``sample`` distinct texts, half of them likely good and half likely junk, chosen by a
    hash; this is the only bounded step.  A text without words (NULL,
    empty or blank) has quality 0.
    """
    rows = packed(docs)
    worded = rows.where(F.col("row.text").rlike(r"[^ \t-\r]"))
    patterned = worded.select(_objections("row.text").alias("pattern"), F.xxhash64("row.text").alias("digest"))
    copies = patterned.groupBy("pattern", "digest").count()
    counted = copies.groupBy("pattern").agg(F.sum("count").alias("count"), F.count("*").alias("texts")).collect()  # at most 2 ** labellers rows
    weights = np.zeros(SLOTS + 1)
    if counted:
        patterns, counts = np.array([row["pattern"] for row in counted]), np.array([row["count"] for row in counted])
        good = pattern_posteriors(patterns, counts)
        texts = np.array([row["texts"] for row in counted])
        sides = {side: texts[(good >= 0.5) == side].sum() for side in (False, True)}
        share = {tuple(p): min(1.0, sample / 2 / sides[g >= 0.5]) for p, g in zip(patterns.tolist(), good)}
        label = {tuple(p): float(g) for p, g in zip(patterns.tolist(), good)}

        @F.pandas_udf("share double, label double")
        def known(texts: pd.Series) -> pd.DataFrame:
            found = [tuple(objections(text)) for text in texts]
            return pd.DataFrame({"share": [share[p] for p in found], "label": [label[p] for p in found]})

        draw = F.shiftrightunsigned(F.xxhash64("row.text"), 11) / float(1 << 53)
        drawn = (
            worded.where(draw < max(share.values()))
            .select("row.text", draw.alias("draw"))
            .dropDuplicates(["draw"])
            .withColumn("known", known("text"))
            .where(F.col("draw") < F.col("known.share"))
            .select("draw", _features("text").alias("features"), "known.label")
            .collect()
        )
        drawn.sort(key=lambda row: row["draw"])
        if drawn:
            x = np.frombuffer(b"".join(row["features"] for row in drawn), dtype=np.float16).reshape(-1, SLOTS)
            y = np.array([row["label"] for row in drawn])
            weights = fit_scorer(x.astype(np.float32), y)
            # The sample holds as much junk as good text: set the odds back to those of all documents.
            everywhere, sampled = (good @ counts + 1) / ((1 - good) @ counts + 1), (y.sum() + 1) / ((1 - y).sum() + 1)
            weights[-1] += np.log(everywhere / sampled)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> float:
            if not (text or "").strip():
                return 0.0
            return float(1 / (1 + np.exp(-(features(text) @ weights[:-1] + weights[-1]))))

        return texts.map(of).astype("float64")

    scored = rows.withColumn("quality", score("row.text"))
    return unpacked(scored, docs.columns, quality=F.col("quality"), accepted=F.col("quality") >= threshold)
