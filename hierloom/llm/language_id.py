"""Language identification by a byte convolutional network, trained and applied in numpy.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes; the
strongest response of each filter feeds a softmax over the languages.  A filter on
one-hot bytes is a table with one row per byte value, so applying it means adding rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.storage import packed, unpacked

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
CHUNK = 128
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """tables: (widest, 256, filters of all widths); weights: one row per filter and an intercept."""

    languages: list[str]
    tables: np.ndarray
    weights: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, and all responses."""
        span = windows.shape[1] - len(self.tables) + 1
        responses = self.tables[0].take(windows[:, :span], axis=0)
        for i in range(1, len(self.tables)):
            responses += self.tables[i].take(windows[:, i : i + span], axis=0)
        return responses.max(axis=1), responses

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = [self.pooled(windows[i : i + CHUNK])[0] for i in range(0, len(windows), CHUNK)]
        return _softmax(np.vstack(pooled) @ self.weights[:-1] + self.weights[-1])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def text_windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of WINDOW, the last one filled with zeros."""
    raw = text.encode()
    rows = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW)


def train(texts: list[str], labels: list[str], epochs: int = 40, rate: float = 0.02, seed: int = 0) -> ByteNetwork:
    """Fit the network on the first window of each text, half of them cut short, by Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x = np.vstack([text_windows(text)[0] for text in texts])
    cut = rng.integers(8, 2 * WINDOW, len(x))
    x = np.where(np.arange(WINDOW) < cut[:, None], x, 0).astype(np.uint8)
    y = np.eye(len(languages), dtype=np.float32)[[languages.index(label) for label in labels]]
    reach = np.repeat(WIDTHS, FILTERS)
    tables = rng.normal(0, 0.1, (max(WIDTHS), 256, len(reach))).astype(np.float32)
    used = (np.arange(max(WIDTHS))[:, None] < reach)[:, None, :]
    weights = rng.normal(0, 0.1, (len(reach) + 1, len(languages))).astype(np.float32)
    net = ByteNetwork(languages, tables * used, weights)
    moments = [np.zeros_like(p) for p in (net.tables, net.tables, net.weights, net.weights)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), CHUNK):
            batch = order[at : at + CHUNK]
            pooled, responses = net.pooled(x[batch])
            where = responses.argmax(axis=1)
            error = (_softmax(pooled @ net.weights[:-1] + net.weights[-1]) - y[batch]) / len(batch)
            to_weights = np.vstack([pooled.T @ error, error.sum(axis=0)])
            to_pooled = error @ net.weights[:-1].T
            to_tables = np.zeros_like(net.tables)
            rows, columns = np.arange(len(batch))[:, None], np.arange(len(reach))[None, :]
            for i in range(max(WIDTHS)):
                np.add.at(to_tables[i], (x[batch][rows, where + i], columns), to_pooled)
            step += 1
            for k, (value, gradient) in enumerate(((net.tables, to_tables * used), (net.weights, to_weights))):
                m, v = moments[2 * k], moments[2 * k + 1]
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(labelled: DataFrame, per_language: int = 600) -> ByteNetwork | None:
    """A network for the languages of ``labelled`` (text, lang); None if no row has both.

    Trained on about ``per_language`` distinct texts of each language, chosen by a hash,
    one window from a random place of each.  This is the only bounded step.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct = rows.select("lang", F.xxhash64("text").alias("digest")).distinct()
    counts = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - WINDOW)) + 1
    drawn = rows.where(draw < shares[F.col("lang")])
    sample = drawn.select(F.substring("text", place, F.lit(WINDOW)).alias("text"), "lang", F.xxhash64("text").alias("digest")).distinct()
    found = sorted((row["lang"], row["text"]) for row in sample.collect())
    return train([text for _, text in found], [lang for lang, _ in found]) if found else None


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with lang_pred and score, its mean probability over all windows of the text.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if
    there is no network.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if network is None or text is None or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            windows = text_windows(text)
            weights = (windows > 0).sum(axis=1)
            mean = weights @ network.probabilities(windows) / weights.sum()
            found.append((network.languages[int(mean.argmax())], min(1.0, float(mean.max()))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    rows = packed(docs).withColumn("predicted", predict("row.text"))
    return unpacked(rows, docs.columns, lang_pred=F.col("predicted.lang_pred"), score=F.col("predicted.score"))
