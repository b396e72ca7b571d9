"""Mining of word collocations with Rabin-Karp fingerprints.

Every n-gram is hashed by numpy prefix polynomials; no phrase is built as text until
it is known to be frequent.  A first pass over the texts counts hashes of words and
word pairs and keeps a filter of the frequent ones.  The second counts the n-grams
whose pairs are all frequent, exactly, by a fingerprint with a checksum that tells
apart texts sharing it, and with a pointer to a document that holds the phrase.  Only
there the frequent ones are read as text, and the text is checked against both hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.llm.rolling_hash import CHECK_BASE, WORD_BASE, byte_classes, ngram_hashes, passes, raw_texts, recurring, scramble, word_blocks
from hierloom.llm.storage import store
from hierloom.operators.lineage import broadcast_within

# White space and punctuation: blanks part words, the others end a piece, which no phrase crosses.
BLANKS, PIECE_ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
CLASSES = byte_classes(BLANKS, PIECE_ENDS)
TO_BLANK = bytes.maketrans(b"\t", b" ")
TO_END = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))
UNKNOWN = "und"
# Hashes are counted by their upper 48 bits, which compress better; the filter needs no more.
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("count", pa.int64())])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(word hashes, text, piece, hash of the text's language) for the words of a batch."""
    langs = np.array([xxhash.xxh64_intdigest(lang) for lang in batch["lang"].to_pylist()], np.uint64)
    for words in word_blocks(batch["text"], CLASSES, fold=True):
        yield words.hashes, words.text, words.piece, langs[words.text]


def _fingerprints(words: np.ndarray, langs: np.ndarray, n: int, base: int) -> np.ndarray:
    """One hash per ``n`` consecutive words and their language; those that cross a piece must be left out."""
    hashes = ngram_hashes(words, n, base)[: len(words)]
    return scramble(hashes ^ langs[: len(hashes)])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _, piece, langs in _blocks(batch):
            pairs = _fingerprints(words, langs, 2, WORD_BASE)[piece[1:] == piece[:-1]]
            keys = np.concatenate([_fingerprints(words, langs, 1, WORD_BASE), pairs]) & KEY_BITS
            keys, counts = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])


def _frequent_ngrams(words, piece, langs, longest, frequent) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, first words, fingerprints) of the n-grams whose words and pairs all pass the filter.

    The empty n-gram stands before every word, so its count is the number of words.
    """
    yield 0, np.arange(len(words)), _fingerprints(words, langs, 0, WORD_BASE)
    single = _fingerprints(words, langs, 1, WORD_BASE)
    at = np.flatnonzero(passes(frequent, single))
    yield 1, at, single[at]
    pairs = _fingerprints(words, langs, 2, WORD_BASE)
    open_pair = passes(frequent, pairs) & (piece[1:] == piece[:-1])
    chain = open_pair
    for n in range(2, longest + 1):
        if n > 2:
            chain = chain[:-1] & open_pair[n - 2 :]
        at = np.flatnonzero(chain)
        if not len(at):
            return
        yield n, at, (pairs if n == 2 else _fingerprints(words, langs, n, WORD_BASE))[at]


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100, fingerprint_bits: int = 64) -> DataFrame:
    """(lang, phrase, length, count) of the phrases of up to ``longest`` words found at least ``least`` times in a language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends, and
    these at blanks and tabs into words.  A phrase is a run of words within a piece,
    joined by single blanks; overlapping occurrences count.  A NULL text is empty, a
    NULL lang is ``und``.  The empty phrase of length 0 is counted once per word.  Rows repeated in ``docs`` count again.
    ``fingerprint_bits`` makes fingerprints collide for tests; the result stays the same.
    """
    rows = docs.select(
        F.xxhash64("doc_id", "text", "lang").alias("pointer"), "text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")
    )
    frequent = recurring(rows.select("text", "lang").mapInArrow(_count_pairs, "key long, count long"), least)
    kept_bits = np.uint64(((1 << fingerprint_bits) - 1) << (64 - fingerprint_bits))

    def hashed(words, piece, langs):
        """(n, first words, fingerprint, checksum) of every phrase that may be frequent."""
        for n, at, prints in _frequent_ngrams(words, piece, langs, longest, frequent):
            checks = _fingerprints(words, langs, n, CHECK_BASE)[at]
            yield n, at, (prints & kept_bits).view(np.int64), (checks >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pointers = batch["pointer"].to_numpy()
            for words, text, piece, langs in _blocks(batch):
                for n, at, prints, checks in hashed(words, piece, langs):
                    order = np.lexsort((checks, prints))
                    prints, checks = prints[order], checks[order]
                    new = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])]))
                    counts = np.diff(np.append(new, len(prints)))
                    columns = [prints[new], checks[new], counts, pointers[text[at[order[new]]]]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["print", "check", "count", "pointer"])

    counted = rows.mapInArrow(count, "print long, check int, count long, pointer long")
    found = store(
        counted.groupBy("print", "check")
        .agg(F.sum("count").alias("count"), F.min("pointer").alias("pointer"))
        .where(F.col("count") >= least),
        "frequent-phrases",
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, wanted in enumerate(batch["wanted"].to_pylist()):
                counts = {(w["print"], w["check"]): w["count"] for w in wanted}
                prints = np.array([p for p, _ in counts], np.int64)
                row, phrases = batch.slice(i, 1), {}
                text = raw_texts(row["text"])[0].lower().translate(TO_BLANK).translate(TO_END)
                tokens = text.replace(b"\n", b" ").split()
                for words, _, piece, langs in _blocks(row):
                    for n, at, found_prints, checks in hashed(words, piece, langs):
                        hits = np.flatnonzero(np.isin(found_prints, prints))
                        for k in hits:
                            key = (int(found_prints[k]), int(checks[k]))
                            if key in counts and key not in phrases:
                                phrases[key] = (b" ".join(tokens[at[k] : at[k] + n]).decode(), n)
                lang = row["lang"][0].as_py()
                out = [(lang, phrase, n, counts[key]) for key, (phrase, n) in phrases.items()]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("lang", "phrase", "length", "count"), x)) for x in out], schema=PHRASES)

    wanted = found.groupBy(F.col("pointer").alias("at")).agg(F.collect_list(F.struct("print", "check", "count")).alias("wanted"))
    holders = broadcast_within(found.select(F.col("pointer").alias("at")).distinct())
    texts = rows.join(holders, rows["pointer"] == holders["at"], "left_semi").dropDuplicates(["pointer"])
    return texts.join(wanted, texts["pointer"] == wanted["at"]).select("text", "lang", "wanted").mapInArrow(
        read, "lang string, phrase string, length int, count long")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 5, least: int = 100, fingerprint_bits: int = 64) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words keep together most.

    For phrases of two words or more in ``phrase_counts``, ``a`` is the phrase's count and
    ``n`` the number of words of the language.  Cut in two, its parts have the counts ``l``
    and ``r``; the score is 1000 * a * n / (l * r), rounded down, at the cut where that is
    least (then the first).  It tells how much more often the parts meet than by chance.
    A phrase that occurs only within one longer phrase is left out.  Ties go to the greater
    count, then by text.  An empty table gives no rows.
    """
    phrases = store(phrase_counts(docs, longest, least, fingerprint_bits), "phrases")
    words = F.split("phrase", " ")
    longer = phrases.where(F.col("length") >= 2)

    def part(start, length) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    inner = longer.where(F.col("length") >= 3).select(
        "lang", "phrase", "length", "count", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inner = inner.select(
        "lang", "count", F.explode(F.transform(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1), lambda i: part(i, F.col("size")))).alias("phrase"))
    # A part is never found less often than the whole, so equal counts mean that it is never found elsewhere.
    candidates = longer.join(inner.distinct(), ["lang", "phrase", "count"], "left_anti")

    cuts = candidates.select("lang", "phrase", "length", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("length") - F.col("k")))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    totals = phrases.where(F.col("length") == 0).select("lang", F.col("count").alias("n"))
    score = F.expr("CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) DIV (CAST(l AS DECIMAL(17,0)) * CAST(r AS DECIMAL(17,0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    least_cut = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least_cut.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
