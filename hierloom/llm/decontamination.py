"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so that a benchmark question
with new numbers or names still has the windows of its template.  Windows of
documents and benchmark items are joined by hash; the values that fill the slots
must then agree from window to window within one occurrence of the item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.storage import packed, store, unpacked

# Units of measure and currency, as they stand beside a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yards mile miles mg g kg lb lbs oz pound pounds ml l liter liters litre litres "
    "ms s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "$ € £ usd eur dollar dollars euro euros cent cents % percent mph kph kmh w kw v hz °c °f degrees".split()
)
PUNCTUATION = ".,;:!?()[]{}\"'`«»“”‘’„¿¡*_#|&~<>=/\\-–—+^@…"
SENTENCE_ENDS = (".", "!", "?", ":")
MULTIPLIER = 0x9E3779B97F4A7C15
BITMAP_BITS = 24
WINDOW = "struct<position: long, named: boolean, hash: long, slots: array<string>>"
NAME, NUMBER, UNIT = (xxhash.xxh64_intdigest(kind) & ~15 for kind in ("<name>", "<number>", "<unit>"))
EMPTY, SLOT, CAPITALISED, ENDS = 8, 4, 2, 1


class _Tokens(dict):
    """Hash of each word's canonical form, its low four bits used as marks; computed once per word and batch."""

    def __missing__(self, word: str) -> int:
        core = word.strip(PUNCTUATION)
        marks = ENDS if word.endswith(SENTENCE_ENDS) else 0
        low = core.lower()
        if not core:
            value = UNIT | SLOT if word in UNITS else EMPTY
        elif any(map(str.isdigit, core)):
            value = NUMBER | SLOT
        elif low in UNITS and len(low) > 1:
            value = UNIT | SLOT
        else:
            value = xxhash.xxh64_intdigest(low) & ~15 | (CAPITALISED if core.istitle() else 0)
        self[word] = value | marks
        return value | marks


def template_windows(
    text: str | None, width: int, least_words: int, tokens: _Tokens, wanted: np.ndarray | None = None
) -> Iterator[tuple[int, bool, int, list[str]]]:
    """(position, named, hash, slot values) of the windows of ``width`` words that hold ``least_words`` plain words.

    A capitalised word inside a sentence is a name.  Where a sentence may begin it can be
    either, so windows with such a word come in both forms; ``named`` marks the one that
    takes it for a name.  ``wanted`` is a bitmap of hashes: windows that it lacks are left out.
    """
    words = (text or "").split()
    marked = np.fromiter(map(tokens.__getitem__, words), dtype=np.uint64, count=len(words))
    filled = np.flatnonzero((marked & np.uint64(EMPTY)) == 0)
    marked = marked[filled]
    if len(marked) < width:
        return
    opens = np.concatenate([[True], (marked[:-1] & np.uint64(ENDS)) > 0])
    capitalised = (marked & np.uint64(CAPITALISED)) > 0
    count = len(marked) - width + 1
    opened = np.convolve(capitalised & opens, np.ones(width, dtype=np.int64), "valid") > 0
    for named, name in ((False, capitalised & ~opens), (True, capitalised)):
        slot = name | ((marked & np.uint64(SLOT)) > 0)
        codes = np.where(name, np.uint64(NAME), marked & ~np.uint64(15))
        hashes, slots = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=np.int64)
        for i in range(width):
            hashes = (hashes ^ codes[i : i + count]) * np.uint64(MULTIPLIER)
            hashes ^= hashes >> np.uint64(29)
            slots += slot[i : i + count]
        kept = width - slots >= least_words
        if named:
            kept &= opened
        if wanted is not None:
            bits = hashes >> np.uint64(64 - BITMAP_BITS)
            kept &= (wanted[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) > 0
        signed = hashes.view(np.int64)
        for at in np.flatnonzero(kept).tolist():
            inside = at + np.flatnonzero(slot[at : at + width])
            yield at, named, int(signed[at]), [words[filled[i]].strip(PUNCTUATION).lower() for i in inside]


def best_occurrence(found: list, item: list, width: int, least_share: float) -> tuple[float, float] | None:
    """(share, agreement) of the first occurrence of an item that reaches ``least_share`` in both, or None.

    ``found`` and ``item`` are windows as ``template_windows`` gives them.  The whole
    document is tried first, then every stretch of the item's length, with room for
    insertions.  Where a window repeats, its occurrences are paired in order.
    """
    found, item = sorted(found), sorted(item)
    plain = {position: code for position, named, code, _ in item if not named}
    places = defaultdict(list)
    for position, _, code, slots in item:
        places[code].append((plain[position], slots))
    total = len(set(plain.values()))
    span = int(np.ceil((item[-1][0] - item[0][0] + width) / least_share))

    def judge(windows: list, once: bool) -> tuple[float, float] | None:
        seen, met, values, last = defaultdict(int), set(), defaultdict(lambda: defaultdict(int)), None
        for position, _, code, slots in windows:
            at, own = seen[code], places[code]
            seen[code] += 1
            # In a stretch, further repeats belong to the next occurrence; a window met in its plain form needs no other.
            if position == last or once and at >= len(own):
                continue
            last = position
            key, item_slots = own[at % len(own)]
            met.add(key)
            for a, b in zip(item_slots, slots):
                values[a][b] += 1
        share = len(met) / total
        if share < least_share:
            return None
        slots_met = sum(sum(x.values()) for x in values.values())
        agreement = sum(max(x.values()) for x in values.values()) / slots_met if slots_met else 1.0
        return (share, agreement) if agreement >= least_share else None

    whole = judge(found, False)
    if whole:
        return whole
    positions = np.array([x[0] for x in found])
    ends = np.searchsorted(positions, positions + span)
    for start in np.flatnonzero(ends - np.arange(len(found)) >= least_share * total).tolist():
        stretch = judge(found[start : ends[start]], True)
        if stretch:
            return stretch
    return None


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    least_share: float = 0.8,
    least_words: int = 3,
) -> DataFrame:
    """(doc_id, item_id, share, agreement) for every document that holds a benchmark item.

    ``share`` is the part of the item's distinct template windows that an occurrence
    has; ``agreement`` the part of its slot values that map to one value each throughout
    (1 if there are no slots).  Both must reach ``least_share`` in the whole document or
    in one stretch of the item's length, whatever else the document holds.  Windows are ``width`` words long and need ``least_words`` words
    that are no placeholder, so that lists of numbers or names match nothing.  Items
    with fewer than ``width`` words or no such window, NULL texts and rows without an
    id match nothing.  Repeated rows of either table count once.
    """

    def windows_of(texts: pd.Series, wanted: np.ndarray | None = None) -> pd.Series:
        tokens = _Tokens()
        return texts.map(
            lambda text: [
                {"position": p, "named": n, "hash": h, "slots": s}
                for p, n, h, s in template_windows(text, width, least_words, tokens, wanted)
            ]
        )

    @F.pandas_udf(f"array<{WINDOW}>")
    def item_windows(texts: pd.Series) -> pd.Series:
        return windows_of(texts)

    items = benchmark.where(F.col("item_id").isNotNull()).select(
        "item_id", F.xxhash64("text").alias("version"), item_windows("text").alias("item_windows")
    )
    items = store(items.where(F.size("item_windows") > 0).dropDuplicates(["item_id", "version"]), "item-windows")
    single = items.select("item_id", "version", F.explode("item_windows").alias("window"))
    single = single.groupBy("item_id", "version", F.col("window.hash").alias("hash")).agg(F.count("*").alias("places"))
    plain = F.array_distinct(F.transform(F.filter("item_windows", lambda x: ~x["named"]), lambda x: x["hash"]))
    sizes = items.select("item_id", "version", F.size(plain).alias("windows"))
    # One bit per hash prefix, 2 MB however large the benchmark is: it spares the join most windows of the corpus.
    prefix = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    marks = single.groupBy(F.shiftright(prefix, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - BITMAP_BITS}) & 63))")).alias("bits")
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    for row in marks.collect():
        bitmap[row["word"]] = row["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    @F.pandas_udf(f"array<{WINDOW}>")
    def doc_windows(texts: pd.Series) -> pd.Series:
        return windows_of(texts, shared.value)

    # Texts that share a doc_id are one document; their positions lie far apart.
    start = F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << 30)), 32)
    found = docs.where(F.col("doc_id").isNotNull()).select("doc_id", start.alias("start"), F.explode(doc_windows("text")).alias("window"))
    window = F.col("window").withField("position", F.col("start") + F.col("window.position"))
    found = found.groupBy("doc_id", F.col("window.hash").alias("hash")).agg(F.collect_set(window).alias("windows"))
    met = store(found.join(single, "hash"), "benchmark-windows")
    pair = ["doc_id", "item_id", "version"]
    # No occurrence can have more of the item than all windows together.
    likely = met.groupBy(*pair).agg(F.sum("places").alias("reach")).join(sizes.withColumnRenamed("windows", "all"), ["item_id", "version"])
    likely = likely.where(F.col("reach") >= least_share * F.col("all")).select(*pair)

    @F.pandas_udf("share double, agreement double")
    def judged(found: pd.Series, item: pd.Series) -> pd.DataFrame:
        def windows(rows: list) -> list:
            return [(x["position"], x["named"], x["hash"], list(x["slots"])) for x in rows]

        best = [best_occurrence(windows(a), windows(b), width, least_share) or (None, None) for a, b in zip(found, item)]
        return pd.DataFrame(best, columns=["share", "agreement"], dtype="float64")

    candidates = met.join(likely, pair).groupBy(*pair).agg(F.flatten(F.collect_list("windows")).alias("windows"))
    results = candidates.join(items, ["item_id", "version"]).select("doc_id", "item_id", judged("windows", "item_windows").alias("best"))
    results = results.where(F.col("best.share").isNotNull()).groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return results.select("doc_id", "item_id", "best.share", "best.agreement")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; ``limits`` goes to ``find_benchmark_passages``."""
    leaks = store(find_benchmark_passages(docs, benchmark, **limits).select(F.col("doc_id").alias("leak_id")).distinct(), "leaks")
    return unpacked(packed(docs).join(leaks, F.col("row.doc_id") == F.col("leak_id"), "left_anti"), docs.columns)
