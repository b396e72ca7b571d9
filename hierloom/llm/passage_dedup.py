"""Removal of passages that repeat across documents, located by Aho-Corasick automata.

A passage recurs if a window of some consecutive words stands in two documents.  Such
windows are confirmed first: hashes of word runs are counted to leave out most text
that stands alone, and the windows that remain are grouped by their own hashes.  The
documents are then dealt into shards.  Each shard compiles the recurring windows it
holds into automata of bounded size and streams all its documents through them, which
finds every occurrence by its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.llm.rolling_hash import CHECK_BASE, byte_classes, ngram_hashes, passes, raw_texts, recurring, scramble, word_blocks
from hierloom.llm.storage import packed, unpacked

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CLASSES = byte_classes(WHITE_SPACE)
# Text that one shard holds, in bytes.
SHARD_BYTES = 3_000_000
# About so many windows go into one automaton, to bound its memory.
AUTOMATON_WINDOWS = 200_000
# Turns the marks of removed words into those of kept ones.
FLIPPED = bytes([1, 0]) + bytes(254)
# Stands for the doc_id of rows without one.
LAST = (1 << 63) - 1
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Per window of words, the least hash among the shorter runs inside it; equal windows have equal anchors."""
    size = (window + 1) // 2
    least = ngram_hashes(words, size)
    reach, wanted = 1, window - size + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return scramble(least)


def _texts(batch: pa.RecordBatch | pa.Table) -> pa.Array:
    column = batch["row"]
    return pc.struct_field(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "text")


def _windows(batch: pa.RecordBatch | pa.Table, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(word hashes, anchors, text, first word) per block; windows across two texts have the text -1."""
    for words in word_blocks(_texts(batch), CLASSES):
        if len(words.hashes) >= window:
            first, last = words.text[: len(words.text) - window + 1], words.text[window - 1 :]
            offset = np.arange(len(first)) - np.searchsorted(first, first)
            yield words.hashes, _anchors(words.hashes, window), np.where(first == last, first, -1), offset


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without the words of every ``window`` that an earlier document holds too.

    Words are runs without ASCII white space, compared exactly.  A word goes if it lies
    in a run of ``window`` consecutive words that also stands in a document with a
    smaller doc_id, judged on the texts as given.  The text becomes the words that stay,
    joined by single blanks; n_words (before) and n_removed are added.  A NULL text has
    no words.  Rows with the same doc_id count as one document, rows without a doc_id
    as one that comes last.

    Shards are dealt by row, so copies of a text spread over all of them, and a passage
    that most documents hold reaches each shard as one pattern.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    rows = packed(docs).select(
        "row", F.coalesce("row.doc_id", F.lit(LAST)).alias("place"),
        F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(shards)).cast("int").alias("shard"))

    text = F.struct("row.text").alias("row")

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, anchors, text, _ in _windows(batch, window):
                # Neighbouring windows mostly share their anchor, which then counts once.
                new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]) & (text >= 0)
                keys, counts = np.unique(anchors[new] & KEY_BITS, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

    shared = recurring(rows.select(text).mapInArrow(count_anchors, "key long, count long"), 2)

    def candidates(words: np.ndarray, anchors: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, hash, checksum) of the windows that may recur."""
        at = np.flatnonzero((text >= 0) & passes(shared, anchors))
        checks = (ngram_hashes(words, window, CHECK_BASE)[at] >> np.uint64(32)).astype(np.uint32)
        return at, ngram_hashes(words, window)[at].view(np.int64), checks.view(np.int32)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, shard = batch["place"].to_numpy(), batch["shard"].to_numpy()
            for words, anchors, text, _ in _windows(batch, window):
                at, prints, checks = candidates(words, anchors, text)
                # A text may go round in circles; each of its windows counts once.
                _, once = np.unique(prints.view(np.uint64) ^ scramble(text[at].astype(np.uint64)), return_index=True)
                at, prints, checks = at[once], prints[once], checks[once]
                columns = [prints, checks, places[text[at]], shard[text[at]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["print", "check", "place", "shard"])

    windows = rows.select(text, "place", "shard").mapInArrow(hash_windows, "print long, check int, place long, shard int")
    # If every row has a shard of its own, the first document is alone in its shard, where nothing goes.
    alone = F.size("shards") == F.col("rows")
    others = F.when(alone, F.array_remove("shards", F.col("first_shard"))).otherwise(F.col("shards"))
    # Dealt out before they are grouped: a set of shards in each task's partial result would double the shuffle.
    confirmed = (
        windows.repartition("print")
        .groupBy("print", "check")
        .agg(
            F.min("place").alias("owner"), F.max("place").alias("last"), F.min_by("shard", "place").alias("first_shard"),
            F.count("*").alias("rows"), F.collect_set("shard").alias("shards"))
        .where(F.col("owner") < F.col("last"))
        .select(F.explode(others).alias("shard"), _joined(F.col("print"), F.col("check").cast("long")).alias("key"), "owner")
    )

    def locate(held: pa.Table, patterns: pa.Table) -> pa.Table:
        texts = [text.split() for text in raw_texts(_texts(held))]
        coded, width = _coded(texts)
        gone, places = [bytearray(len(words)) for words in texts], held["place"].to_pylist()
        for automaton, owners in _automata(held, patterns, candidates, coded, width, window):
            for text, place, drop in zip(coded, places, gone):
                for end, part in automaton.iter(text):
                    last = (end + 1) // width - part
                    for first in range(max(0, last + part - window), last + 1):
                        if owners.get(text[first * width : (first + window) * width], place) < place:
                            drop[first : first + window] = b"\1" * window
        kept = [b" ".join(compress(words, drop.translate(FLIPPED)) if 1 in drop else words) for words, drop in zip(texts, gone)]
        return pa.table({
            "row": held["row"], "kept": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(map(len, texts), pa.int64()),
            "n_removed": pa.array([drop.count(1) for drop in gone], pa.int64())})

    schema = rows.select("row").schema.add("kept", "string").add("n_words", "long").add("n_removed", "long")
    cleaned = rows.groupBy("shard").cogroup(confirmed.groupBy("shard")).applyInArrow(locate, schema)
    return unpacked(cleaned, docs.columns, text=F.col("kept"), n_words=F.col("n_words"), n_removed=F.col("n_removed"))


def _coded(texts: list[list[bytes]]) -> tuple[list[str], int]:
    """Every text with each word as a number of ``width`` characters, and the width.

    Few different characters keep an automaton's nodes small.  The first character of a
    word occurs nowhere else in it, so words match only as a whole.
    """
    numbers = dict.fromkeys(chain.from_iterable(texts))
    width = 1
    while 128**width < len(numbers):
        width += 1
    for number, word in enumerate(numbers):
        digits = [number >> 7 * i & 127 for i in range(width)]
        numbers[word] = bytes([digits[0] + 128, *digits[1:]]).decode("latin-1")
    return ["".join(map(numbers.__getitem__, words)) for words in texts], width


def _automata(held: pa.Table, patterns: pa.Table, candidates, coded: list[str], width: int, window: int):
    """Automata over the recurring passages of a shard, each with the first owner of every window in it.

    A passage is a run of windows in ``patterns``, read where the shard first holds it in
    a document that must lose it.  The automaton knows it by adjoining parts of half a
    window, one of which lies whole in every window.  Its value is the part's length.
    """
    part = (window + 1) // 2
    order = np.argsort(patterns["key"].to_numpy())
    keys, owner = patterns["key"].to_numpy()[order], patterns["owner"].to_numpy()[order]
    places, wanted = held["place"].to_numpy(), np.ones(len(keys), bool)
    automaton, owners = ahocorasick.Automaton(), {}
    for words, anchors, text, offset in _windows(held, window) if len(keys) else ():
        at, prints, checks = candidates(words, anchors, text)
        seen = _joined(prints, checks.astype(np.int64))
        found = np.minimum(np.searchsorted(keys, seen), len(keys) - 1)
        hits = np.flatnonzero((keys[found] == seen) & (owner[found] < places[text[at]]))
        found, first = np.unique(found[hits], return_index=True)
        new = wanted[found]
        wanted[found] = False
        reading = np.argsort(first[new])
        starts = at[hits[first[new][reading]]]
        begin = before = -2
        for start, own in zip(starts.tolist(), owner[found[new][reading]].tolist()):
            source, k = coded[text[start]], int(offset[start])
            if start != before + 1 or not k:
                if len(owners) >= AUTOMATON_WINDOWS:
                    automaton.make_automaton()
                    yield automaton, owners
                    automaton, owners = ahocorasick.Automaton(), {}
                begin = start
            owners[source[k * width : (k + window) * width]] = own
            # The parts that this window completes: the first window of a passage may hold two.
            for shift in range(window - part + 1) if start == begin else (window - part,):
                if (start + shift - begin) % part == 0:
                    automaton.add_word(source[(k + shift) * width : (k + shift + part) * width], part)
            before = start
    if owners:
        automaton.make_automaton()
        yield automaton, owners


def _joined(print_, check):
    """One number for both hashes of a window, which is enough within a shard; for columns and arrays alike."""
    return print_.bitwiseXOR(F.shiftleft(check, 17)) if isinstance(print_, Column) else print_ ^ (check << 17)
