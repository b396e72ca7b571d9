"""Words of many texts and hashes of every run of words, by numpy prefix polynomials.

Hashes are Rabin-Karp polynomials modulo 2**64.  One cumulative sum over a sequence
gives the hash of any stretch of it as a difference of two prefixes, so hashing every
n-gram costs the same for any n.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are taken together up to this many bytes; a longer text is cut between words.
BLOCK_BYTES = 1_000_000
# Odd bases, so that their powers have inverses: one for bytes, two independent ones for words.
BYTE_BASE, WORD_BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
FILTER_BITS = 27


@lru_cache(maxsize=3)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``base`` and of its inverse."""
    def powers(x: int) -> np.ndarray:
        steps = np.full(size, x, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(base), powers(pow(base, -1, 1 << 64))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The hash of ``values[start:end]`` for every pair of ``starts`` and ``ends``."""
    # One size for nearly all blocks, so that few tables of powers are held.
    size = 1 << max(20, len(values).bit_length())
    powers, inverses = _powers(base, size)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix[1:])
    return scramble((prefix[ends] - prefix[starts]) * inverses[starts])


def ngram_hashes(words: np.ndarray, n: int, base: int = WORD_BASE) -> np.ndarray:
    """The hash of the ``n`` words from every word on that has so many after it."""
    starts = np.arange(max(0, len(words) - n + 1))
    return stretch_hashes(words, starts, starts + n, base)


@dataclass
class Words:
    """The words of a block of texts: their hashes, the text each stands in, and its piece of that text."""

    hashes: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def byte_classes(blanks: bytes, ends: bytes = b"") -> np.ndarray:
    """A table of 256 classes: 0 for the bytes of words, 1 for ``blanks``, 2 for bytes that end a piece."""
    classes = np.zeros(256, np.uint8)
    classes[list(blanks)] = 1
    classes[list(ends)] = 2
    return classes


def _cut(raw: bytes, classes: np.ndarray) -> Iterator[bytes]:
    """``raw`` in stretches of about BLOCK_BYTES, cut after a byte that belongs to no word."""
    at = 0
    while at < len(raw):
        end = min(at + BLOCK_BYTES, len(raw))
        while end < len(raw) and classes[raw[end - 1]] == 0:
            end += 1
        yield raw[at:end]
        at = end


def _hash_words(raw: bytes, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, piece) of every word of ``raw``; the piece is the number of piece ends before it."""
    hashes, starts, pieces, at, ended = [], [], [], 0, 0
    for part in _cut(raw, classes):
        data = np.frombuffer(part, np.uint8)
        kinds = classes[data]
        inside = np.concatenate([[False], kinds == 0, [False]])
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        hashes.append(stretch_hashes(data.astype(np.uint64) + np.uint64(1), turns[::2], turns[1::2], BYTE_BASE))
        starts.append(turns[::2] + at)
        piece_ends = np.flatnonzero(kinds == 2)
        pieces.append(np.searchsorted(piece_ends, turns[::2]) + ended)
        at, ended = at + len(part), ended + len(piece_ends)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(pieces)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts of a column in UTF-8; NULL becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_blocks(column: pa.Array, classes: np.ndarray, fold: bool = False) -> Iterator[Words]:
    """The words of a column of texts in order, in blocks of whole texts of about BLOCK_BYTES; ``fold`` lower-cases A-Z."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).tolist()
    first, held = 0, 0
    for i in range(len(sizes) + 1):
        if first < i and (i == len(sizes) or held + sizes[i] > BLOCK_BYTES):
            # The line feed keeps the last word of a text apart from the first of the next.
            raw = b"\n".join(raw_texts(column.slice(first, i - first))) + b"\n"
            hashes, starts, pieces = _hash_words(raw.lower() if fold else raw, classes)
            bounds = np.cumsum([size + 1 for size in sizes[first:i]])
            yield Words(hashes, first + np.searchsorted(bounds, starts, side="right"), pieces)
            first, held = i, 0
        if i < len(sizes):
            held += sizes[i] + 1


def recurring(keys: DataFrame, least: int) -> Broadcast:
    """A filter for the 64-bit hashes that ``keys`` (key, count) holds at least ``least`` times in all.

    The filter has 2**FILTER_BITS bits whatever the size of the table, and the driver
    holds nothing else.  It never rejects a hash that recurs.  The more hashes recur, the
    more others it lets through: what follows must count exactly, and only has more to do.
    """
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    often = keys.groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    rows = (
        often.groupBy(F.shiftright(slot, 15).alias("bucket"))
        .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
        .collect()
    )
    bits = bytearray(1 << (FILTER_BITS - 3))
    for row in rows:
        bits[row["bucket"] << 12 : (row["bucket"] + 1) << 12] = row["bits"]
    return keys.sparkSession.sparkContext.broadcast(bytes(bits))


def passes(filter_bits: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter of ``recurring`` lets each hash through."""
    slots = hashes >> np.uint64(64 - FILTER_BITS)
    bits = np.frombuffer(filter_bits.value, np.uint8)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
