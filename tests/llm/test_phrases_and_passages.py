"""Collocations and repeated passages against plain single-machine versions."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hierloom.llm import jobs, passage_dedup, phrase_mining, rolling_hash

FOLDERS = ["data_dir", "odd_dir"]
LAST = float("inf")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_collocations(rows, least, top=2000, longest=5):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = [word for word in re.split("[\x20\x09]+", piece) if word]
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inner = {
            p[i : i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= count[p[i : i + n]]}
        ranked = []
        for p in candidates.keys() - inner:
            score, k = min((1000 * candidates[p] * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -candidates[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("folder", FOLDERS)
def test_collocations(spark, folder, request):
    docs = jobs.table(spark, request.getfixturevalue(folder), "documents")
    expected = plain_collocations([tuple(r) for r in docs.select("text", "lang").collect()], 4, top=150)
    assert len(expected) >= 100
    assert sorted(tuple(r) for r in phrase_mining.collocations(docs, least=4, top=150).collect()) == expected


def test_colliding_fingerprints_are_told_apart(spark, data_dir):
    docs = jobs.table(spark, data_dir, "documents")
    exact, colliding = (phrase_mining.phrase_counts(docs, least=4, fingerprint_bits=bits).collect() for bits in (64, 6))
    assert len(exact) > 1000 and sorted(exact) == sorted(colliding)


def plain_passages(rows, window=13):
    first = {}
    docs = [(i, LAST if i is None else i, re.findall("[^\x20\x09-\x0d]+", text or "")) for i, text in rows]
    for _, place, words in docs:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, LAST), place)
    found = []
    for doc, place, words in docs:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < place:
                gone.update(range(i, i + window))
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        found.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("limits", [(), (40, 60_000)])
@pytest.mark.parametrize("folder", FOLDERS)
def test_passages(spark, folder, limits, request, monkeypatch):
    if limits:  # many small automata and shards
        monkeypatch.setattr(passage_dedup, "AUTOMATON_WINDOWS", limits[0])
        monkeypatch.setattr(passage_dedup, "SHARD_BYTES", limits[1])
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()]
    found = sorted((tuple(r) for r in jobs.unrepeated_passages(spark, folder).collect()), key=str)
    assert found == plain_passages(rows) and sum(r[2] for r in found) > 1000


@pytest.fixture(scope="module")
def odd(spark):
    """Rows made up for these tests: nulls, repeats, a very long text, and columns named like working ones."""
    shared = " ".join(f"w{i}" for i in range(20))
    texts = [None, "", " \t\n", shared, shared, f"x {shared} y {shared}", "no " * 700_000, "z" * 3_000_000 + " " + shared]
    rows = [(i if i % 5 else None, text, "en" if i % 2 else None, "r", "s", "c") for i, text in enumerate(texts * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, shard string, count string")


def test_odd_rows(odd):
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    cleaned = passage_dedup.drop_repeated_passages(odd)
    assert cleaned.columns == [*odd.columns, "n_words", "n_removed"] and {r["shard"] for r in cleaned.collect()} == {"s"}
    found = cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256)).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain_passages(rows)
    expected = plain_collocations([(r["text"], r["lang"]) for r in odd.collect()], 3)
    assert sorted(tuple(r) for r in phrase_mining.collocations(odd, least=3).collect()) == expected
    for operator in (passage_dedup.drop_repeated_passages, phrase_mining.collocations):
        assert operator(odd.limit(0)).collect() == []


def test_texts_are_cut_only_between_words(monkeypatch):
    texts = pa.array(["some words, of several. lengths\tand so on " * 5, None, "some more words " * 5])
    whole = list(rolling_hash.word_blocks(texts, phrase_mining.CLASSES))
    monkeypatch.setattr(rolling_hash, "BLOCK_BYTES", 7)
    cut = list(rolling_hash.word_blocks(texts, phrase_mining.CLASSES))
    assert len(whole) == 1 and len(cut) > 1
    assert whole[0].hashes.tolist() == [h for block in cut for h in block.hashes.tolist()]
    assert whole[0].text.tolist() == [t for block in cut for t in block.text.tolist()] and whole[0].text.max() == 2
    assert cut[0].piece.tolist() == whole[0].piece[: len(cut[0].piece)].tolist()
