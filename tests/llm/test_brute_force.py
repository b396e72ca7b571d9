"""The corpus jobs against plain single-machine versions, over whole small tables."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hierloom.llm import jobs

SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts(spark, folder):
    return [tuple(row) for row in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()]


def components(ids, links):
    """Smallest id reachable from every id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_lines(spark, folder):
    docs = texts(spark, folder)
    last = float("inf")
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            key = lower(line.strip(SPACE))
            if len(key) >= 10:
                holders[key].add(last if doc is None else doc)
    expected = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if min(holders.get(lower(x.strip(SPACE)), {last if doc is None else doc})) == (last if doc is None else doc)]
        expected.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = [tuple(row) for row in jobs.deduplicated_lines(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def fingerprint(text):
    words = [w for w in re.split(f"[{SPACE}]+", lower(text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, folder):
    docs = texts(spark, folder)
    prints = [fingerprint(text) for _, text in docs]
    links = [(i, j) for i, j in combinations(range(len(docs)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    groups = components(range(len(docs)), links)
    least = defaultdict(lambda: None)
    for i, (doc, _) in enumerate(docs):
        if doc is not None and (least[groups[i]] is None or doc < least[groups[i]]):
            least[groups[i]] = doc
    expected = [(doc, f"{prints[i]:016x}", least[groups[i]]) for i, (doc, _) in enumerate(docs)]
    found = [tuple(row) for row in jobs.near_duplicate_documents(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_secrets(spark, folder):
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for doc, text in texts(spark, folder):
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        digest = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = [sum(s[1] == kind for s in spans) for kind in range(3)]
        expected.append((doc, *counts, hashlib.sha256(digest.encode()).hexdigest(), digest))
    found = [tuple(row) for row in jobs.document_secrets(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_vectors(spark, folder):
    rows = jobs.table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()
    # Near copies of the table's own vectors, so that there is something to link.
    usable = [r for r in rows if r[1] and r[2] is not None and r[0] is not None and None not in r[1]][:40]
    made = [(10**6 + i, [x * (2 + i % 3) + 0.01 * (k == i) for k, x in enumerate(r[1])], r[2]) for i, r in enumerate(usable)]
    table = spark.createDataFrame([tuple(r) for r in rows] + made, "vec_id long, embedding array<float>, label int")
    from hierloom.llm.embedding_dedup import group_near_vectors

    vectors = [tuple(r) for r in table.collect()]
    good = [i for i, (_, v, label) in enumerate(vectors) if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = []
    for i, j in combinations(good, 2):
        a, b = np.array(vectors[i][1], float), np.array(vectors[j][1], float)
        if vectors[i][2] == vectors[j][2] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
            links.append((i, j))
    assert len(links) >= 40
    groups = components(range(len(vectors)), links)
    least = {g: min((vectors[i][0] for i in groups if groups[i] == g and vectors[i][0] is not None), default=None) for g in set(groups.values())}
    count = np.bincount(np.array(links).ravel(), minlength=len(vectors))
    expected = [(v[0], int(count[i]), least[groups[i]]) for i, v in enumerate(vectors)]
    found = [tuple(row)[:3] for row in group_near_vectors(table, leaf_size=100).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
