from __future__ import annotations

import random

import numpy as np
import xxhash

from pitchline.llm import simhash


def naive_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_components(prints, distance):
    root = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            for j, b in prints.items():
                if bin(a ^ b).count("1") <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_documents_match_brute_force(documents):
    random.seed(5)
    base = [random.choice("one two three four five Six É seven".split()) + str(i % 50) for i in range(300)]
    texts = [None, "", " \t", "one", "ONE", "one two three", "Éa", "éa", " ".join(base), " ".join(base)]
    for _ in range(12):
        copy = list(base)
        copy[random.randrange(300)] = "changed"
        texts.append("\n".join(copy))
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = {i: naive_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == naive_components(prints, 4)


def test_chains_and_hot_buckets(spark, monkeypatch):
    """A chain of close fingerprints and a dense group, dealt into chunks of a hot bucket."""
    monkeypatch.setattr(simhash, "CHUNK", 8)
    rng = np.random.default_rng(1)
    prints, value = {}, 0x0123456789ABCDEF
    for i in range(60):
        prints[i] = value
        for bit in rng.choice(64, 3, replace=False):
            value ^= 1 << int(bit)
    for i in range(100, 160):
        prints[i] = 0xFFFF ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64)))
    first = {v: min(i for i in prints if prints[i] == v) for v in prints.values()}
    points = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for v, i in first.items()], "id long, bits long")
    links = simhash.near_links(points, 4)
    from pitchline.llm.components import connected_components
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = naive_components({i: v for v, i in first.items()}, 4)
    assert {i: roots.get(i, i) for i in expected} == expected


def test_drop_keeps_the_columns_and_empty_table(documents):
    docs = documents(["a b c d e", "a b c d e", "x y z"])
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 2}
    assert simhash.near_duplicates(documents([])).count() == 0
