"""Near-duplicates against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import xxhash

from gridweave.llm import simhash
from gridweave.llm.components import components

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a potion of jam and bark near an old stone bridge "


def plain_fingerprint(text):
    """One bit at a time."""
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i: i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_equal_brute_force(spark, documents):
    texts = [None, "", " \t\n", "one", "One", "two words", PROSE * 4, PROSE * 4 + "end", (PROSE * 4).upper(), "ÀÉ ß 日本 x", PROSE * 400, "other " * 50]
    rows = [*enumerate(texts, 10), (3, texts[6]), (3, texts[6])]
    found = simhash.near_duplicates(documents(rows)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.product(prints, prints):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found) == sorted((i, prints[i], root[i]) for i, _ in rows)
    kept = [r["doc_id"] for r in simhash.keep_one(documents(rows)).collect()]
    assert sorted(kept) == sorted(i for i, _ in rows if root[i] == i)


def test_every_pair_within_the_radius_agrees_in_some_table():
    kept = [m % 2**64 for m in simhash.masks(3)]
    assert all(any(not (1 << a | 1 << b | 1 << c) & m for m in kept) for a, b, c in itertools.combinations(range(64), 3))


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = np.random.default_rng(3)
    values = sorted({int(sum(1 << int(b) for b in rng.integers(0, 12, 3))) for _ in range(150)} | {1 << 40, 1 << 63 | 5})
    frame = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.near_links(frame).collect()]

    def classes(pairs):
        root = {v - 2**64 if v >> 63 else v: v for v in values}
        for _ in range(len(values)):
            changed = False
            for a, b in pairs:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
            if not changed:
                return root

    signed = [v - 2**64 if v >> 63 else v for v in values]
    assert classes(links) == classes([(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3])


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99), (None, 5)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(edges, "a", "b").collect()} == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_no_documents(documents):
    assert simhash.near_duplicates(documents([])).collect() == []
