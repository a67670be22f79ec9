"""Search and clustering of vectors against plain loops over all of them."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from gridweave.llm import clustering, queries, topk
from gridweave.llm.vectors import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster string, score int"


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y", 0) for i, v in rows], SCHEMA)


def some_vectors(n, width, seed):
    """Groups of similar vectors, some equal, and rows that no search can use."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(30)]
    return rows + [(None, rows[1][1]), (-1, None), (-2, [None] * width), (-3, [math.nan] * width), (-4, [math.inf] + [0.0] * (width - 1))]


def whole(rows, scale):
    return [(i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]


def best(vectors, asked, k):
    found = []
    for q, a in asked:
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, v in vectors if i != q)[:k]
        found += [(q, rank, i, max(min(-s, 2**63 - 1), -(2**63))) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(found)


@pytest.mark.parametrize("n, k, vectors, queries_", [(300, 7, 64, 16), (300, 400, 8192, 2048), (3, 2, 2, 1)])
def test_search_returns_the_highest_products(spark, monkeypatch, n, k, vectors, queries_):
    monkeypatch.setattr(topk, "VECTORS", vectors)
    monkeypatch.setattr(topk, "QUERIES", queries_)
    rows = some_vectors(n, 12, n)
    held = whole_numbers(embeddings(spark, rows), 1024)
    found = topk.highest_products(held, held.where("vec_id % 10 = 0"), k)
    exact = whole(rows, 1024)
    assert sorted(map(tuple, found.collect())) == best(exact, [r for r in exact if r[0] % 10 == 0], k)


def test_search_with_short_and_very_large_vectors_and_repeated_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [-1e30, 1e30]), (4, [3e15, 4e15]), (4, [3e15, 4e15]), (5, [0.5, 0.25, 8.0])]
    held = whole_numbers(embeddings(spark, rows), 1)
    exact = [(i, [max(min(x, 2**63 - 1), -(2**63)) for x in v]) for i, v in whole(rows, 1)]
    asked = [r for r in exact if r[0] != 4] + [exact[4]]
    assert sorted(map(tuple, topk.highest_products(held, held, 3).collect())) == best(exact, asked, 3)


def test_lists_are_not_read_to_their_end_when_few_can_qualify():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 50, (2000, 16)))
    vectors[:5] *= 6
    reading = topk._read_lists(vectors[:3], np.arange(3)[:, None] == np.arange(2000), vectors, 3)
    for query, places in reading:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert set(np.argsort(-scores)[:3]) <= set(places.tolist()) and len(places) <= 12


def test_empty_tables_have_no_neighbours_and_no_clusters(spark):
    none = whole_numbers(embeddings(spark, []), 64, 4)
    assert topk.highest_products(none, none, 3).collect() == []
    found, centroids = clustering.cluster(none, clustering.first_centroids(none, 4, 1), 2)
    assert found.collect() == [] and not len(centroids)


def lloyd(vectors, k, seed, rounds):
    drawn = sorted(vectors, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, nearest(v)[1], min(nearest(v)[0], 2**63 - 1)) for i, v in vectors), centroids


@pytest.mark.parametrize("width, k, scale", [(70, 6, 64), (3, 500, 64), (40, 4, 1e14)])
def test_clusters_are_those_of_whole_vectors(spark, monkeypatch, width, k, scale):
    monkeypatch.setattr(clustering, "ROWS", 50)
    rows = some_vectors(200, width, width) + [(900, [0.5]), (901, [1.0] * (width + 1))]
    held = whole_numbers(embeddings(spark, rows), int(scale), width)
    found, centroids = clustering.cluster(held, clustering.first_centroids(held, k, 1), 3)
    want, last = lloyd([r for r in whole(rows, int(scale)) if len(r[1]) == width], k, 1, 3)
    assert sorted(map(tuple, found.collect())) == want and centroids.tolist() == last


def test_queries_over_the_tables(spark, small):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    exact = whole(rows, 1024)
    found = queries.nearest_vectors(spark, small)
    assert sorted(map(tuple, found.collect())) == best(exact, [r for r in exact if r[0] % 100 == 0], 10)
    want, centroids = lloyd([r for r in whole(rows, 64) if len(r[1]) == 64], 16, 1, 3)
    got = queries.embedding_clusters(spark, small).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"]) and r["inertia"] == sum(d for *_, d in want)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
