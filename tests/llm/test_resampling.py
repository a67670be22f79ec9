"""Weights and draws of documents against a count of every feature of every whole text."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from gridweave.llm import queries, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def weights(docs, target, longest, buckets):
    """(doc_id, n_words, n_features, weight) of every row."""
    found = [(i, *features(t, longest, buckets)) for i, t in docs]
    own, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in features(t, longest, buckets)[1])
    s, t = own.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets)))) for b in range(buckets)]
    return [(i, n, len(f), sum(gain[b] for b in f)) for i, n, f in found]


def key(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize("common", [0.0, 0.02, 1.0])
def test_weights_are_those_of_whole_texts(spark, documents, monkeypatch, longest, common):
    monkeypatch.setattr(resampling, "COMMON", common)
    rng = random.Random(longest)
    lines = ["", " ", "one", "The LICENSE line, of all texts", "ÄRGER über é 日本", "a b", "12-b a", "...", *(" ".join(rng.choices("abcdefg", k=6)) for _ in range(20))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(80)] + ["", None, "\n\n", "long b " * 20_000]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, "a b\nc"), (None, None)]
    target = ["a b c\nd", None, "über LICENSE"]
    found = resampling.weigh(documents(rows), documents(enumerate(target)), longest, 50)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(weights(rows, target, longest, 50), key=key)


def test_empty_tables(spark, documents):
    none, some = documents([]), documents([(1, "a b"), (2, None)])
    assert resampling.draw(resampling.weigh(none, some), 10, 1).collect() == []
    assert sorted(tuple(r) for r in resampling.weigh(some, none).collect()) == sorted(weights([(1, "a b"), (2, None)], [], 1, 10_000))


def test_the_highest_scores_are_drawn(spark):
    rows = [(i, 20 + i % 3 - (i % 7 == 0) * 5, 1, i * 37 % 11 * 100) for i in range(500)] + [(None, 50, 1, 0), (4, 21, 1, 400)]
    scored = []
    for i, n, _, w in rows:
        h = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n, w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    enough = sorted((-s, i is not None, i) for i, n, s in scored if n >= 20)
    drawn = Counter((i, -s, rank) for rank, (s, _, i) in enumerate(enough[:len(enough) * 30 // 100], 1))
    found = resampling.draw(spark.createDataFrame(rows, "doc_id long, n_words int, n_features int, weight long"), 30, 9).collect()
    assert Counter((r["doc_id"], r["score"]) for r in found) == Counter((i, s) for i, _, s in scored)
    assert Counter((r["doc_id"], r["score"], r["rank"]) for r in found if r["rank"]) == drawn


def test_query_over_the_tables(spark, small):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    found = queries.resampled_documents(spark, small).collect()
    want = weights(docs, target, 1, 10_000)
    assert sorted((r["doc_id"], r["n_features"], r["weight"]) for r in found) == sorted((i, n, w) for i, _, n, w in want)
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, sum(n >= 20 for _, n, *_ in want) // 10 + 1))
