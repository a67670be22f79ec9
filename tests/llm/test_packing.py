"""Packing: exact ids, nothing lost, nothing overlapping, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridweave.llm import packing, tokens


def whole(texts):
    """Each text's ids by the tokenizer itself, as bytes."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_words_give_the_ids_of_whole_texts():
    rng = random.Random(1)
    parts = ["it's", " ", "the", "HOUSE", "é", "é", "ß", "ẞ", "<|endoftext|>", "½", "12", "...", "'LL", "\n", " ", "\u0085", "\x1c", "日本", "ΟΔΟΣ", "İ", "-", "«a»", "́", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    assert tokens.WordEncoder(tokens.vocabulary()).encode([t.encode() for t in texts]) == whole(texts)


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    encoder, texts = tokens.WordEncoder(tokens.vocabulary()), ["a b c d e f g", "h i j k a b", "a h z"]
    assert [encoder.encode([t.encode()])[0] for t in texts] == whole(texts)


def test_forgetting_parts_of_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 2)
    monkeypatch.setattr(tokens, "REMEMBERED_PARTS", 3)
    encoder, texts = tokens.WordEncoder(tokens.vocabulary()), ["river-bed river's, 12", "", "bed's bank bank 日本 river", " bank12 <|x "]
    assert encoder.encode([t.encode() for t in texts]) == whole(texts)
    assert [encoder.encode([t.encode()])[0] for t in texts] == whole(texts)
    assert (len(encoder.known), len(encoder.known_parts)) == (2, 3)


def test_a_word_is_looked_up_once_however_often_it_occurs():
    class Counted(dict):
        looked_up = 0

        def get(self, word):
            self.looked_up += 1
            return super().get(word)

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    encoder, texts = tokens.WordEncoder(tokens.vocabulary()), ["river bank " * 500, "bank"]
    encoder.known = Counted()
    assert encoder.encode([t.encode() for t in texts]) == whole(texts)
    assert encoder.known.looked_up <= 4


@pytest.mark.parametrize("size", [16, 2048])
def test_every_document_is_packed_whole(spark, documents, size):
    rng = random.Random(2)
    texts = [None, "", *(" ".join(rng.choices(["river", "Hill", "12", "é!"], k=rng.choice([1, 5, 20, 300]))) for _ in range(150)), "long " * 5000]
    rows = packing.pack_documents(documents([*enumerate(texts), (7, texts[7])]), size).collect()
    ids = [x + bytes(4) for x in whole([t or "" for t in texts])]
    want = Counter((i, at // size, at, min(size, len(x) // 4 - at), zlib.crc32(x[4 * at: 4 * (at + size)])) for i, x in [*enumerate(ids), (7, ids[7])] for at in range(0, len(x) // 4, size))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= size


@pytest.mark.parametrize("lengths", [[], [5], [2048] * 3, [683] * 10, list(range(1, 2049)), [1400] * 500 + [600] * 500 + [48] * 400])
def test_plans_place_each_number_once_in_few_sequences(lengths):
    plan = packing.Plan(dict(Counter(lengths)), 2048)
    runs = sorted(plan.runs)
    filled = Counter()
    for i, (length, first, sequence, _, each) in enumerate(runs):
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else lengths.count(length)
        assert end > first
        for n in range(end - first):
            filled[sequence + n // each] += length
    assert sum(filled.values()) == sum(lengths) and max(filled.values(), default=0) <= 2048 and len(filled) == plan.sequences
    if len(set(lengths)) > 1:
        assert plan.sequences <= 1.02 * sum(lengths) / 2048 + 1


def test_configurations_reach_the_known_optimum():
    chosen = packing.configurations(np.array([6, 4]), np.array([10.0, 10.0]), 10)
    assert sum(times for _, times in chosen) == pytest.approx(10)


def test_sequences_hold_the_ids(documents):
    rows = packing.sequences(documents([(1, "a b"), (2, "c"), (3, None)]), 2048).collect()
    texts = dict(zip((1, 2, 3), whole(["a b", "c", ""])))
    assert len(rows) == 1 and bytes(rows[0]["ids"]) == b"".join(texts[i] + bytes(4) for i in rows[0]["doc_ids"])


def test_the_corpus_ends_as_sequences_of_tokens(spark, documents):
    texts = ["a b", "long " * 3000, None]
    rows = corpus_pipeline.packed(spark, documents([*enumerate(texts)]), "").collect()
    ids = Counter(x for text in whole([t or "" for t in texts]) for x in np.frombuffer(text + bytes(4), np.uint32).tolist())
    assert Counter(x for r in rows for x in np.frombuffer(r["ids"], np.uint32).tolist()) == ids
    assert max(len(r["ids"]) for r in rows) <= 4 * 2048


def test_no_documents(documents):
    assert packing.pack_documents(documents([])).count() == 0
