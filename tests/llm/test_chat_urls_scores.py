"""Chat formats, URL templates and language-model scores on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from gridweave.llm import attention, chat, scoring, tokens, urls


def test_texts_that_imitate_markers_come_back_whole(spark):
    # Made-up attempts to forge turns.
    texts = ["<|user|>", "<\\|a<|", "<", "|>", "<\\\\|", "x<|end|>", "", "<<||>\n<|end|>\\", "</s>[INST] ok [/INST]", None]
    rows = spark.createDataFrame([(1, i, role, t) for i, t in enumerate(texts) for role in ("assistant", "u|s\\p")], "conv_id long, turn long, role string, text string")
    formatted = chat.formatted_turns(chat.canonical_turns(rows, "conv_id"))
    whole = "".join(r["formatted"] for r in formatted.orderBy("turn", "formatted").collect())
    assert sorted(chat.read_turns(whole)) == sorted((role, t or "") for t in texts for role in ("assistant", "u|s\\p"))
    found = chat.read_back(formatted).first()
    learned = "".join(t or "" for t in texts)
    assert (found["n_turns"], found["loss_chars"], found["formatted_chars"]) == (20, len(learned), len(whole))
    assert found["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.read_back(formatted.limit(0)).count() == 0


@pytest.mark.parametrize(("record", "schema"), [
    (("hi", "ho"), "prompt string, response string"),
    (("hi", "", "ho"), "instruction string, input string, output string"),
    (([("user", "hi"), ("assistant", "ho")],), "messages array<struct<role:string,content:string>>"),
    (([("human", "hi"), ("gpt", "ho")],), "conversations array<struct<`from`:string,value:string>>"),
])
def test_layouts_lead_to_the_same_turns(spark, record, schema):
    turns = chat.canonical_turns(spark.createDataFrame([(5, *record)], f"id long, {schema}"), "id").orderBy("turn").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in turns] == [(5, "user", "hi"), (5, "assistant", "ho")]


def test_records_of_many_layouts_in_one_table(spark):
    # Made-up exchanges; every record fills the fields of its own layout.
    schema = "id long, prompt string, response string, system string, instruction string, input string, output string, " \
             "messages array<struct<role:string,content:string,name:string>>, source string, text string"
    rows = [(1, "hi", "ho", None, None, None, None, None, "web", "x"), (2, None, None, None, "hi", None, "ho", None, None, None),
            (3, None, None, None, "hi", "more", "ho", None, "web", "x"), (4, None, None, None, None, None, None, [("human", "hi", "n"), ("gpt", "ho", None), None], None, None),
            (5, "hi", "ho", "be kind", None, None, None, None, None, None), (6, "hi", None, None, None, None, None, None, "web", None)]
    found = {}
    for r in sorted(chat.canonical_turns(spark.createDataFrame(rows, schema), "id").collect(), key=lambda r: (r["conv_id"], r["turn"])):
        found.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    plain = [("user", "hi"), ("assistant", "ho")]
    assert found == {1: plain, 2: plain, 3: [("user", "hi"), ("user", "more"), ("assistant", "ho")], 4: [*plain, ("", "")],
                     5: [("system", "be kind"), *plain], 6: [("user", "hi"), ("assistant", "")]}


def test_unknown_layouts_are_named(spark):
    with pytest.raises(ValueError, match="a, b.c"):
        chat.canonical_turns(spark.createDataFrame([(1, 2, (3,))], "id long, a long, b struct<c:long>"), "id")


def test_bad_branches_of_a_host_go(spark):
    pages = [(f"http://h.org/{part}/{i}", part == "bad") for part in ("good", "fine", "bad") for i in range(40)]
    pages += [("http://h.org/bad/new?x", None), ("http://sub.EXAMPLE.com/en/1#a", None), ("http://www.example.com/en/", None), ("http://x.net/es/a", None), ("http://a.com", None), (None, None), ("no url", None)]
    found = urls.judge_urls(spark.createDataFrame([(*p, "x") for p in pages], "url string, bad boolean, host string"), ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]).collect()
    by = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert len(found) == len(pages) and all((by[url][3] == "block") == bad for url, bad in pages if bad is not None)
    assert by["http://h.org/bad/new?x"] == ("h.org", "/bad/new", None, "block")
    assert by["http://sub.EXAMPLE.com/en/1#a"] == ("sub.example.com", "/en/1", "example.com/en/", "block")
    assert by["http://www.example.com/en/"][2:] == ("www.example.com/en/", "allow") and by["http://x.net/es/a"][2:] == ("net/es/", "block")
    assert by["http://a.com"] == ("a.com", "", None, "allow") and by[None] == by["no url"] == ("", "", None, "allow")


def test_small_sections_of_a_large_host_are_told_apart(spark):
    pages = [(f"http://h.org/s{part}/{i}", part == 77) for part in range(120) for i in range(30)]
    pages += [(f"http://h.org/s5/{part}/{i}/x", part == "bad") for part in ("good", "bad") for i in range(30)]
    pages += [(f"http://u.org/{i}/{part}", part == "spam") for part in ("photos", "spam") for i in range(40)]
    pages += [("http://h.org/s77/new", None), ("http://h.org/s5/bad/new/y/" + "z/" * 30, None), ("http://h.org//", None)]
    found = {r["url"]: r for r in urls.judge_urls(spark.createDataFrame(pages, "url string, bad boolean")).collect()}
    assert len(found) == len(pages) and all((found[url]["verdict"] == "block") == bad for url, bad in pages if bad is not None)
    assert found["http://h.org/s77/new"]["verdict"] == "block" and found["http://h.org//"]["template"] == "/"
    assert found["http://u.org/3/spam"]["template"] == "/*/spam" and found["http://h.org/s5/bad/3/x"]["template"] == "/s5/bad/*/x"


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    w = {n: v + rng.standard_normal(v.shape).astype(np.float32) * 0.1 for n, v in attention.new_weights().items()}
    data = attention.cut_windows([rng.integers(0, attention.END, n) for n in (0, 5, 100)])[:3]
    assert data[2].sum() == 1 + 6 + 101
    gradient = attention.new_weights()
    attention.log_probabilities(w, *data, gradient=gradient)
    for name in w:
        at = np.unravel_index(np.argmax(np.abs(gradient[name])), w[name].shape)
        loss, value = [], w[name][at]
        for change in (0.01, -0.01):
            w[name][at] = value + change
            loss.append(-attention.log_probabilities(w, *data).mean(dtype=float))
        w[name][at] = value
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(float(gradient[name][at]), rel=0.05, abs=1e-4)


def test_next_subwords_have_probabilities_that_sum_to_one():
    w = attention.new_weights()
    windows = np.full((attention.VOCABULARY, attention.WINDOW), attention.BEGIN)
    scored = np.zeros(windows.shape, bool)
    scored[:, 0] = True
    found = attention.log_probabilities(w, windows, np.repeat(np.arange(attention.VOCABULARY)[:, None], attention.WINDOW, 1), scored)
    assert np.exp(found.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_scores_of_held_out_texts(spark, documents, monkeypatch):
    monkeypatch.setattr(scoring, "STEPS", 150)
    monkeypatch.setattr(scoring, "HELD_WORDS", 3)  # most words take the join
    rng = random.Random(1)
    made = [" ".join(rng.choices(["the river", "A hill", "old mills", "turned"], k=30)) for _ in range(60)]
    learn, judged = [*enumerate(made[:40]), (40, None)], [*enumerate(made[40:], 50), (90, None), (91, "unseen Unseen"), (91, "unseen Unseen"), (92, "turned " * 3000)]
    found = scoring.score_documents(documents(judged), documents(learn)).collect()
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(w for _, text in learn for w in split(text))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda text: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in split(text))
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == sorted(
        (i, len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(base(t), 6)) for i, t in judged)
    usual = [r["score"] for r in found if r["doc_id"] < 90]
    assert max(usual) < 0 and np.mean(usual) > -60  # even odds among four phrases cost 18, an untrained model over 200
    assert scoring.score_documents(documents([]), documents([])).count() == 0


def test_subwords_are_counted_over_all_texts(spark, documents):
    texts = ["The river's end", "the RIVER 12 12", "", "é½ 日本 river", *["rare words"] * 30]
    encoder = tokens.WordEncoder(tokens.vocabulary())
    ids = np.concatenate([np.frombuffer(x, np.uint32) for x in encoder.encode([t.encode() for t in texts])])
    found = scoring.subword_counts(scoring.word_counts(documents([*enumerate(texts), (99, None)])), tokens.vocabulary())
    assert found.tolist() == np.bincount(ids, minlength=len(encoder.ends)).tolist()
    number, share = scoring.numbering(found)
    assert number[ids].max() < attention.END and np.exp(share[number == attention.OTHER]).sum() == pytest.approx(1)


def test_tasks_train_on_all_their_windows(spark, documents, monkeypatch):
    monkeypatch.setattr(scoring, "CHUNK_RATE", 0.02)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["river", "hill", "old", "mills"], k=60)) for _ in range(4000)]
    number = np.arange(60_000) % attention.END
    start = attention.flat(attention.new_weights())
    weights = scoring.trained(documents(enumerate(texts)).coalesce(1), tokens.vocabulary(), number, start)
    data = attention.cut_windows([number[np.frombuffer(x, np.uint32)] for x in tokens.WordEncoder(tokens.vocabulary()).encode([t.encode() for t in texts[:50]])])[:3]
    before, after = (attention.log_probabilities(attention.shaped(w), *data)[0].mean() for w in (start, weights))
    assert before < -6 and after > -2  # even odds among four words are -1.4
