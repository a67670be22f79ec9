"""Personal data, language, quality, benchmark leaks and repeated passages on made-up texts."""

from __future__ import annotations

import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from gridweave.llm import decontaminate, language, pii, quality, repeats

# Invented identifiers, as the rules for plain ones state them.
RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    def fits(kind, found):
        digits = [int(d) for d in found if d.isdigit()]
        doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in found.split(".")), "card": 14 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]
    return sorted((m.start(), m.end(), kind) for kind, rule in RULES.items() for m in re.finditer(rule, text) if fits(kind, m[0]))


def test_plain_identifiers_equal_the_rules():
    rng = random.Random(5)
    parts = ["a@b.c", "@", ".", " ", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "+1", "x", "-", "0", "é", "\n", "000.0.0.1"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert sorted(pii.plain_spans(text)) == plain(text), text


@pytest.mark.parametrize(("text", "found"), [
    ("write to jo (at) mail [dot] example (dot) com now", "jo (at) mail [dot] example (dot) com"),
    ("ask jo at example dot org", "jo at example dot org"),
    ("call plus four nine one seven six 5 five five 0 one two", "plus four nine one seven six 5 five five 0 one two"),
    ("call +four-nine-one-seven-six-five-five-five-zero-one today", "+four-nine-one-seven-six-five-five-five-zero-one"),
    ("jо@еxample.com", "jо@еxample.com"),
    ("host 192 dot 168 dot 1 dot 20!", "192 dot 168 dot 1 dot 20"),
    ("look at me, one or two of them dot the map", None), ("", None),
])
def test_disguised_identifiers_keep_their_places(text, found):
    spans = pii.disguised_spans(text, pii.plain_spans(text))
    assert [text[a:b] for a, b, _ in spans] == ([found] if found else [])


def test_masking_keeps_rows_and_columns(documents):
    rows = [(1, "mail a@b.de or 1.2.3.4"), (2, None), (3, ""), (3, ""), (4, "plain")]
    found = {(r["doc_id"], r["text"], r["n_chars"], r["group"]) for r in pii.mask_personal_data(documents(rows)).collect()}
    assert found == {(1, "mail [EMAIL] or [IP]", 20, "g"), (2, None, None, "g"), (3, "", 0, "g"), (4, "plain", 5, "g")}
    assert pii.find_personal_data(documents([])).count() == 0


def test_languages_of_held_out_texts(spark, documents):
    words = {"en": "the and with that which house of from when they", "de": "der und mit dass welche haus von aus wenn sie", "fr": "le et avec que laquelle maison de depuis quand ils"}
    rng = random.Random(1)
    made = [(i, lang, " ".join(rng.choices(words[lang].split(), k=40))) for i, lang in enumerate(list(words) * 20)]
    learn = spark.createDataFrame([*made[:30], (900, None, "zz zz"), (901, "en", None)], "doc_id long, lang string, text string")
    judged = [*((i, t) for i, _, t in made[30:]), (70, None), (71, "12 !? 34"), (72, "a"), (73, "")]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(documents(judged), language.profiles(learn)).collect()}
    assert {i: found[i][0] for i, _, _ in made[30:]} == {i: lang for i, lang, _ in made[30:]}
    assert found[70] == found[71] == found[73] == ("und", 0.0) and all(0 <= s <= 1 for _, s in found.values())
    kept = [r["doc_id"] for r in language.keep_identified(documents(judged), language.profiles(learn)).collect()]
    assert set(kept) == {i for i, _ in judged} - {70, 71, 73}
    assert {r["lang_pred"] for r in language.identify(documents(judged), language.profiles(learn.limit(0))).collect()} == {"und"}


def test_statistics_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(400):
        text = "".join(rng.choices(["a", "b", " ", " ", "\n", "#", "é", "\t", "ab "], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        again = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
        assert quality.statistics(text) == (len(words), sum(map(len, words)), text.count("#"), sum(line in lines[:i] for i, line in enumerate(lines)), len(again))


def test_outliers_go_and_normal_texts_stay(documents):
    rng = random.Random(3)
    words = "a river runs through green hills where old mills once turned and people told long stories about winter".split()
    normal = [(i, " ".join(rng.choices(words, k=rng.randint(60, 200)))) for i in range(60)]
    junk = [(100 + i, " ".join(f"{w}###$$$" for w in rng.choices(words, k=80))) for i in range(8)]
    found = {r["doc_id"]: r for r in quality.judge(documents([*normal, *junk, (200, None), (201, "short"), (202, "same words " * 60)])).collect()}
    assert {i for i, r in found.items() if r["kept"]} == {i for i, _ in normal}
    assert {i for i, r in found.items() if r["base_failed"]} == {200, 201, 202} and len(found) == 71
    assert quality.judge(documents([])).count() == 0


def test_repeated_lines_alone_make_an_outlier(documents):
    rng = random.Random(6)
    words = "a river runs through green hills where old mills once turned and people told long stories about winter".split()
    line = lambda: " ".join(rng.choice(words) + rng.choice("abcdefgh") + rng.choice("abcdefgh") for _ in range(10))
    normal = [(i, "\n".join(line() for _ in range(rng.randint(8, 20)))) for i in range(60)]
    again = line()
    found = {r["doc_id"]: r for r in quality.judge(documents([*normal, (100, "\n".join([again, *(line() for _ in range(11)), *[again] * 8]))])).collect()}
    assert not found[100]["base_failed"] and 40 <= 100 * found[100]["n_repeat_words"] / found[100]["n_words"] <= 50
    assert {i for i, r in found.items() if not r["kept"]} == {100}


def test_leaks_are_found_with_changed_words(spark, documents):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=20))) for i in range(30)]
    benchmark = spark.createDataFrame([*items, (50, None), (51, "too short"), items[0]], "item_id long, text string")

    def hidden(text, changed):
        words = text.split()
        for at in changed:
            words[at] = "changed"
        return " ".join([*rng.choices(vocabulary, k=50), *words, *rng.choices(vocabulary, k=50)])

    leaked = [(i, hidden(t, rng.sample(range(20), i % 4))) for i, t in items]
    clean = [(100 + i, " ".join(rng.choices(vocabulary, k=300))) for i in range(30)]
    docs = documents([*leaked, *clean, (200, None), (201, "")])
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, benchmark).collect()} == {(i, i) for i, _ in items}
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, benchmark).collect()} == {i for i, _ in clean} | {200, 201}
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", range(12, 18))
def test_one_or_two_changed_words_anywhere_hide_no_item(size):
    words = [f"w{i}" for i in range(size)]
    index = decontaminate.Passages([(7, [w.encode() for w in words])])
    for changed in itertools.combinations_with_replacement(range(size), 2):
        text = " ".join(["before", *("changed" if i in changed else w for i, w in enumerate(words)), "after"])
        assert [item for item, *_ in index.find(text.encode())] == [7], changed


def test_benchmark_in_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_WORDS", 25)
    items = [(i, " ".join(f"x{i}y{j}" for j in range(15))) for i in range(4)]
    found = decontaminate.leaks(documents([(i, f"before {t} after") for i, t in items]), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["n_agree"]) for r in found.collect()) == [(i, i, 15) for i in range(4)]


def test_repeated_passages_keep_their_first_place(documents):
    passage = "Shared words stand here in one long line. They go on for quite a while, as such texts do. Then they end."
    rows = [(1, f"First of all.\n{passage}\nNothing more."), (2, f"Quite another start. {passage} And another end."), (3, "All new. Nothing shared."), (4, None), (5, ""), (6, f"{passage} Own words. {passage}")]
    found = {r["doc_id"]: r["text"] for r in repeats.without_repeats(documents(rows)).collect()}
    assert found == {1: rows[0][1], 2: "Quite another start.  And another end.", 3: rows[2][1], 4: None, 5: "", 6: " Own words. "}
    assert repeats.repeated_passages(documents(rows)).where(F.col("doc_id") == 1).count() == 0
    assert repeats.repeated_passages(documents([*rows, *rows])).count() == repeats.repeated_passages(documents(rows)).count()
    assert repeats.repeated_passages(documents([])).count() == 0


def test_long_passages_without_two_whole_sentences_go(documents):
    rng = random.Random(7)
    made = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    line = made(60)
    rows = [(i, f"{made(20)}\n{line}\n{made(20)}") for i in range(3)]
    found = {r["doc_id"]: r["text"] for r in repeats.without_repeats(documents(rows)).collect()}
    assert found == {0: rows[0][1], **{i: t.replace(line, "") for i, t in rows[1:]}}
    inside = [made(51) for _ in range(40)]  # 51 words within longer sentences
    inside = [(t, f"{made(30)} {t}\u3000{made(30)}", f"{made(7)} {t}  {made(9)}") for t in inside]
    rows = [(i, p[1]) for i, p in enumerate(inside)] + [(100 + i, p[2]) for i, p in enumerate(inside)]
    found = {r["doc_id"]: r for r in repeats.repeated_passages(documents(rows)).collect()}
    assert set(found) == {100 + i for i in range(40)}
    for i, (passage, _, text) in enumerate(inside):
        cut = text[found[100 + i]["start"]: found[100 + i]["end"]]
        assert cut in passage and len(cut.split()) == found[100 + i]["n_words"] >= repeats.RUN and found[100 + i]["first_doc_id"] == i


def test_texts_of_small_groups_are_judged_too(spark):
    rng = random.Random(8)
    words = "a river runs through green hills where old mills once turned and people told long stories about winter".split()
    text = lambda end="": " ".join(w + end for w in rng.choices(words, k=100))
    normal = [(i, text(), "en", f"s{i % 20}") for i in range(100)] + [(100, text(), "de", "s0"), (101, text(), None, None)]
    junk = [(200, text("###$$$"), "en", "s1"), (201, text("###$$$"), "de", "s1"), (202, text("###$$$"), None, "s1")]
    found = quality.judge(spark.createDataFrame([*normal, *junk], "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == 105 and {r["doc_id"] for r in found if not r["kept"]} == {200, 201, 202}


@pytest.mark.parametrize("n", [1, 2, 7, 20])
def test_tables_of_few_texts_are_judged_too(documents, n):
    rng = random.Random(n)
    words = [["a", "to", "river", "runs", "through", "green", "hills"], ["wasser", "unter", "der", "brücke", "zwischen", "hügeln"]]
    normal = [(i, " ".join(rng.choices(words[i % 2], k=100 + i)) + f" {i}") for i in range(n)]
    normal = [(i, " ".join(w + rng.choice("aeiou") + rng.choice("nrst") for w in t.split())) for i, t in normal]
    junk = [(100, " ".join(f"{rng.choice(words[0])}{rng.randint(0, 999)}###$$$" for _ in range(80)))] if n > 2 else []
    found = quality.judge(documents([*normal, *junk])).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if r["kept"]} == {i for i, _ in normal}


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000, "1" * 1_000_000, "(" + " " * 1_000_000 + "x", "a. " + "\t" * 1_000_000 + "b\n"])
def test_long_runs_take_no_longer_than_other_texts(text):
    start = time.perf_counter()
    pii.disguised_spans(text, pii.plain_spans(text))
    repeats.sentences(text)
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize(("text", "left"), [  # invented identifiers, plain at first and disguised further on
    ("write to jo@mail.exаmple.com today", "write to [EMAIL] today"),
    ("call +49 30 1234 567 eight nine now", "call [PHONE] now"),
    ("jo@mail.example.com and +49 30 1234567", "[EMAIL] and [PHONE]"),
])
def test_no_part_of_an_identifier_is_left(text, left):
    plain_ones = pii.plain_spans(text)
    assert pii.masked(text, plain_ones + pii.disguised_spans(text, plain_ones)) == left
