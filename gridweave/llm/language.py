"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent runs of one to three characters, most
frequent first. A document gets such a list too, and goes to the language whose profile is
nearest by the out-of-place distance: the sum over the document's n-grams of how far apart
the two ranks are, and the profile's length for an n-gram that the profile lacks.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweave.llm.common import chunks, filter_texts, map_texts

#: N-grams in a profile.
PROFILE = 300
#: What a document that no learned language fits is called.
UNKNOWN = "und"
#: N-grams of one language held by a task before they are sent on.
HELD = 2_000_000


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of 1 to 3 characters within words, as integers, and their counts.

    Case is ignored. All that is no letter counts as a word boundary, one boundary between
    two words; runs may start or end with it.
    """
    at = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = at[np.append(True, (at[1:] != 0) | (at[:-1] != 0))].astype(np.uint64)
    if len(at) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    shift = np.uint64(21)
    pairs = at[:-1] << shift | at[1:]
    triples = (pairs[:-1] << shift | at[2:])[at[1:-1] != 0]
    return np.unique(np.concatenate((at[at != 0], pairs | np.uint64(1 << 62), triples)), return_counts=True)


def profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """(lang, gram, place) of every language's ``size`` most frequent n-grams, counted over all of ``docs``.

    Rows without a language or a text teach nothing. Ties go by the n-gram's value.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

        def sent(lang: str) -> pa.RecordBatch:
            grams, counts = summed(held.pop(lang))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

        for batch in chunks(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(lang, []).append(ngrams(text))
            for lang in list(held):
                held[lang] = [summed(held[lang])]
                if len(held[lang][0][0]) > HELD:
                    yield sent(lang)
        for lang in list(held):
            yield sent(lang)

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = map_texts(known, step, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(first)).where(F.col("place") <= size).select("lang", "gram", "place")


def nearest_profile(learned: DataFrame, size: int = PROFILE) -> Callable[[str | None], tuple[str, float]]:
    """A function that tells a text's language and score, for use in tasks (see ``identify``)."""
    rows = sorted((r["lang"], r["gram"], r["place"]) for r in learned.collect())
    langs = sorted({lang for lang, _, _ in rows})
    grams = np.unique(np.array([g for _, g, _ in rows], np.int64).view(np.uint64))
    places = np.full((len(grams) + 1, len(langs)), -1, np.int32)
    for lang, gram, place in rows:
        places[np.searchsorted(grams, np.uint64(gram % (1 << 64))), langs.index(lang)] = place - 1

    def nearest(text: str | None) -> tuple[str, float]:
        found, counts = ngrams(text or "")
        if not len(found) or not langs:
            return UNKNOWN, 0.0
        found = found[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(grams, found)
        there = at < len(grams)
        there[there] = grams[at[there]] == found[there]
        place = places[np.where(there, at, len(grams))]
        apart = np.where(place < 0, size, np.abs(place - np.arange(len(found))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return langs[best], 1 - float(apart[best]) / (size * len(found))

    return nearest


def identify(docs: DataFrame, learned: DataFrame, size: int = PROFILE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every document.

    ``learned`` comes from ``profiles``: ``size`` rows for each language, the one table that every
    task holds. A text that is null or has no letter is ``und`` with score 0, and so is every text
    if nothing was learned. The score is 1 less the distance as a share of the largest possible one.
    Equal distances go to the language first in the alphabet.
    """
    nearest = nearest_profile(learned, size)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            best = [nearest(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), step,
                     f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, learned: DataFrame, size: int = PROFILE, least: float = 0.05) -> DataFrame:
    """``docs`` without texts that fit no learned language: null ones, those without letters, and scores under ``least``."""
    nearest = nearest_profile(learned, size)

    def fits(text: bytes | None) -> bool:
        lang, score = nearest(None if text is None else text.decode("utf-8", "surrogatepass"))
        return lang != UNKNOWN and score >= least

    return filter_texts(docs, lambda: fits)
