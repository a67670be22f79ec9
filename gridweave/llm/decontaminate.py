"""Benchmark passages in documents, found by spaced-seed hashing.

A seed is a fixed mask over a short run of words: its hash covers some positions and
ignores the others, so a changed word at an ignored position does not hide a passage. With the
three masks below, at most two changed words in any 14 leave a matching seed. Each hit is
then verified: benchmark item and document are compared word by word along the hit's alignment.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridweave.llm.common import chunks, filter_texts, map_texts, stored

#: Word positions that each seed hashes.
MASKS = ((0, 1, 3, 6, 8, 9), (0, 1, 2, 4, 5, 6), (0, 1, 2, 3, 4, 5))
#: A leak has at least this many words (or the whole item, if shorter), of which this share agrees; or this share of the whole item agrees.
LEAST_WORDS, LEAST_SHARE = 12, 0.7
#: Benchmark words searched for in one pass over the documents; a larger benchmark takes several passes.
PASS_WORDS = 200_000
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(), string.ascii_lowercase.encode() + b" " * len(string.punctuation))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: A-Z lower-cased, ASCII punctuation taken as blanks."""
    return (text or b"").translate(_PLAIN).split()


class Passages:
    """An index of benchmark items; finds them in documents."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.ids = [i for i, _ in items]
        self.number = {w: n for n, w in enumerate(sorted({w for _, ws in items for w in ws}), 1)}
        self.items = [np.fromiter(map(self.number.get, ws), np.int64, len(ws)) for _, ws in items]
        self.seeds = []
        for mask in MASKS:
            hashes = [self._hashes(item, mask) for item in self.items]
            h = np.concatenate([*hashes, np.empty(0, np.uint64)])
            where = np.array([(n, at) for n, x in enumerate(hashes) for at in range(len(x))], np.int64).reshape(-1, 2)
            order = np.argsort(h, kind="stable")
            there = np.zeros(1 << 20, bool)
            there[h >> np.uint64(44)] = True
            self.seeds.append((mask, h[order], where[order], there))

    @staticmethod
    def _hashes(numbers: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
        n = len(numbers) - mask[-1]
        if n <= 0:
            return np.empty(0, np.uint64)
        numbers = numbers.astype(np.uint64)
        return sum(numbers[at: at + n] * f for at, f in zip(mask, _FACTORS))

    def find(self, text: bytes | None) -> list[tuple[int, int, int, int]]:
        """(item id, first word, words, words that agree) of the best overlap with each leaked item."""
        words = words_of(text)
        numbers = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        aligned = set()
        for mask, hashes, where, there in self.seeds:
            own = self._hashes(numbers, mask)
            hits = np.flatnonzero(there[own >> np.uint64(44)])
            first, last = np.searchsorted(hashes, own[hits]), np.searchsorted(hashes, own[hits], "right")
            for at, i, j in zip(hits[first < last].tolist(), first[first < last].tolist(), last[first < last].tolist()):
                aligned.update((item, at - place) for item, place in where[i:j].tolist())
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in sorted(aligned):
            found = self._overlap(numbers, self.items[item], shift)
            if found and (item not in best or found[2] > best[item][2]):
                best[item] = found
        return [(self.ids[item], *found) for item, found in best.items()]

    @staticmethod
    def _overlap(numbers: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """The stretch with the most agreement along one alignment, where a word that differs costs two that agree.

        If that is too short, the whole alignment, provided that enough of the item agrees.
        """
        start, end = max(0, shift), min(len(numbers), shift + len(item))
        same = numbers[start:end] == item[start - shift: end - shift]
        sums = np.concatenate(([0], np.cumsum(np.where(same, 1, -2))))
        gain = sums - np.minimum.accumulate(sums)
        last = int(np.argmax(gain))
        first = int(np.flatnonzero(sums[: last + 1] == sums[: last + 1].min())[-1])
        agree = int(same[first:last].sum())
        if last - first >= min(LEAST_WORDS, len(item)) and agree >= LEAST_SHARE * (last - first):
            return start + first, last - first, agree
        agree = int(same.sum())
        return (start, end - start, agree) if agree >= LEAST_SHARE * len(item) else None


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).where("text is not null").distinct().toLocalIterator():
        words = words_of(bytes(text))
        if size + len(words) > PASS_WORDS and block:
            yield block
            block, size = [], 0
        block.append((item_id, words))
        size += len(words)
    yield block


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_agree): the benchmark items that documents hold.

    ``benchmark`` has item_id and text. Its words go to every task, ``PASS_WORDS`` of them in
    one pass over the documents and the rest in further passes, so any benchmark is searched
    in full with bounded memory. Nothing is shuffled, so common passages cost no more than rare ones.
    Null and empty texts hold nothing; items of fewer than 6 words are too short to tell
    a leak from chance and are not looked for. Repeated rows of ``docs`` give repeated results.
    """
    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def search(block: list[tuple[int, list[bytes]]]) -> DataFrame:
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Passages(block)
            for batch in chunks(batches):
                found = [(n, *leak) for n, text in enumerate(batch.column(1)) for leak in index.find(text.as_py())]
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], item_type), *(pa.array(c, pa.int64()) for c in columns[2:])],
                    ["doc_id", "item_id", "first_word", "n_words", "n_agree"])

        return map_texts(rows, step, f"doc_id {kind}, item_id {item_kind}, first_word long, n_words long, n_agree long")

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = None
    for block in _passes(benchmark):
        found = search(block) if found is None else found.unionByName(stored(search(block), "leaks"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; each row is judged by its own text."""
    def clean(block: list[tuple[int, list[bytes]]]) -> Callable[[], Callable[[bytes | None], bool]]:
        def test() -> Callable[[bytes | None], bool]:
            index = Passages(block)
            return lambda text: not index.find(text)

        return test

    for block in _passes(benchmark):
        docs = filter_texts(docs, clean(block))
    return docs
