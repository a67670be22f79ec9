"""Packing documents into training sequences of a fixed number of tokens.

The plan is made from the counts of each length alone, of which there are no more than a
sequence has tokens, so it costs the same for any corpus. Large pieces are sorted into
groups of equal cardinality and count as long as the longest of their group (linear
grouping). A linear programme over these few sizes picks how often each configuration of large
pieces is used. The actual pieces then take their places, and the rest, mostly small
pieces, goes where it fits best. The plan is a list of runs: pieces of one length, by their
number among all of that length, to consecutive sequences. Executors look their rows up in it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweave.llm.common import chunks, map_texts, stored
from gridweave.llm.tokens import vocabulary, word_encoder

SIZE = 2048
#: Groups of large pieces; a piece is large if it takes over a third of a sequence.
GROUPS, SHARE = 128, 3
#: Pieces of one length that are numbered by one task.
NUMBERED = 200
#: The id that ends every document.
END = 0


def pieces(docs: DataFrame, vocabulary_text: str, size: int = SIZE) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document, cut only where it is longer than ``size``.

    A document is its text's ids and one end id; a null text is empty. ``ids`` holds little-endian
    unsigned 32-bit integers, ``start`` counts the document's ids before the piece.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_text)
        end = END.to_bytes(4, "little")
        for batch in chunks(batches):
            rows = []
            for n, ids in enumerate(encoder.encode([t.as_py() or b"" for t in batch.column(1)])):
                ids += end
                rows += ((n, at // (4 * size), at // 4, min(size, (len(ids) - at) // 4), ids[at: at + 4 * size]) for at in range(0, len(ids), 4 * size))
            n, piece, start, length, ids = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(n, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", F.col("text").cast("binary").alias("text")), step,
                     f"doc_id {kind}, piece int, start long, length long, ids binary")


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which configuration: (pieces of each size, times), least in sum for the pieces wanted.

    A linear programme by column generation: start with one size per sequence; while a
    configuration is worth more than a sequence at the current prices, it enters.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    times = wanted / np.diag(basis)
    for _ in range(40 * n):
        prices = np.linalg.solve(basis.T, np.ones(n))
        value, taken = np.zeros(capacity + 1), []
        while True:  # one more piece in each configuration
            more, last = value.copy(), np.full(capacity + 1, -1)
            for i, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
                better = value[: capacity + 1 - size] + price > more[size:] + 1e-12
                more[size:][better] = (value[: capacity + 1 - size] + price)[better]
                last[size:][better] = i
            if (last < 0).all():
                break
            taken.append(last)
            value = more
        if value[capacity] <= 1 + 1e-9:
            break
        column, room = np.zeros(n), capacity
        for last in reversed(taken):
            if last[room] >= 0:
                column[last[room]] += 1
                room -= sizes[last[room]]
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        times = np.maximum(times - ratio[out] * step, 0)
        times[out] = ratio[out]
        basis[:, out] = column
    return [(basis[:, j].astype(int), float(times[j])) for j in range(n)]


class Plan:
    """Runs of pieces of one length that go to consecutive sequences.

    Each run is (length, first number, first sequence, offset there, pieces per sequence).
    """

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.runs, self.sequences = size, [], 0
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: (first sequence, how many)
        self.free: list[int] = []
        left = self._large({n: c for n, c in counts.items() if size // SHARE < n < size})
        for length in sorted(counts, reverse=True):
            for first, count in left.get(length, [(0, counts[length])]):
                self._best_fit(length, first, count)
        self.runs.sort()

    def _open(self, free: int, first: int, count: int) -> None:
        if count:
            if not self.room[free]:
                insort(self.free, free)
            self.room[free].append((first, count))

    def _large(self, counts: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
        """Place large pieces by configurations; returns the pieces left, by length."""
        total = sum(counts.values())
        groups: list[list[list[int]]] = [[] for _ in range(min(GROUPS, total))]
        at = 0
        for length in sorted(counts, reverse=True):
            first = 0
            while first < counts[length]:
                g = at * len(groups) // total
                ends = -(-(g + 1) * total // len(groups))
                n = min(counts[length] - first, ends - at)
                groups[g].append([length, first, n])
                first, at = first + n, at + n
        sizes = np.array([g[0][0] for g in groups], int)
        chosen = configurations(sizes, np.array([sum(n for _, _, n in g) for g in groups], float), self.size) if total else []
        for column, times in chosen:
            copies = int(times + 1e-6)
            copies = min([copies, *(sum(n for _, _, n in groups[g]) // k for g, k in enumerate(column) if k)])
            if copies:
                self._use([groups[g] for g, k in enumerate(column) for _ in range(k)], copies)
        left = defaultdict(list, {length: [] for length in counts})
        for length, first, n in (run for g in groups for run in g):
            left[length].append((first, n))
        return left

    def _use(self, slots: list[list[list[int]]], copies: int) -> None:
        """Fill ``copies`` new sequences with one piece for each slot."""
        parts = [(self.sequences, copies, 0)]  # (first sequence, how many, tokens used)
        self.sequences += copies
        for group in slots:
            filled = []
            for first, n, used in parts:
                while n:
                    length, number, there = run = group[0]
                    m = min(n, there)
                    self.runs.append((length, number, first, used, 1))
                    filled.append((first, m, used + length))
                    first, n, run[1], run[2] = first + m, n - m, number + m, there - m
                    if not run[2]:
                        group.pop(0)
            parts = filled
        for first, n, used in parts:
            self._open(self.size - used, first, n)

    def _best_fit(self, length: int, first: int, count: int) -> None:
        """Put pieces into the sequences with the least room that holds them, or into new ones."""
        while count:
            at = bisect_left(self.free, length)
            if at == len(self.free):
                new = -(-count // (self.size // length))
                self._open(self.size, self.sequences, new)
                self.sequences += new
                continue
            free = self.free[at]
            sequence, n = self.room[free].pop()
            if not self.room[free]:
                self.free.pop(at)
            each = min(free // length, count)
            full = min(n, count // each)
            self.runs.append((length, first, sequence, self.size - free, each))
            self._open(free - each * length, sequence, full)
            self._open(free, sequence + full, n - full)
            first, count = first + full * each, count - full * each


def pack(items: DataFrame, size: int = SIZE) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: each row's place among sequences of ``size`` tokens.

    ``items`` has a long column ``length`` from 1 to ``size``. Rows of a sequence lie one after
    another from offset 0. Other columns, nulls and repeated rows are kept as they are; columns
    that already have one of the two names are replaced. Only the count of each length
    goes to the driver.
    """
    rows = stored(items.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = Plan(counts, size).runs
    keys = np.array([(length << 44) + first for length, first, *_ in plan], np.int64)
    first, sequence, offset, each = np.array([run[1:] for run in plan], np.int64).reshape(-1, 4).T

    spark = items.sparkSession
    blocks = spark.createDataFrame([(n, -(-c // NUMBERED)) for n, c in counts.items()], "length long, _blocks long")
    dealt = rows.join(F.broadcast(blocks), "length").withColumn("_block", F.pmod(F.xxhash64("_row"), F.col("_blocks")))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_block").count().select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_row")) - 1
    numbered = dealt.withColumn("_number", number).join(starts, ["length", "_block"]).withColumn("_number", F.col("_number") + F.col("_before"))
    numbered = numbered.select(*rows.drop("_row").columns, "_number")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_number"))
            run = np.searchsorted(keys, (length << 44) + nth, "right") - 1
            beyond = nth - first[run]
            placed = [pa.array(sequence[run] + beyond // each[run]), pa.array(offset[run] + beyond % each[run] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_row").schema)
    return map_texts(numbered, step, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, size: int = SIZE, vocabulary_path: str | None = None) -> DataFrame:
    """The pieces of every document with their ids and places: (doc_id, piece, start, length, ids, sequence_id, offset, ids_crc32)."""
    return pack(pieces(docs, vocabulary(vocabulary_path), size), size).withColumn("ids_crc32", F.crc32("ids"))


def sequences(docs: DataFrame, size: int = SIZE, vocabulary_path: str | None = None) -> DataFrame:
    """The training sequences themselves: (sequence_id, doc_ids, ids), ids as in ``pieces``, of at most ``size`` tokens."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pack_documents(docs, size, vocabulary_path).groupBy("sequence_id").agg(members.alias("m")).select(
        "sequence_id", F.col("m.doc_id").alias("doc_ids"), F.aggregate("m.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids"))
