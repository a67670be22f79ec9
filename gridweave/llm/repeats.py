"""Passages that repeat within or across documents, found by sliding spans of sentences and of words.

Every run of ``SPAN`` consecutive sentences is hashed and joined over the whole corpus, and so are long
sentences and runs of ``RUN`` words at places that the words themselves choose. The first
occurrence of a span stays; what any later occurrence covers is removed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweave.llm.common import chunks, map_texts, stored

#: Sentences in a span.
SPAN = 2
#: Words of neighbouring repeated sentences from which they are a passage; shorter ones, such as a shared greeting, stay.
LEAST_WORDS = 15
#: Words in a run, and neighbouring places of which one is chosen to start a run. Wherever 51 words repeat, they
#: hold this many places whose runs they hold too, so every copy has the same one. Sentences of a run's length are spans alone.
RUN, PLACES = 36, 16
_BREAK = re.compile(r"(?<=[.!?])\s+|(?<!\s)\s*\n\s*")
#: Whether each code point is blank; the last entry stands for all higher ones.
_BLANK = np.array([chr(i).isspace() for i in range(0x3002)])


def sentences(text: str) -> list[tuple[int, int, str]]:
    """(start, end, words joined by blanks) of a text's sentences; a line's end also ends one."""
    found, at = [], 0
    for start, end in [*(m.span() for m in _BREAK.finditer(text)), (len(text), len(text))]:
        if words := " ".join(text[at:start].split()):
            found.append((at, start, words))
        at = end
    return found


def word_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends, first words) of a text's chosen runs of ``RUN`` words.

    Of any ``PLACES`` neighbouring places the one with the least checksum of its two words is chosen.
    """
    words = " ".join(text.split()).encode("utf-8", "surrogatepass").split(b" ")
    if len(words) < RUN + PLACES - 1:
        return (np.empty(0, np.int64),) * 4
    sums = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = (sums[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (sums[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    among = np.lib.stride_tricks.sliding_window_view(pairs[: len(words) - RUN + 1], PLACES)
    first = np.unique(among.argmin(axis=1) + np.arange(len(among)))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i: i + RUN]), RUN) for i in first.tolist()], np.uint64).view(np.int64)
    blank = _BLANK[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), len(_BLANK) - 1)]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))  # words' starts and ends by turns
    return hashes, edges[2 * first], edges[2 * (first + RUN) - 1], first


def spans(docs: DataFrame) -> DataFrame:
    """(doc_id, hash, start, end, first_word, last_word) of every run of ``SPAN`` sentences, long sentence and chosen run of words.

    Starts and ends count code points and words, ends exclusive. A text with fewer sentences is one span.
    """
    names = ["doc_id", "hash", "start", "end", "first_word", "last_word"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, parts = [], []
            for n, text in enumerate(batch.column(1).to_pylist()):
                found = sentences(text or "")
                if not found:
                    continue
                words = np.array([f[2].count(" ") + 1 for f in found], np.int64)
                total, size = np.concatenate(([0], np.cumsum(words))), min(SPAN, len(found))
                alone = np.flatnonzero(words >= RUN) if size > 1 else np.empty(0, np.int64)
                at = np.concatenate((np.arange(len(found) - size + 1), alone))
                to = np.concatenate((np.arange(size, len(found) + 1), alone + 1))
                hashes = [xxhash.xxh64_intdigest("\n".join([f[2] for f in found[i:j]])) for i, j in zip(at.tolist(), to.tolist())]
                starts, ends = np.array([f[:2] for f in found], np.int64).T
                parts.append((np.array(hashes, np.uint64).view(np.int64), starts[at], ends[to - 1], total[at], total[to]))
                run_hashes, run_starts, run_ends, first = word_runs(text)
                parts.append((run_hashes, run_starts, run_ends, first, first + RUN))
                rows += [n] * (len(at) + len(first))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *(pa.array(np.concatenate(c)) for c in zip(*parts))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), step, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, n_words, first_doc_id) of every passage to remove.

    ``start`` and ``end`` count code points. The first occurrence, by doc_id and place, is in no row;
    ``first_doc_id`` is a document that keeps such a span. Null and empty texts have no passages. Rows
    that repeat a doc_id count as one document.
    """
    every = stored(spans(docs), "spans")
    first = every.groupBy("hash").agg(F.min(F.struct("doc_id", "first_word")).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    first = stored(first, "repeated-spans")  # apart from the join, so that Spark can split a common span's rows there
    later = every.join(first, "hash").where(~F.struct("doc_id", "first_word").eqNullSafe(F.col("first"))).select(
        "doc_id", "start", "end", "first_word", "last_word", F.col("first.doc_id").alias("first_doc_id"))
    in_text = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    covered = F.max("last_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("apart", F.when(F.col("first_word") <= covered, 0).otherwise(1)).withColumn(
        "run", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last_word") - F.min("first_word")).alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id"))
    return passages.where(F.col("n_words") >= LEAST_WORDS).drop("run")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``; texts without any are as they were."""
    cuts = repeated_passages(docs).groupBy(F.col("doc_id").alias("_of")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    joined = docs.join(cuts, docs["doc_id"] == cuts["_of"], "left")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("_cuts.end"))
    starts = F.concat(F.col("_cuts.start"), F.array(F.length("text").cast("long")))
    left = F.array_join(F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda p: F.substring(F.col("text"), (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int"))), "")
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(left)).select(*docs.columns)
