"""Language-model scores of documents: a self-attention model over subwords, and a word-frequency base.

Words and subwords are counted over all training documents, and the most frequent subwords are the
model's own. It starts from a bounded sample of the documents. Every task then trains it on all
windows of its own training documents, and the tasks' weights are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweave.llm import attention
from gridweave.llm.common import chunks, map_texts, stored
from gridweave.llm.tokens import WordEncoder, vocabulary, word_encoder

#: Training documents, about, of the sample that the model starts from, and steps on it.
SAMPLE, STEPS, RATE = 2000, 1200, 6e-3
#: Windows in each step of the tasks' training, and its low rate.
CHUNK_BATCH, CHUNK_RATE = 256, 5e-4
#: The most frequent words, whose counts every task holds; other words meet their counts in a join.
HELD_WORDS = 50_000
#: Distinct words that a task counts before it sends them on.
COUNTED = 500_000
#: Windows scored at once.
BATCH = 256


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts: A-Z lower-cased, split at blanks; the empty word counts the texts' ends."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in chunks(batches):
            for text in batch.column(0):
                held.update((text.as_py() or b"").lower().split())
            held[b""] += batch.num_rows
            if len(held) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
                held = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return map_texts(texts, step, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _numbered(encoder: WordEncoder, number: np.ndarray, texts: list[bytes]) -> list[np.ndarray]:
    return [number[np.frombuffer(ids, np.uint32)] for ids in encoder.encode(texts)]


def subword_counts(counts: DataFrame, vocabulary_text: str) -> np.ndarray:
    """How often each subword id occurs in the texts whose words ``counts`` (word, n) has."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary_text)  # of its own: the shared one is to remember frequent words
        times = np.zeros(len(encoder.ends), np.int64)
        for batch in chunks(batches, "word"):
            ids = [np.frombuffer(x, np.uint32) for x in encoder.encode(batch.column(0).to_pylist())]
            np.add.at(times, np.concatenate(ids), np.repeat(batch.column(1).to_numpy(), [len(x) for x in ids]))
        there = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(times[there])], ["id", "n"])

    times = np.zeros(len(WordEncoder(vocabulary_text).ends), np.int64)
    for row in map_texts(counts.where("n > 0").select("word", "n"), step, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        times[row["id"]] = row["n"]
    return times


def numbering(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each subword id's number in the model, the most frequent first, and the log of its share among those of its number."""
    number = np.full(len(times), attention.OTHER)
    top = np.argsort(-times, kind="stable")[: attention.END]
    number[top] = np.arange(len(top))
    other = number == attention.OTHER
    return number, np.where(other, np.log((times + 0.5) / max(0.5, (times[other] + 0.5).sum())), 0.0)


def first_model(docs: DataFrame, n_docs: int, vocabulary_text: str, number: np.ndarray) -> np.ndarray:
    """Weights learned from ``SAMPLE`` of ``n_docs`` documents, chosen by their ids' hashes."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_text)
        texts = [x for batch in chunks(batches) for x in _numbered(encoder, number, [t.as_py() or b"" for t in batch.column(0)])]
        weights = attention.new_weights()
        if texts:
            weights = attention.train(weights, *attention.cut_windows(texts)[:3], steps=STEPS, rate=RATE, batch=128)
        yield pa.RecordBatch.from_arrays([pa.array([attention.flat(weights).tobytes()], pa.binary())], ["weights"])

    few = docs.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= SAMPLE / max(1, n_docs)).select(F.col("text").cast("binary").alias("text"))
    return np.frombuffer(bytes(map_texts(few.repartition(1), step, "weights binary").first()["weights"]), np.float32)


def trained(docs: DataFrame, vocabulary_text: str, number: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weights after every task has trained them on all windows of its own ``docs``, averaged by steps."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, own, steps = word_encoder(vocabulary_text), attention.shaped(weights), 0
        for batch in chunks(batches):
            windows = attention.cut_windows(_numbered(encoder, number, [t.as_py() or b"" for t in batch.column(0)]))[:3]
            more = -(-len(windows[0]) // CHUNK_BATCH)
            own = attention.train(own, *windows, steps=more, rate=CHUNK_RATE, seed=steps, batch=CHUNK_BATCH)
            steps += more
        if steps:
            vector = attention.flat(own).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vector))), pa.array(vector * steps), pa.array(np.full(len(vector), steps))], ["at", "w", "steps"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    rows = map_texts(texts, step, "at long, w double, steps long").groupBy("at").agg((F.sum("w") / F.sum("steps")).alias("w")).toPandas()
    return rows.sort_values("at")["w"].to_numpy() if len(rows) else weights


def score_documents(docs: DataFrame, learn_from: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``score`` is the model's log10 probability of the whole text and its end. Subwords outside the model's
    vocabulary share the probability of "other" by their counts in ``learn_from``. ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1)))
    over words and the end, c being a word's count in ``learn_from``, N all and V the distinct ones. A null
    text is empty: its one token is the end. Without training documents all counts are zero.
    """
    text = vocabulary(vocabulary_path)
    counts = stored(word_counts(learn_from), "word-counts")
    ends = F.sum(F.when(F.length("word") == 0, F.col("n")))
    total, distinct, end = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(ends, F.lit(0))).first()
    held = {bytes(r["word"]): r["n"] for r in counts.where("n > 0").orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()}
    number, share = numbering(subword_counts(counts, text))
    weights = trained(learn_from, text, number, first_model(learn_from, end, text, number))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, model = word_encoder(text), attention.shaped(weights)
        for batch in chunks(batches):
            texts = [t.as_py() or b"" for t in batch.column(1)]
            ids = [np.frombuffer(x, np.uint32) for x in encoder.encode(texts)]
            scores = np.array([share[x].sum() for x in ids])
            windows, targets, scored, of = attention.cut_windows([number[x] for x in ids])
            for at in range(0, len(windows), BATCH):
                part = slice(at, at + BATCH)
                found = attention.log_probabilities(model, windows[part], targets[part], scored[part])
                scores += np.bincount(np.repeat(of[part], scored[part].sum(axis=1)), found, len(texts))
            rows = []
            for words in (t.lower().split() for t in texts):
                times = np.fromiter(map(held.get, words, repeat(0)), np.float64, len(words))
                known = times > 0
                rare = Counter(compress(words, (~known).tolist()))
                rows.append((len(words) + 1, int(known.sum()) + (end > 0), float(np.log10(times[known] + 0.5).sum() + np.log10(end + 0.5)), list(rare.items())))
            n, known, base, rare = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(scores / np.log(10)), pa.array(rare, pa.map_(pa.binary(), pa.int64()))],
                ["doc_id", "n_tokens", "held_known", "held_base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_texts(docs.select("doc_id", F.col("text").cast("binary").alias("text")), step,
                       f"doc_id {kind}, n_tokens long, held_known long, held_base double, score double, rare map<binary,long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word", "k")).join(counts, "word", "left")
    sums = rare.groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("known"), F.sum(F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base"))
    none = F.lit(0)
    return scored.drop("rare").join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("held_known") + F.coalesce("known", none)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("held_base") + F.coalesce("base", none) - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"), "score")
