"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits. Two fingerprints link if they differ in at most
``radius`` bits. Candidates come from 2^(radius+1) - 1 hash tables, one for each
non-zero vector of radius+1 bits. Every bit position carries such a vector too, and a
table keeps the positions whose vector has an odd inner product with its own. Any
``radius`` positions leave some table that keeps none of them, so every pair within the
radius agrees in all kept bits of some table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweave.llm.common import map_texts, stored
from gridweave.llm.components import components

SEED = 42
#: Fingerprints of one hash bucket that are compared in one piece; larger buckets are cut into blocks, met two by two.
BLOCK = 2048
#: Shingles hashed at once.
SLICE = 200_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The SimHash of a UTF-8 text over its runs of ``words`` words; 0 if it has no word."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(parts) < words:
        starts, ends = starts[:1], ends[-1:]
    else:
        starts, ends = starts[: len(parts) - words + 1], ends[words - 1:]
    columns = np.arange(8) * 256
    seen = np.zeros(2048, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SLICE):
        spans = zip(starts[at: at + SLICE].tolist(), ends[at: at + SLICE].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], np.uint64)
        seen += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + columns).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is the unsigned value as a signed long.

    Only A-Z are lower-cased; words are split at blanks, tabs and line ends. A text of
    fewer than ``words`` words is one shingle; a null, empty or blank text gets 0.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")), step,
                     f"doc_id {kind}, fingerprint long")


def masks(radius: int) -> list[int]:
    """The kept bits of each hash table, as signed 64-bit values."""
    tables = range(1, 2 << radius)
    kept = [sum(1 << i for i in range(64) if (t & (i % len(tables) + 1)).bit_count() % 2) for t in tables]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def _forest(group: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal ``group``, all values within the radius of each other.

    Compares each value with the one d places on, for growing d. A link between two
    values already connected is left out, so a group gives fewer links than it has values.
    """
    n = len(value)
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, n)
    last = np.repeat(ends, np.diff(ends, prepend=0))
    left, right, at, d = [], [], np.arange(n), 1
    while len(at := at[at + d < last[at]]):
        near = at[np.bitwise_count(value[at] ^ value[at + d]) <= radius]
        near = near[root[near] != root[near + d]]
        for i in near.tolist():
            a, b = find(i), find(i + d)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + d)
        if len(near):
            while (up := root[root] != root).any():
                root[up] = root[root[up]]
        d += 1
    return np.array(left, np.int64), np.array(right, np.int64)


def _links_step(radius: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, value = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(n: int) -> pa.RecordBatch:
            a, b = _forest(bucket[:n], value[:n].view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(value[a]), pa.array(value[b])], ["a", "b"])

        for batch in batches:
            bucket, value = (np.concatenate((held, c.to_numpy())) for held, c in zip((bucket, value), batch.columns))
            earlier = np.flatnonzero(bucket != bucket[-1]) if len(bucket) else []
            if len(earlier):  # the last bucket may go on in the next batch
                n = int(earlier[-1]) + 1
                yield links(n)
                bucket, value = bucket[n:], value[n:]
        if len(bucket):
            yield links(len(bucket))

    return step


def near_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect every pair of distinct ``fingerprint`` values within the radius.

    Buckets of more than ``BLOCK`` values are dealt into blocks and every two blocks
    meet in a group of their own, so no task holds a whole large bucket.
    """
    kept = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(m).alias("k")) for i, m in enumerate(masks(radius))])
    keyed = values.select("fingerprint", F.explode(kept).alias("x")).select("fingerprint", "x.t", "x.k")
    large = keyed.groupBy("t", "k").count().where(F.col("count") > BLOCK).select(
        "t", "k", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = keyed.join(large, ["t", "k"], "left").withColumn("own", own).withColumn(
        "other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
    group = F.xxhash64("t", "k", F.least("own", "other"), F.greatest(F.coalesce("own", F.lit(0)), "other"))
    dealt = met.select(group.alias("bucket"), "fingerprint").repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
    return map_texts(dealt, _links_step(radius), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest id that can be reached over fingerprints at most
    ``radius`` bits apart; a document without such a neighbour has its own id. Texts
    without words share fingerprint 0 and link like any other. Equal fingerprints are one
    value in the search, so thousands of copies cost as much as one. Null ids never name a
    component unless it has no other; repeated rows stay repeated.
    """
    marked = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(near_links(values.select("fingerprint"), radius), "a", "b")
    named = values.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_value = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(of_value, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest ``doc_id`` stays.

    Rows that repeat a ``doc_id`` are one document and stay or go together; rows without an id stay.
    """
    gone = near_duplicates(docs, words, radius).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
