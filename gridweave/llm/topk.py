"""Exact search for the vectors with the highest inner products, by reading sorted lists.

No-random-access aggregation: in a block of vectors, every component is a list of the vectors' values,
the largest in size first. The lists are read in step from their beginning. What has been read of a vector
adds up to a part of its score; each value not yet read is no larger than the last one read from its list, which
bounds the rest from both sides. A query stops reading once few vectors can still reach its k-th highest
lower bound; the scores of those few are then settled exactly.

Queries and vectors are dealt into blocks of bounded size. Every two blocks meet in a group of their own, which
returns at most k rows for each query, and the best of these are the query's answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweave.llm.common import stored
from gridweave.llm.vectors import largest, matrix
from gridweave.session import ship_package

#: Vectors and queries that meet in one group, about.
VECTORS, QUERIES = 8192, 2048

#: Queries that read a block's lists together.
TOGETHER = 256

#: Parts in which a list is read; after each, the bounds are compared.
PARTS = 8

#: A query stops reading when at most this many vectors for each place can still qualify.
SETTLED = 4

LONG = np.iinfo(np.int64)


def _read_lists(asked: np.ndarray, own: np.ndarray, vectors: np.ndarray, k: int):
    """For each query (a row of ``asked``) the places of all vectors that may be among its k best.

    ``own`` marks the vectors that a query may not return. Yields (query, places).
    """
    n, width = vectors.shape
    size, column = np.abs(vectors), np.arange(width)
    lists = np.argsort(-size, axis=0, kind="stable")
    read, unread = np.zeros_like(vectors), np.ones_like(vectors)
    waiting = np.arange(len(asked))
    step = -(-n // PARTS)
    for start in range(0, n, step):
        rows = lists[start:start + step]
        read[rows, column], unread[rows, column] = vectors[rows, column], 0
        known = asked[waiting] @ read.T
        rest = (np.abs(asked[waiting]) * size[rows[-1], column]) @ unread.T
        allowed = ~own[waiting]
        lower = np.where(allowed, known - rest, -np.inf)
        least = np.sort(lower, axis=1)[:, -k] if lower.dtype == object else np.partition(lower, -k, axis=1)[:, -k]
        qualify = allowed & (known + rest >= least[:, None])
        settled = (qualify.sum(axis=1) <= SETTLED * k) | (start + step >= n)
        for i in np.flatnonzero(settled):
            yield waiting[i], np.flatnonzero(qualify[i])
        waiting = waiting[~settled]
        if not len(waiting):
            return


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if queries.num_rows and candidates.num_rows:
            asked, vectors = matrix(queries["vector"]), matrix(candidates["vector"])
            width = min(asked.shape[1], vectors.shape[1])
            asked, vectors = asked[:, :width], vectors[:, :width]
            # Doubles hold all sums below 2^53 exactly; larger ones take Python's whole numbers.
            exact = float if largest(asked) * largest(vectors) * width * 2 < 1 << 53 else object
            asked, vectors = asked.astype(exact), vectors.astype(exact)
            query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            for at in range(0, len(asked), TOGETHER):
                part, names = asked[at:at + TOGETHER], query_ids[at:at + TOGETHER]
                reach = min(k, len(ids))
                for i, places in _read_lists(part, names[:, None] == ids, vectors, reach):
                    scores = vectors[places] @ part[i]
                    best = np.lexsort((ids[places], np.unique(-scores, return_inverse=True)[1]))[:k]
                    if exact is object:
                        scores = np.array([min(max(s, LONG.min), LONG.max) for s in scores], np.int64)
                    found.append((np.full(len(best), names[i]), ids[places][best], scores[best].astype(np.int64)))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)

    return group


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the highest inner products.

    Both tables hold (vec_id long, vector array<long>) without nulls, as ``vectors.whole_numbers`` gives
    them. Rank 1 is the highest score; ties go to the smaller vec_id. A vector with the query's own id is not
    returned. Fewer than k other vectors: all are returned. Shorter vectors count as if they ended in zeros.
    Repeated rows of ``vectors`` are returned each; of queries with one id, the smallest vector asks. Scores
    beyond 64 bits become the nearest long. Empty tables give no rows.
    """
    ship_package(vectors.sparkSession)
    vectors = stored(vectors.select("vec_id", "vector"), "vectors")
    asked = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    vector_blocks, query_blocks = -(-vectors.count() // VECTORS), -(-asked.count() // QUERIES)
    if not vector_blocks or not query_blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row in a block by its place in the stored files, once for each block of the other table."""
        place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
        return rows.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    key = ["query_block", "vector_block"]
    best = (dealt(asked, key[0], query_blocks, key[1], vector_blocks).groupBy(key)
            .cogroup(dealt(vectors, key[1], vector_blocks, key[0], query_blocks).groupBy(key))
            .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
