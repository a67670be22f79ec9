"""Clustering around centroids, with the vectors' components dealt over tasks.

Dimension-sharded Lloyd: the vectors are cut into blocks of rows, and each block into shards of
columns. A task holds one shard of a block and measures its part of the squared distances to the centroids, for
which it needs no more than the same columns of them. Adding the parts of a block gives the distances and the
nearest centroids; these go back to the block's shards, each of which sums up its own columns of the new centroids.

All numbers are whole, so no sum depends on its order. Only centroids reach the driver: as many numbers as there are
centroids times components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweave.llm.common import map_texts, stored
from gridweave.llm.vectors import largest, matrix

#: Vectors in a block at most.
ROWS = 4096

#: Components in a shard.
COLUMNS = 32

LONG = np.iinfo(np.int64)


def smallest_type(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as hold them all."""
    if values.dtype == object or not values.size:
        return values
    return values.astype(np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max())))


def _blocks(width: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                values = smallest_type(matrix(part.column(1), width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([values.dtype.str]), pa.array([values.tobytes()], pa.binary())],
                    ["block", "ids", "kind", "vectors"])
                number += 1

    return step


def _shards(width: int):
    def cut(row) -> Iterator[tuple]:
        block, kind, held = row
        values = np.frombuffer(bytes(held), kind).reshape(-1, width)
        for shard, at in enumerate(range(0, width, COLUMNS)):
            yield (block, shard), np.ascontiguousarray(values[:, at:at + COLUMNS])

    return cut


def _distances(shards: RDD, centroids: np.ndarray) -> RDD:
    """(block, squared distance of each of its vectors to each centroid)."""
    slices = [centroids[:, at:at + COLUMNS] for at in range(0, centroids.shape[1], COLUMNS)]

    def part(item: tuple) -> tuple:
        (block, shard), values = item
        # Sums that may not fit into 64 bits take Python's whole numbers.
        room = (2 * largest(values, centroids)) ** 2 * centroids.shape[1] < 1 << 63
        own, near = (x.astype(np.int64 if room else object) for x in (values, slices[shard]))
        return block, smallest_type(np.stack([((own - c) ** 2).sum(axis=1) for c in near], axis=1))

    def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wide = object if object in (a.dtype, b.dtype) else np.int64
        return smallest_type(a.astype(wide) + b.astype(wide))

    return shards.map(part).reduceByKey(add, shards.getNumPartitions())


def _moved(shards: RDD, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each component the floor of its vectors' mean; a centroid without vectors stays."""
    k, n_shards = len(centroids), -(-centroids.shape[1] // COLUMNS)
    nearest = _distances(shards, centroids).flatMap(
        lambda item: [((item[0], s), smallest_type(item[1].argmin(axis=1))) for s in range(n_shards)])

    def sums(item: tuple) -> tuple:
        (_, shard), (values, cluster) = item
        wide = values.astype(np.int64 if largest(values) < 1 << 50 else object)
        members = [wide[cluster == c] for c in range(k)]
        return shard, np.array([[len(m), *m.sum(axis=0).tolist()] for m in members], object)

    def means(rows: np.ndarray) -> dict:
        return {c: [total // n for total in totals] for c, (n, *totals) in enumerate(rows) if n}

    count = shards.getNumPartitions()
    slices = shards.join(nearest, count).map(sums).reduceByKey(np.add, n_shards).mapValues(means).collect()
    moved = centroids.copy()
    for shard, own in slices:
        for c, mean in own.items():
            moved[c, shard * COLUMNS:(shard + 1) * COLUMNS] = mean
    return moved


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids, written after ``seed:``, have the smallest SHA-256, in that order; fewer if there are fewer."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["vector"] for r in vectors.orderBy(drawn, "vector").limit(k).collect()], np.int64)


def cluster(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Move the centroids ``rounds`` times; (vec_id, cluster, distance) of every vector, and the last centroids.

    ``vectors`` has (vec_id long, vector array<long>) without nulls; vectors with another number of
    components than the centroids are left out. The nearest centroid has the smallest squared distance, ties go to the
    smaller number. Repeated rows count and come back each. Without centroids there are no rows. Distances beyond 64
    bits become the nearest long.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, cluster int, distance long"
    if not centroids.size:
        return spark.createDataFrame([], schema), centroids
    width = centroids.shape[1]
    kept = vectors.where(F.size("vector") == width).select("vec_id", "vector")
    blocks = stored(map_texts(kept, _blocks(width), "block long, ids array<long>, kind string, vectors binary"), "vectors")
    held = blocks.select("block", "kind", "vectors").rdd
    shards = held.flatMap(_shards(width)).partitionBy(max(held.getNumPartitions(), spark.sparkContext.defaultParallelism))
    for _ in range(rounds):
        centroids = _moved(shards, centroids)

    def nearest(item: tuple) -> tuple:
        block, distances = item
        found = distances.argmin(axis=1)
        return block, found.tolist(), [min(int(d), LONG.max) for d in distances[np.arange(len(found)), found]]

    assigned = spark.createDataFrame(_distances(shards, centroids).map(nearest), "block long, cluster array<int>, distance array<long>", verifySchema=False)
    rows = blocks.select("block", "ids").join(assigned, "block").select(F.explode(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")).alias("r"))
    return stored(rows.select("r.vec_id", "r.cluster", "r.distance"), "clusters"), centroids
