"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweave.llm.common import stored


def _linked_to_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    ``edges`` has (u, v). With ``keep_smaller`` the neighbours below u and u itself
    are linked, else those above u.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    if keep_smaller:
        moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(smallest.select("u", F.col("m").alias("v")))
    else:
        smallest = smallest.select("u", F.least("u", "m").alias("m"))
        moved = edges.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has an edge: (node, component), named by its smallest node.

    Alternates two steps until nothing changes: link larger neighbours to a node's
    smallest neighbour, then smaller ones. Every step is an aggregate and a join, so
    no component is ever gathered in one place, and the number of rounds grows with the
    logarithm of the longest chain. Nulls and self-links are ignored.
    """
    now = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(f"{a} is not null and {b} is not null and {a} <> {b}").distinct(), "links")
    state = None
    while True:
        sums = now.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = sums
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = stored(_linked_to_smallest(_linked_to_smallest(both, keep_smaller=False), keep_smaller=True), "links")
