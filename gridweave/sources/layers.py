"""Prepared layers on disk: stored once, read by any number of runs and grids.

A stored layer is sorted by place, so each file covers a small area, and every feature carries its bounding box.
A read that names an area skips the files and row groups outside it. Rows without a shape are kept apart, in the
partition ``usable=false``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.functions import measure as M
from gridweave.functions.projection import transform_xy
from gridweave.model import OVERLAY_LATTICE, Crs, TileLattice, geometry_kind

#: Bounding box columns, smallest x and y first.
BOX = ["min_x", "min_y", "max_x", "max_y"]


def with_box(layer: DataFrame) -> DataFrame:
    """Add each feature's bounding box; null for a shape without vertices."""
    corners = M.vertices(F.col("geom"), geometry_kind(layer))
    x, y = F.transform(corners, lambda p: p["x"]), F.transform(corners, lambda p: p["y"])
    return layer.withColumns(dict(zip(BOX, (F.array_min(x), F.array_min(y), F.array_max(x), F.array_max(y)))))


def gathered(layer: DataFrame, source: Crs, target: Crs, lattice: TileLattice = OVERLAY_LATTICE) -> DataFrame:
    """The rows of a raw layer brought together by place: by the tile in which each shape's first vertex lies in ``target``.

    To cut the places into ranges Spark reads its input twice. Here that costs one vertex of each shape; after the
    layer is prepared it would prepare every shape twice.
    """
    first = transform_xy(source, target)(F.get(M.vertices(F.col("geom"), geometry_kind(layer)), 0))
    placed = layer.withColumn("_first", first)
    placed = placed.withColumns({"_row": lattice.tile_row(F.col("_first.y")), "_col": lattice.tile_col(F.col("_first.x"))})
    return placed.repartitionByRange("_row", "_col").drop("_first", "_row", "_col")


def store_layer(layer: DataFrame, path: str, overwrite: bool = True, lattice: TileLattice = OVERLAY_LATTICE, by_place: bool = False) -> DataFrame:
    """Write a layer ordered by the tile of each feature's middle; returns (usable, count) of what was written.

    ``usable`` is a column of the layer that tells whether a row came with a shape. ``by_place`` says that the layer was
    ``gathered`` before it was prepared, so its rows only need their order within each file.
    """
    boxed = with_box(layer)
    tile = [lattice.tile_row((F.col("min_y") + F.col("max_y")) / 2), lattice.tile_col((F.col("min_x") + F.col("max_x")) / 2)]
    placed = boxed.withColumns({"_row": tile[0], "_col": tile[1]})
    placed = placed if by_place else placed.repartitionByRange("usable", "_row", "_col")
    (placed.sortWithinPartitions("usable", "_row", "_col").drop("_row", "_col")
     .write.mode("overwrite" if overwrite else "error").partitionBy("usable").parquet(path))
    return layer.sparkSession.read.parquet(path).groupBy(F.col("usable").cast("boolean").alias("usable")).count()


def stored_layer(spark: SparkSession, path: str, within: Mapping[str, float] | None = None) -> DataFrame:
    """The features of a stored layer that have a shape, optionally only those whose box meets an area (keys of ``BOX``)."""
    layer = spark.read.parquet(path).where("usable = 'true'").drop("usable")
    if within is not None:
        layer = layer.where((F.col("min_x") <= within["max_x"]) & (F.col("max_x") >= within["min_x"])
                            & (F.col("min_y") <= within["max_y"]) & (F.col("max_y") >= within["min_y"]))
    return layer


def extent(layer: DataFrame) -> dict[str, float] | None:
    """The box around a whole layer, or None if it has no vertices."""
    box = with_box(layer).agg(F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
                              F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y")).first()
    return None if box["min_x"] is None else box.asDict()
