"""Keeping a finished surrogate up to date: only regions that a delivery of changed features touches are computed anew."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.model import LAMBERT_40N97W, LONLAT, OVERLAY_LATTICE, Grid
from gridweave.operators import layers as L
from gridweave.operators import overlay as O
from gridweave.operators.allocate import surrogate_set, whole_measure
from gridweave.plans import common as C
from gridweave.plans.run_files import store
from gridweave.session import output_dir
from gridweave.sources.layers import BOX, store_layer, stored_layer
from gridweave.sources.tables import Tables

ACTIONS = ("upsert", "delete")


def last_changes(changes: DataFrame, key: str, order: str = "change_no") -> tuple[DataFrame, DataFrame]:
    """The change that counts for each feature, and the changes with an unknown action.

    ``action`` may be in any case and have blanks around it. Of a feature's known changes the last one counts.
    """
    named = changes.withColumn("action", F.lower(F.trim("action")))
    known = F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False))
    row = F.struct(*[c for c in named.columns if c != key])
    last = named.where(known).groupBy(key).agg(F.max_by(row, order).alias("r")).select(key, "r.*")
    return last, changes.where(~F.coalesce(F.lower(F.trim("action")).isin(*ACTIONS), F.lit(False)))


def prepared(block_groups: DataFrame) -> DataFrame:
    """Block groups (longitude/latitude) in Lambert coordinates, measured, as the stored layer holds them."""
    layer = L.reproject(block_groups, LONLAT, LAMBERT_40N97W)
    return layer.withColumns({"measure": whole_measure(layer), "usable": F.col("geom").isNotNull()})


def near(layer: DataFrame, regions: DataFrame, key: str) -> DataFrame:
    """Features of a stored layer whose box shares an overlay tile with a region.

    Tiles are bounded by the regions' area, not by the data, so they are sent to every task.
    """
    lattice = OVERLAY_LATTICE
    tiles = O.region_pieces(regions, lattice).select("tc", "tr").distinct()
    across = F.sequence(lattice.tile_col(F.col("min_x")), lattice.tile_col(F.col("max_x")))
    up = F.sequence(lattice.tile_row(F.col("min_y")), lattice.tile_row(F.col("max_y")))
    placed = layer.where("min_x is not null").select(key, *BOX).withColumn("tc", F.explode(across)).withColumn("tr", F.explode(up))
    return layer.join(placed.join(F.broadcast(tiles), ["tc", "tr"]).select(key).distinct(), key, "left_semi")


def residents(layer: DataFrame, regions: DataFrame, grid: Grid, code: int) -> DataFrame:
    """The residents surrogate of a stored layer."""
    features = layer.withColumnRenamed("bg_fid", "feature_id")
    return surrogate_set(features, grid, [(code, "pop2016", None)], regions=regions, measure=F.col("measure"))


def refresh(finished: DataFrame, layer: DataFrame, changes: DataFrame, regions: DataFrame, grid: Grid, out_dir: str, code: int = 201) -> DataFrame:
    """A finished residents surrogate after ``changes`` to its block groups, with ``refreshed`` per row.

    ``finished`` and ``layer`` are stored tables: the surrogate, and the block groups as ``prepared`` gives them. Regions
    that share area with a changed feature's shape, before or after, are computed anew; the others keep their stored
    rows. Writes the new layer to ``out_dir/block_groups`` and changes with an unknown action to ``out_dir/quarantine``.
    Applying the same changes again changes nothing.
    """
    spark = finished.sparkSession
    last, unknown = last_changes(changes, "bg_fid")
    store(unknown, os.path.join(out_dir, "quarantine"))
    new = store(prepared(last), os.path.join(out_dir, "changes"))
    before = layer.join(new.select("bg_fid"), "bg_fid", "left_semi")
    after = new.where("action = 'upsert'")
    columns = [c for c in layer.columns if c not in BOX]
    kept = layer.join(new.select("bg_fid"), "bg_fid", "left_anti").select(*columns, F.lit(True).alias("usable"))
    path = os.path.join(out_dir, "block_groups")
    store_layer(kept.unionByName(after.select(*columns, "usable")), path)

    shapes = before.select("bg_fid", "geom").unionByName(after.select("bg_fid", "geom"))
    cut = O.cut_polygons(shapes, regions, OVERLAY_LATTICE, None, ["bg_fid"])
    touched = store(cut.where("area > 0").select("region_id").distinct(), os.path.join(out_dir, "regions"))
    open_regions = regions.join(F.broadcast(touched), "region_id", "left_semi")
    again = residents(near(stored_layer(spark, path), open_regions, "bg_fid"), open_regions, grid, code)
    same = finished.join(F.broadcast(touched), "region_id", "left_anti").select(*again.columns)
    return same.withColumn("refreshed", F.lit(False)).unionByName(again.withColumn("refreshed", F.lit(True)))


def surrogate_refresh(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID, out_dir: str | None = None, code: int = 201) -> DataFrame:
    """The residents surrogate brought up to date with ``block_group_changes``.

    First computes and stores the surrogate as it was before the delivery, and its layer.
    """
    t = Tables(spark, tables_dir)
    g, regions = C.load_grid(t, grid), C.regions(t, "USA")
    out_dir = out_dir or output_dir(spark, "surrogate_refresh")
    old = os.path.join(out_dir, "before", "block_groups")
    store_layer(prepared(t.block_groups), old)
    layer = stored_layer(spark, old)
    finished = store(residents(layer, regions, g, code), os.path.join(out_dir, "before", "surrogate"))
    return refresh(finished, layer, t.block_group_changes, regions, g, os.path.join(out_dir, "after"), code)
