"""Point overlay: strict containment of (multi)point sites in regions and grid cells.

A site (one row, one or more member points) lies in a region or a cell when
no member is outside it and at least one member is strictly inside. A member
on a border is not outside, but not strictly inside either, so a site sitting
on a border belongs to neither side.

Members are exploded, tagged with their tile and equi-joined to the region
pieces of that tile. NumPy then counts ray crossings for many pairs of a
member and a piece at once; no Python runs per point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridweave.model import Grid, TileLattice
from gridweave.operators import _kernels as K
from gridweave.operators.overlay import few_vertices, meet, region_pieces
from gridweave.operators.overlay import tagged as tag_pieces

# A member closer than this (metres) to a region edge lies on the border.
ON_EDGE = 1e-6


def with_status(pairs: DataFrame, carry: list[str]) -> DataFrame:
    """``carry`` and the ``status`` of each member in its region piece, for pairs in which it is not outside.

    The status is 2 strictly inside the piece and 1 on its border. Membership is even-odd over all rings, so holes and
    ring direction need no special care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_vertices(batches, ["r_piece"]):
            x, y = (b.column(c).to_numpy(zero_copy_only=False) for c in ("p_x0", "p_y0"))
            full = np.asarray(b.column("r_full").to_numpy(zero_copy_only=False), bool)
            status = np.where(full, 2, K.points_in_polygons(b.column("r_piece"), x, y, ON_EDGE))
            found = pa.RecordBatch.from_arrays([*(b.column(c) for c in carry), pa.array(status, pa.int32())], names=[*carry, "status"])
            yield found.filter(pa.array(status > 0))

    return pairs.mapInArrow(run, T.StructType([*(pairs.schema[c] for c in carry), T.StructField("status", T.IntegerType())]))


def site_regions(sites: DataFrame, regions: DataFrame, lattice: TileLattice,
                 carry: list[str] | None = None) -> DataFrame:
    """The region strictly containing each site: ``feature_id, region_id`` plus ``carry`` columns.

    ``sites`` needs ``feature_id`` and a ``Points`` column ``geom``; ``regions``
    needs ``region_id, geom``. Where several regions contain a site the
    smallest key wins. Empty and null sites get no row.
    """
    carry = carry or []
    members = (sites.where(F.size("geom") > 0)
               .select("feature_id", *carry, F.size("geom").alias("n_members"),
                       F.posexplode("geom").alias("member", "p")))
    members = members.withColumns({"tc": lattice.tile_col(F.col("p.x")), "tr": lattice.tile_row(F.col("p.y"))})
    pieces = tag_pieces(region_pieces(regions, lattice), "r")
    members = members.withColumns({"p_x0": F.col("p.x"), "p_x1": F.col("p.x"),
                                   "p_y0": F.col("p.y"), "p_y1": F.col("p.y")})
    own = ["feature_id", *carry, "n_members", "member", "region_id"]
    met = meet(members, "p", pieces, "r").select(*own, "p_x0", "p_y0", "r_full", "r_piece")
    # One shuffle on the site: every grouping below is then local.
    tagged = with_status(met, own).repartition("feature_id")
    group = ["feature_id", *carry, "n_members", "region_id"]
    per_member = tagged.groupBy(*group, "member").agg(F.max("status").alias("status"))
    per_region = (per_member.groupBy(*group)
                  .agg(F.count("*").alias("n_ok"), F.max("status").alias("best"))
                  .where((F.col("n_ok") == F.col("n_members")) & (F.col("best") == 2)))
    return per_region.groupBy("feature_id", *carry).agg(F.min("region_id").alias("region_id"))


def site_cell(geom: Column, grid: Grid) -> Column:
    """``struct(col, row)`` of the grid cell strictly containing a site, else null.

    Members on a cell edge are not outside the cell; at least one member must
    be strictly inside, all in one cell, and the cell must be on the grid.
    """
    def fx(p: Column) -> Column:
        return (p["x"] - F.lit(grid.xorig)) / F.lit(grid.xcell)

    def fy(p: Column) -> Column:
        return (p["y"] - F.lit(grid.yorig)) / F.lit(grid.ycell)

    def strict_cell(p: Column) -> Column:
        on_line = (fx(p) == F.floor(fx(p))) | (fy(p) == F.floor(fy(p)))
        return F.when(~on_line, F.struct((F.floor(fx(p)) + 1).cast("int").alias("col"),
                                         (F.floor(fy(p)) + 1).cast("int").alias("row")))

    cells = F.array_distinct(F.filter(F.transform(geom, strict_cell), lambda c: c.isNotNull()))
    cell = F.get(cells, 0)

    def within(p: Column) -> Column:
        return (fx(p).between(cell["col"] - 1, cell["col"]) & fy(p).between(cell["row"] - 1, cell["row"]))

    ok = (F.size(cells) == 1) & F.forall(geom, within) & grid.on_grid(cell["col"], cell["row"])
    return F.when(ok, cell)


def point_terms(layer: DataFrame, grid: Grid, regions: DataFrame | None, lattice: TileLattice,
                keys: list[str] | None = None) -> DataFrame:
    """Weighted terms ``keys, region_id, col, row, w`` of a point layer (null ``col``: region total).

    ``layer`` has ``feature_id, k, geom`` and either ``region_id`` (a trusted
    key) or, with ``regions``, is placed by containment.
    """
    keys = keys or []
    cell = site_cell(F.col("geom"), grid)
    layer = layer.withColumns({"col": cell["col"], "row": cell["row"]})
    if regions is not None:
        placed = site_regions(layer, regions, lattice, carry=["k", "col", "row"] + keys)
    else:
        placed = layer.where(F.size("geom") > 0).select("feature_id", "k", "col", "row", "region_id", *keys)
    both = F.array(F.struct(F.lit(None).cast("int").alias("c"), F.lit(None).cast("int").alias("r")),
                   F.struct(F.col("col").alias("c"), F.col("row").alias("r")))
    return (placed.select(*keys, "region_id", "k", F.posexplode(both).alias("i", "cell"))
            .where((F.col("i") == 0) | F.col("cell.c").isNotNull())
            .select(*keys, "region_id", F.col("cell.c").alias("col"), F.col("cell.r").alias("row"),
                    F.col("k").alias("w")))
