"""Line overlay: lengths of line features inside regions and grid cells.

Lines are exploded into segments (Spark expressions). Each segment is cut
into sub-segments at grid lines and, when regions cut the features, at
region edges; every sub-segment then lies in one closed cell and on one side
of every region border. Two probe points a hair either side of its midpoint
classify it: both probes in a cell (or region) means its interior, one means
its border.

Border rule: a sub-segment on a border counts for the region or cell on
either side, but only if the same feature also enters that region's or
cell's interior somewhere. A line running only along a border therefore gets
nothing there.

Without regions the cutting is pure arithmetic, vectorized with NumPy over
whole Arrow batches of segments; with regions, segments meet region pieces
by a tile equi-join and a small NumPy step cuts each (segment, piece) pair.
All grouping and the border rule are Spark aggregations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridweave.model import Grid, TileLattice
from gridweave.operators import _kernels as K
from gridweave.operators.overlay import meet, region_pieces, tagged


#: Most region edges that segments are cut by in one vectorized call; bounds the temporary arrays of a task.
CHUNK_EDGES = 40_000


def segments(layer: DataFrame, carry: list[str]) -> DataFrame:
    """One row per non-degenerate segment of every path: ``carry`` plus ``ax, ay, bx, by``."""
    paths = layer.select(*carry, F.explode("geom").alias("path"))
    n = F.size("path") - 1
    seg = F.zip_with(F.slice("path", 1, F.greatest(n, F.lit(0))), F.slice("path", 2, F.greatest(n, F.lit(0))),
                     lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"),
                                           b["x"].alias("bx"), b["y"].alias("by")))
    out = paths.select(*carry, F.explode(seg).alias("s")).select(*carry, "s.*")
    return out.where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))


def cut_by_grid(segs: DataFrame, grid: Grid, carry: list[str]) -> DataFrame:
    """Sub-segments of every segment cut at the grid lines: ``carry`` plus ``len, inside, ca, ra, cb, rb``.

    Arithmetic only, vectorized with NumPy over each Arrow batch of segments
    (``inside`` is always 2: no region cuts the lines).
    """
    out_schema = T.StructType([segs.schema[c] for c in carry] + SUB_FIELDS)
    gt = (grid.xorig, grid.xcell, grid.yorig, grid.ycell)

    def run(batches):
        for b in batches:
            xy = [b.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in ("ax", "ay", "bx", "by")]
            idx, length, ca, ra, cb, rb = K.grid_cut_batch(*xy, gt)
            take = pa.array(idx, pa.int64())
            arrays = [b.column(c).take(take) for c in carry]
            arrays += [pa.array(length, pa.float64()), pa.array(np.full(len(idx), 2), pa.int32())]
            arrays += [pa.array(v + 1, pa.int32()) for v in (ca, ra, cb, rb)]
            yield pa.RecordBatch.from_arrays(arrays, names=carry + [f.name for f in SUB_FIELDS])

    return segs.mapInArrow(run, out_schema)


SUB_FIELDS = [
    T.StructField("len", T.DoubleType()),
    T.StructField("inside", T.IntegerType()),
    T.StructField("ca", T.IntegerType()),
    T.StructField("ra", T.IntegerType()),
    T.StructField("cb", T.IntegerType()),
    T.StructField("rb", T.IntegerType()),
]


def cut_by_regions(segs: DataFrame, regions: DataFrame, lattice: TileLattice, grid: Grid | None,
                   carry: list[str]) -> DataFrame:
    """Sub-segments of every segment inside or on the border of every region.

    Returns ``carry, region_id`` plus ``len, inside, ca, ra, cb, rb`` (1-based
    cells; zeros without a grid). ``inside`` counts the probes inside the region.
    """
    tc0, tc1 = lattice.tile_col(F.least("ax", "bx")), lattice.tile_col(F.greatest("ax", "bx"))
    tr0, tr1 = lattice.tile_row(F.least("ay", "by")), lattice.tile_row(F.greatest("ay", "by"))
    tiled = (segs.withColumn("tc", F.explode(F.sequence(tc0, tc1)))
             .withColumn("tr", F.explode(F.sequence(tr0, tr1))))
    tiled = tiled.withColumns({"s_x0": F.least("ax", "bx"), "s_x1": F.greatest("ax", "bx"),
                               "s_y0": F.least("ay", "by"), "s_y1": F.greatest("ay", "by")})
    pairs = meet(tiled, "s", tagged(region_pieces(regions, lattice), "r"), "r")
    pairs = pairs.withColumnsRenamed({"r_piece": "piece", "r_full": "full"})
    keep = carry + ["region_id"]
    out_schema = T.StructType([pairs.schema[c] for c in keep] + SUB_FIELDS)
    lat = (lattice.x0, lattice.y0, lattice.dx, lattice.dy)
    gt = (grid.xorig, grid.xcell, grid.yorig, grid.ycell) if grid is not None else None
    most = CHUNK_EDGES

    def run(batches):
        for b in batches:
            # Only a few region pieces are decoded at a time, however many meet their lines in one batch.
            for i, j in K.bounded_ranges(K.vertex_counts(b.column("piece")).tolist(), most):
                part = b.slice(i, j - i)
                ax, ay, bx, by, tc, tr = (part.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in ("ax", "ay", "bx", "by", "tc", "tr"))
                tiles = np.column_stack((lat[0] + tc * lat[2], lat[1] + tr * lat[3], lat[0] + (tc + 1) * lat[2], lat[1] + (tr + 1) * lat[3]))
                full = np.asarray(part.column("full").to_numpy(zero_copy_only=False), bool)
                res = K.cut_by_rings(ax, ay, bx, by, tiles, full, *K.rings_column(part.column("piece")), gt)
                sel = res[2] > 0
                take = pa.array(res[0][sel], pa.int64())
                arrays = [part.column(c).take(take) for c in keep]
                for n, f in enumerate(SUB_FIELDS):
                    vals = res[n + 1][sel]
                    if n >= 2:
                        vals = vals + (1 if gt is not None else 0)
                    arrays.append(pa.array(vals, pa.float64() if n == 0 else pa.int32()))
                yield pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in SUB_FIELDS])

    return pairs.mapInArrow(run, out_schema)


def settle(subs: DataFrame, keys: list[str]) -> DataFrame:
    """Apply the border rule and return terms ``keys, feature_id, k, region_id, col, row, length``.

    A null ``col`` row holds the feature's length in the region (denominator
    term, on and off the grid); other rows its length in one cell.
    """
    subs = subs.where(F.col("inside") >= 1).repartition("feature_id")
    same = (F.col("ca") == F.col("cb")) & (F.col("ra") == F.col("rb"))
    null_int = F.lit(None).cast("int")
    options = F.array(
        F.struct(null_int.alias("col"), null_int.alias("row"), F.lit(False).alias("interior")),
        F.struct(F.col("ca").alias("col"), F.col("ra").alias("row"), same.alias("interior")),
        F.struct(F.when(~same, F.col("cb")).alias("col"), F.col("rb").alias("row"), F.lit(False).alias("interior")),
    )
    cells = (subs.select(*keys, "feature_id", "k", "region_id", "len", "inside",
                         F.posexplode(options).alias("i", "cell"))
             .where((F.col("i") == 0) | F.col("cell.col").isNotNull())
             .select(*keys, "feature_id", "k", "region_id", "len", "inside", "cell.*"))
    per_cell = cells.groupBy(*keys, "feature_id", "k", "region_id", "col", "row").agg(
        F.sum("len").alias("length"), F.max("interior").alias("interior"),
        F.max(F.col("inside") == 2).alias("enters"))
    w = Window.partitionBy("feature_id", "region_id")
    return (per_cell.withColumn("enters_region", F.max("enters").over(w))
            .where(F.col("enters_region") & (F.col("col").isNull() | F.col("interior")))
            .select(*keys, "feature_id", "k", "region_id", "col", "row", "length"))


def line_pieces(layer: DataFrame, grid: Grid | None, regions: DataFrame | None, lattice: TileLattice,
                keys: list[str] | None = None) -> DataFrame:
    """Lengths of each feature per region and cell, before weighting (see ``settle``).

    ``layer`` has ``feature_id, k, geom`` and, without ``regions``, ``region_id``.
    """
    keys = keys or []
    if regions is not None:
        segs = segments(layer, ["feature_id", "k"] + keys)
        subs = cut_by_regions(segs, regions, lattice, grid, ["feature_id", "k"] + keys)
    else:
        segs = segments(layer, ["feature_id", "k", "region_id"] + keys)
        if grid is None:
            subs = segs.select(*keys, "feature_id", "k", "region_id",
                               F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")).alias("len"),
                               F.lit(2).alias("inside"), *[F.lit(0).alias(c) for c in ("ca", "ra", "cb", "rb")])
        else:
            subs = cut_by_grid(segs, grid, keys + ["feature_id", "k", "region_id"])
    return settle(subs, keys)


def line_terms(layer: DataFrame, grid: Grid, regions: DataFrame | None, lattice: TileLattice,
               keys: list[str] | None = None) -> DataFrame:
    """Weighted terms ``keys, region_id, col, row, w`` of a line layer (null ``col``: region total)."""
    keys = keys or []
    pieces = line_pieces(layer, grid, regions, lattice, keys)
    return pieces.select(*keys, "region_id", "col", "row", (F.col("k") * F.col("length")).alias("w"))
