"""Spatial overlay: cutting weight features by regions and by grid cells.

Every spatial predicate becomes an equi-join on a tile key, so no plan ever
contains a nested-loop or cartesian join:

1. Regions and features are cut into lattice tiles (one Arrow pass each);
   a tile wholly inside a polygon is marked ``full`` and carries no rings.
2. Pieces meet by ``join(on=[tc, tr])``; adaptive execution splits a hot tile.
3. One measuring pass per joined pair returns the pair's whole overlap (the
   denominator term) and its overlap with every grid cell (numerator terms),
   so region pieces are measured once for both sums.

Lines and points are handled by Spark expressions (see ``lines`` and
``points``); only polygon measuring runs in Python, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridweave.model import POLYGONS, Grid, TileLattice
from gridweave.operators import _kernels as K

PIECE_FIELDS = [
    T.StructField("tc", T.IntegerType()),
    T.StructField("tr", T.IntegerType()),
    T.StructField("full", T.BooleanType()),
    T.StructField("piece", POLYGONS),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
]
PIECE_COLUMNS = [f.name for f in PIECE_FIELDS]


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dtype)


def _lattice_tuple(lattice: TileLattice) -> tuple[float, float, float, float]:
    return (float(lattice.x0), float(lattice.y0), float(lattice.dx), float(lattice.dy))


def _grid_tuple(grid: Grid) -> tuple[float, float, float, float]:
    return (float(grid.xorig), float(grid.yorig), float(grid.xcell), float(grid.ycell))


def polygon_tiles(df: DataFrame, lattice: TileLattice, geom: str = "geom") -> DataFrame:
    """Cut every polygon row into tile pieces: all other columns plus ``tc, tr, full, piece, x0, y0, x1, y1``.

    ``x0 .. y1`` bound the piece (the whole tile when ``full``), so joins can
    skip pairs of pieces that share a tile but cannot meet. Rows with null or
    empty geometry produce no pieces.
    """
    keep = [f for f in df.schema.fields if f.name != geom]
    out_schema = T.StructType(keep + PIECE_FIELDS)
    lat = _lattice_tuple(lattice)
    names = [f.name for f in keep]
    piece_type = _arrow_type(POLYGONS)

    def pieces(b, idx, tcs, trs, fulls, shapes, boxes):
        take = pa.array(idx, pa.int64())
        cols = [b.column(n).take(take) for n in names]
        cols += [pa.array(tcs, pa.int32()), pa.array(trs, pa.int32()), pa.array(fulls, pa.bool_()), shapes.cast(piece_type)]
        cols += [pa.array(boxes[:, j], pa.float64()) for j in range(4)]
        return pa.RecordBatch.from_arrays(cols, names=names + PIECE_COLUMNS)

    def run(batches):
        for b in few_vertices(batches, [geom]):
            whole, tcs, trs, boxes = K.in_one_tile(b.column(geom), lat)
            yield pieces(b, whole, tcs, trs, np.zeros(len(whole), bool), b.column(geom).take(pa.array(whole, pa.int64())), boxes)
            rest = np.setdiff1d(np.arange(b.num_rows), whole)
            idx, tcs, trs, fulls, shapes, boxes = [], [], [], [], [], []
            for i, rings in zip(rest.tolist(), K.polygons_column(b.column(geom).take(pa.array(rest, pa.int64())))):
                if not rings:
                    continue
                for tc, tr, full, piece in K.tile_pieces(rings, lat):
                    idx.append(i)
                    tcs.append(tc)
                    trs.append(tr)
                    fulls.append(full)
                    shapes.append(piece)
                    if full:
                        boxes.append((lat[0] + tc * lat[2], lat[1] + tr * lat[3],
                                      lat[0] + (tc + 1) * lat[2], lat[1] + (tr + 1) * lat[3]))
                    else:
                        v = np.concatenate(piece)
                        boxes.append((v[:, 0].min(), v[:, 1].min(), v[:, 0].max(), v[:, 1].max()))
            yield pieces(b, idx, tcs, trs, fulls, K.rings_to_arrow(shapes), np.array(boxes, np.float64).reshape(-1, 4))

    return df.mapInArrow(run, out_schema)


#: Most vertices decoded and measured at once, unless one row holds more; bounds the temporary arrays of a task.
CHUNK_VERTICES = 40_000


def few_vertices(batches: Iterable[pa.RecordBatch], polygons: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that the ``polygons`` columns of each hold at most ``CHUNK_VERTICES`` vertices together."""
    for b in batches:
        sizes = sum(K.vertex_counts(b.column(c)) for c in polygons)
        for start, stop in K.bounded_ranges(sizes.tolist(), CHUNK_VERTICES):
            yield b.slice(start, stop - start)


def _flat(b: pa.RecordBatch, pieces: list[tuple[str, str | None]], lattice: tuple[float, float, float, float] | None = None):
    """The polygons of each row, as ``slab_areas`` takes them; a row whose pieces all fill their tile holds the tile."""
    count = np.zeros(b.num_rows, np.int64)
    parts = []
    for piece, full in pieces:
        x, y, sizes, row = K.rings_column(b.column(piece))
        parts.append((x, y, sizes, row, count[row]))
        count = count + (1 if full is None else ~np.asarray(b.column(full).to_numpy(zero_copy_only=False), bool))
    tile = np.flatnonzero(count == 0)
    if len(tile):
        west, south = (o + s * b.column(c).to_numpy(zero_copy_only=False)[tile] for o, s, c in ((lattice[0], lattice[2], "tc"), (lattice[1], lattice[3], "tr")))
        x, y = west[:, None] + np.array([0, 1, 1, 0]) * lattice[2], south[:, None] + np.array([0, 0, 1, 1]) * lattice[3]
        parts.append((x.ravel(), y.ravel(), np.full(len(tile), 4), tile, np.zeros(len(tile), np.int64)))
    return *map(np.concatenate, zip(*parts)), np.maximum(count, 1)


@F.arrow_udf(T.DoubleType())
def covered_area(geom: pa.Array) -> pa.Array:
    """Area that a polygon covers by the even-odd rule, as its pieces are measured; null for a null shape.

    An attribute spread by this area adds up to itself over all pieces, self-crossing shapes included.
    """
    areas = [np.zeros(0)]
    for b in few_vertices([pa.RecordBatch.from_arrays([geom], ["geom"])], ["geom"]):
        areas.append(K.slab_areas(*_flat(b, [("geom", None)]))[0])
    return pa.array(np.concatenate(areas), pa.float64(), mask=np.asarray(geom.is_null()))


def _measured_batch(b: pa.RecordBatch, keep: list[str], multi: bool, shapes: tuple,
                    grids: list[tuple[float, float, float, float]]) -> pa.RecordBatch:
    """Measure ``shapes`` (the polygons of each row, from ``_flat``) for the whole batch at once.

    Output rows: per input row with an overlap, one whole-overlap
    row (null ``col``, ``row`` and ``grid``) and one row per grid cell it meets.
    """
    parts_idx, parts_grid, parts_col, parts_row, parts_area, parts_null = [], [], [], [], [], []
    totals = None
    for gi, gl in enumerate(grids or [None]):
        tot, it, cc, rr, ar = K.slab_areas(*shapes, gl)
        if totals is None:
            totals = tot
            ok = np.nonzero(totals > 0)[0]
            parts_idx.append(ok)
            parts_grid.append(np.zeros(len(ok), np.int32))
            parts_col.append(np.zeros(len(ok), np.int32))
            parts_row.append(np.zeros(len(ok), np.int32))
            parts_area.append(totals[ok])
            parts_null.append(np.ones(len(ok), dtype=bool))
        if gl is None:
            continue
        sel = totals[it] > 0
        parts_idx.append(it[sel])
        parts_grid.append(np.full(int(sel.sum()), gi, np.int32))
        parts_col.append((cc[sel] + 1).astype(np.int32))
        parts_row.append((rr[sel] + 1).astype(np.int32))
        parts_area.append(ar[sel])
        parts_null.append(np.zeros(int(sel.sum()), dtype=bool))
    idx = np.concatenate(parts_idx).astype(np.int64)
    null = np.concatenate(parts_null)
    take = pa.array(idx, pa.int64())
    out = [b.column(c).take(take) for c in keep]
    names = list(keep)
    if multi:
        out.append(pa.array(np.concatenate(parts_grid), pa.int32(), mask=null))
        names.append("grid")
    out += [pa.array(np.concatenate(parts_col), pa.int32(), mask=null),
            pa.array(np.concatenate(parts_row), pa.int32(), mask=null),
            pa.array(np.concatenate(parts_area), pa.float64())]
    return pa.RecordBatch.from_arrays(out, names=names + ["col", "row", "area"])


def measure_pairs(pairs: DataFrame, lattice: TileLattice, grid: Grid | list[Grid] | None,
                  pieces: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Measure the overlap of the joined pieces of each row.

    ``pieces`` names ``(piece_column, full_column)`` pairs, all in the same
    tile ``tc, tr``. Output: the ``keep`` columns, then ``col, row, area``;
    one row with null ``col`` and ``row`` holds the whole overlap, and with a
    grid one more row per grid lattice cell (1-based, possibly off the grid).
    Given a list of grids, a ``grid`` column (index in the list, null on the
    whole-overlap row) is added and every grid is measured in the same pass.
    """
    multi = isinstance(grid, list)
    grids = grid if multi else ([grid] if grid is not None else [])
    keep_fields = [pairs.schema[c] for c in keep]
    out_schema = T.StructType(keep_fields + ([T.StructField("grid", T.IntegerType())] if multi else []) + [
        T.StructField("col", T.IntegerType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("area", T.DoubleType()),
    ])
    lat = _lattice_tuple(lattice)
    gls = [_grid_tuple(g) for g in grids]

    def run(batches):
        for b in few_vertices(batches, [p for p, _ in pieces]):
            yield _measured_batch(b, keep, multi, _flat(b, pieces, lat), gls)

    return pairs.mapInArrow(run, out_schema)


def measure_whole(df: DataFrame, grid: Grid | None, keep: list[str], geom: str = "geom") -> DataFrame:
    """Measure each polygon row on its own: the whole area, and its area in each grid cell.

    Output as in ``measure_pairs``. Used where a layer is its own region
    (no overlay), for region-to-grid crosswalks and for gridding a layer.
    """
    keep_fields = [df.schema[c] for c in keep]
    out_schema = T.StructType(keep_fields + [
        T.StructField("col", T.IntegerType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("area", T.DoubleType()),
    ])
    gl = _grid_tuple(grid) if grid is not None else None

    def run(batches):
        for b in few_vertices(batches, [geom]):
            yield _measured_batch(b, keep, False, _flat(b, [(geom, None)]), [gl] if gl is not None else [])

    return df.mapInArrow(run, out_schema)


_PREPARED: dict[tuple, DataFrame] = {}

#: Setting for the largest region-piece table (estimated bytes) sent whole to every task.
BROADCAST_SETTING = "spark.gridweave.regions.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def piece_bytes(pieces: DataFrame) -> int:
    """Estimated size of a piece table: 16 bytes per vertex, 16 per ring and 96 per row."""
    rings = F.coalesce(F.size(F.flatten("piece")), F.lit(0))
    vertices = F.coalesce(F.size(F.flatten(F.flatten("piece"))), F.lit(0))
    row = pieces.select(F.count("*").alias("n"), F.sum(rings).alias("r"), F.sum(vertices).alias("v")).first()
    return 96 * int(row["n"] or 0) + 16 * int(row["r"] or 0) + 16 * int(row["v"] or 0)


def region_pieces(regions: DataFrame, lattice: TileLattice) -> DataFrame:
    """Region rows cut into tile pieces.

    Regions are cut once per session and kept (memory, spilling to disk): every
    surrogate, for every grid, reuses the same pieces. Lost blocks are rebuilt
    from the region scan. The pieces are measured once; when they fit under
    ``spark.gridweave.regions.broadcastBytes`` (default 256 MiB) they are
    marked for broadcast, so the much larger feature side of every overlay
    joins them in place without a shuffle and a hot tile costs no single
    task. Larger region tables are joined by a shuffle on the tile key,
    where adaptive execution splits hot tiles.
    """
    src = regions.select("region_id", "geom")
    spark = src.sparkSession
    key = (spark.sparkContext.applicationId, src.semanticHash(), lattice)
    if key not in _PREPARED:
        pieces = polygon_tiles(src, lattice).persist(StorageLevel.MEMORY_AND_DISK)
        limit = int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        _PREPARED[key] = F.broadcast(pieces) if piece_bytes(pieces) <= limit else pieces
    return _PREPARED[key]


def cut_polygons(features: DataFrame, regions: DataFrame, lattice: TileLattice,
                 grid: Grid | list[Grid] | None = None, feature_cols: list[str] | None = None,
                 keep: Column | None = None) -> DataFrame:
    """Overlay polygon features with regions (and optionally a grid).

    ``features`` needs ``geom`` plus ``feature_cols``; ``regions`` needs
    ``region_id, geom``. Returns ``feature_cols, region_id, col, row, area``
    where rows with null ``col`` carry area(feature ∩ region row) and the
    others area(feature ∩ region row ∩ cell). ``keep`` (over ``feature_cols``)
    selects features; it is applied to their tile pieces, so Spark cannot
    move it under the features' geometry expressions into the scan.
    """
    feature_cols = feature_cols or ["feature_id"]
    tiles = polygon_tiles(features.select(*feature_cols, "geom"), lattice)
    if keep is not None:
        tiles = tiles.where(keep)
    fp = tagged(tiles, "f")
    rp = tagged(region_pieces(regions, lattice), "r")
    pairs = meet(fp, "f", rp, "r")
    return measure_pairs(pairs, lattice, grid, [("f_piece", "f_full"), ("r_piece", "r_full")],
                         feature_cols + ["region_id"])


def tagged(pieces: DataFrame, tag: str) -> DataFrame:
    """Prefix the piece columns (``full, piece, x0 .. y1``) with ``<tag>_``; keep ``tc, tr``."""
    return pieces.withColumnsRenamed({c: f"{tag}_{c}" for c in PIECE_COLUMNS if c not in ("tc", "tr")})


def boxes_meet(a: str, b: str) -> Column:
    """Closed bounding boxes of tagged pieces ``a`` and ``b`` intersect."""
    return ((F.col(f"{a}_x0") <= F.col(f"{b}_x1")) & (F.col(f"{b}_x0") <= F.col(f"{a}_x1"))
            & (F.col(f"{a}_y0") <= F.col(f"{b}_y1")) & (F.col(f"{b}_y0") <= F.col(f"{a}_y1")))


def meet(left: DataFrame, ltag: str, right: DataFrame, rtag: str) -> DataFrame:
    """Join tagged pieces of the same tile whose bounding boxes meet (an equi-join on the tile)."""
    r = right.withColumnsRenamed({"tc": "_tc", "tr": "_tr"})
    cond = (F.col("tc") == F.col("_tc")) & (F.col("tr") == F.col("_tr")) & boxes_meet(ltag, rtag)
    return left.join(r, cond, "inner").drop("_tc", "_tr")


def settled(pairs: DataFrame, tag: str, by: str) -> DataFrame:
    """Joined pieces, with the ``tag`` pieces replaced by ``full`` where they hold the whole box of the ``by`` piece.

    Pairs in which the ``tag`` piece lies wholly outside that box are dropped. Most small shapes lie well inside one
    region, so what follows neither carries nor measures the region's outline with each of them.
    """
    piece, full = f"{tag}_piece", f"{tag}_full"
    names = pairs.columns

    def run(batches):
        for b in few_vertices(batches, [piece]):
            whole = np.asarray(b.column(full).to_numpy(zero_copy_only=False), bool)
            box = [b.column(f"{by}_{c}").to_numpy(zero_copy_only=False) for c in ("x0", "y0", "x1", "y1")]
            near, inside = K.outline_at_boxes(b.column(piece), *box)
            held = whole | (~near & inside)
            empty = pa.array([[]], b.column(piece).type).take(pa.array(np.zeros(b.num_rows, np.int64)))
            changed = {piece: pa.compute.if_else(pa.array(held), empty, b.column(piece)), full: pa.array(held)}
            out = pa.RecordBatch.from_arrays([changed.get(c, b.column(c)) for c in names], names=names)
            yield out.filter(pa.array(held | near))

    return pairs.mapInArrow(run, pairs.schema)


#: Pieces of one side that a part of a tile holds, about, once a crowded tile is split.
CROWD = 16


def split_tiles(pieces: DataFrame, tag: str, lattice: TileLattice) -> DataFrame:
    """``tc, tr, parts``: into how many columns and rows of parts a tile is split so that none is crowded with ``pieces``.

    Parts are no smaller than the pieces are on average, as that would only repeat pieces that lie over each other. Tiles that need no split are left out. There are at most as many rows as tiles, so the table does not grow with the data.
    """
    # Pieces that fill their tile meet everything there; a split would only multiply them.
    side = F.greatest((F.col(f"{tag}_x1") - F.col(f"{tag}_x0")) / lattice.dx, (F.col(f"{tag}_y1") - F.col(f"{tag}_y0")) / lattice.dy)
    crowd = pieces.where(~F.col(f"{tag}_full")).groupBy("tc", "tr").agg(F.count("*").alias("count"), F.avg(side).alias("side"))
    parts = F.ceil(F.least(F.sqrt(F.col("count") / CROWD), 1 / F.greatest("side", F.lit(1e-6))))
    return crowd.select("tc", "tr", parts.cast("int").alias("parts")).where("parts > 1")


def in_parts(pieces: DataFrame, tag: str, splits: DataFrame, lattice: TileLattice) -> DataFrame:
    """Each tagged piece once for every part ``pc, pr`` of its tile that its bounding box meets."""
    placed = pieces.join(F.broadcast(splits), ["tc", "tr"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    for part, low, high, tile, origin, size in (("pc", "x0", "x1", "tc", lattice.x0, lattice.dx), ("pr", "y0", "y1", "tr", lattice.y0, lattice.dy)):
        first, last = (_part_of(F.col(f"{tag}_{c}"), tile, origin, size) for c in (low, high))
        placed = placed.withColumn(part, F.explode(F.sequence(first, last)))
    return placed


def _part_of(at: Column, tile: str, origin: float, size: float) -> Column:
    """The part of a split tile in which a coordinate lies; the tile's edges belong to its first and last part."""
    part = F.floor((at - (F.col(tile) * size + origin)) / size * F.col("parts")).cast("int")
    return F.least(F.greatest(part, F.lit(0)), F.col("parts") - 1)


def meet_crowded(left: DataFrame, ltag: str, right: DataFrame, rtag: str, lattice: TileLattice, crowd: DataFrame | None = None) -> DataFrame:
    """As ``meet``, for tiles where many pieces of ``right`` gather: such tiles are split into parts.

    Pieces are only compared within a part, so the work grows with the pieces and not with their square. A pair
    that shares several parts is taken where the lower left corner of the boxes' overlap lies. ``crowd`` are the pieces
    to split by, tagged as ``right``, where ``right`` itself is costly to make.
    """
    # Both sides need the splits; the small table is kept so that the pieces are counted once.
    splits = split_tiles(right if crowd is None else crowd, rtag, lattice).persist(StorageLevel.MEMORY_AND_DISK)
    a = in_parts(left, ltag, splits, lattice)
    b = in_parts(right, rtag, splits, lattice).drop("parts").withColumnsRenamed({c: f"_{c}" for c in ("tc", "tr", "pc", "pr")})
    same = F.lit(True)
    for c in ("tc", "tr", "pc", "pr"):
        same = same & (F.col(c) == F.col(f"_{c}"))
    corner = ((_part_of(F.greatest(f"{ltag}_x0", f"{rtag}_x0"), "tc", lattice.x0, lattice.dx) == F.col("pc"))
              & (_part_of(F.greatest(f"{ltag}_y0", f"{rtag}_y0"), "tr", lattice.y0, lattice.dy) == F.col("pr")))
    return a.join(b, same & boxes_meet(ltag, rtag) & corner).drop("parts", "pc", "pr", "_tc", "_tr", "_pc", "_pr")
