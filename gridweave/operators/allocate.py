"""One entry point for every surrogate: weights, optional regions, optional filter, a grid.

``surrogate`` dispatches on the geometry kind of the weight layer:

* polygons: tile overlay with regions (or the layer's own key), slab measuring;
* lines: segment cutting by region edges and grid lines, with border rules;
* points: strict containment in regions and cells.

Weight modes: no weight (k = 1), ``total`` (the attribute is an amount spread
evenly over the feature: k = attr / measure of the whole feature) and
``rate`` (the attribute is per unit of measure: k = attr).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweave.model import OVERLAY_LATTICE, Grid, TileLattice, geometry_kind
from gridweave.operators import layers as L
from gridweave.operators import lines as LN
from gridweave.operators import overlay as O
from gridweave.operators import points as PT
from gridweave.operators.surrogates import assemble, valid_weight


def weight_column(layer: DataFrame, weight: str | Column | None, mode: str, measure: Column) -> Column:
    if weight is None:
        return F.lit(1.0)
    w = F.expr(weight) if isinstance(weight, str) else weight
    w = L.clean_number(w)
    if mode == "total":
        return L.density(w, measure)
    if mode == "rate":
        return w
    raise ValueError(f"unknown weight mode {mode!r}")


def whole_measure(layer: DataFrame) -> Column:
    """The measure of a whole feature, of which its pieces' measures are parts."""
    return O.covered_area(F.col("geom")) if geometry_kind(layer) == "polygon" else L.measure_of(layer)


def surrogate(weights: DataFrame, grid: Grid, code: int | None, regions: DataFrame | None = None,
              region_key: str | Column | None = None, weight: str | Column | None = None,
              mode: str = "total", where: str | Column | None = None, feature_id: str = "feature_id",
              lattice: TileLattice | None = None, keys: list[str] | None = None) -> DataFrame:
    """Compute surrogate rows ``code, region_id, col, row, frac, numer, denom``.

    ``regions`` (``region_id, geom``) cuts the features; alternatively
    ``region_key`` names the region of each feature, which is trusted and the
    shape stays uncut. ``where`` selects features before any geometry work.
    ``keys`` are extra grouping columns of the weight layer (one surrogate per key).
    """
    terms = weighted_terms(weights, grid, regions, region_key, weight, mode, where, feature_id, lattice, keys)
    return assemble(terms, grid, code, keys)


def weighted_terms(weights: DataFrame, grid: Grid, regions: DataFrame | None = None,
                   region_key: str | Column | None = None, weight: str | Column | None = None,
                   mode: str = "total", where: str | Column | None = None, feature_id: str = "feature_id",
                   lattice: TileLattice | None = None, keys: list[str] | None = None) -> DataFrame:
    """Weighted measures ``keys, region_id, col, row, w`` of every feature piece, before any sums.

    A null ``col`` marks the piece's whole measure in its region (a
    denominator term); other rows hold its measure in one grid cell.
    Arguments as in ``surrogate``.
    """
    keys = keys or []
    kind = geometry_kind(weights)
    layer = L.select_where(weights, where)
    if kind != "polygon":
        layer = layer.where(F.col("geom").isNotNull())
    measure = whole_measure(layer)
    k = weight_column(layer, weight, mode, measure)
    cols = [F.col(feature_id).alias("feature_id"), k.alias("k"), F.col("geom")] + [F.col(c) for c in keys]
    usable = valid_weight(F.col("k")) & (F.col("k") != 0)
    if region_key is not None:
        rk = F.expr(region_key) if isinstance(region_key, str) else region_key
        cols.append(rk.alias("region_id"))
        usable = usable & F.col("region_id").isNotNull()
    layer = layer.select(*cols)
    lattice = lattice or OVERLAY_LATTICE
    if kind == "polygon":
        # Polygon steps skip null shapes and take the weight test after cutting, so the
        # test is not pushed under the (possibly reprojected) geometry into the scan.
        if region_key is not None:
            pieces = O.measure_whole(layer, grid, ["feature_id", "k", "region_id"] + keys).where(usable)
        else:
            pieces = O.cut_polygons(layer, regions, lattice, grid, ["feature_id", "k"] + keys, keep=usable)
        terms = pieces.select(*keys, "region_id", "col", "row", (F.col("k") * F.col("area")).alias("w"))
    elif kind == "line":
        terms = LN.line_terms(layer.where(usable), grid, regions if region_key is None else None, lattice, keys)
    else:
        terms = PT.point_terms(layer.where(usable), grid, regions if region_key is None else None, lattice, keys)
    return terms


def multi_grid_terms(weights: DataFrame, grids: list[Grid], regions: DataFrame, weight: str | Column | None,
                     mode: str = "total", lattice: TileLattice | None = None) -> DataFrame:
    """Weighted terms of a polygon layer for many grids in one overlay pass.

    Returns ``grid, region_id, col, row, w`` where ``grid`` indexes ``grids``;
    rows with null ``grid`` (and ``col``) are the region totals shared by all grids.
    """
    k = weight_column(weights, weight, mode, whole_measure(weights))
    layer = weights.select("feature_id", "geom", k.alias("k"))
    usable = valid_weight(F.col("k")) & (F.col("k") != 0)
    pieces = O.cut_polygons(layer, regions, lattice or OVERLAY_LATTICE, grids, ["feature_id", "k"], keep=usable)
    return pieces.select("grid", "region_id", "col", "row", (F.col("k") * F.col("area")).alias("w"))


def surrogate_set(weights: DataFrame, grid: Grid, specs: list[tuple[int, str | Column | None, str | None]],
                  regions: DataFrame | None = None, region_key: str | Column | None = None,
                  mode: str = "total", lattice: TileLattice | None = None, measure: Column | None = None) -> DataFrame:
    """Many surrogates of one layer from a single overlay: one per ``(code, weight, filter)`` spec.

    Each spec's weight (null for k = 1) applies to the features passing its
    filter (SQL text or None). The layer is cut by regions and grid once;
    every piece then carries one weighted term per code, so adding surrogates
    of the same layer adds no geometry work. A prepared layer's ``measure``
    column saves measuring whole features again. Output: surrogate columns
    with ``code`` per row.
    """
    kind = geometry_kind(weights)
    layer = weights if kind == "polygon" else weights.where(F.col("geom").isNotNull())
    measure = whole_measure(layer) if measure is None else measure
    kcols = {}
    for code, weight, where in specs:
        k = weight_column(layer, weight, mode, measure)
        if where is not None and str(where).strip():
            k = F.when(F.coalesce(F.expr(where), F.lit(False)), k)
        kcols[f"k_{int(code)}"] = k
    cols = [F.col("feature_id"), F.col("geom")] + [k.alias(n) for n, k in kcols.items()]
    usable = None
    for n in kcols:
        ok = valid_weight(F.col(n)) & (F.col(n) != 0)
        usable = ok if usable is None else (usable | ok)
    if region_key is not None:
        rk = F.expr(region_key) if isinstance(region_key, str) else region_key
        cols.append(rk.alias("region_id"))
        usable = usable & F.col("region_id").isNotNull()
    layer = layer.select(*cols)
    lattice = lattice or OVERLAY_LATTICE
    names = list(kcols)
    cut_regions = regions if region_key is None else None
    if kind == "polygon":
        if region_key is not None:
            pieces = O.measure_whole(layer, grid, ["feature_id", "region_id", *names]).where(usable)
        else:
            pieces = O.cut_polygons(layer, regions, lattice, grid, ["feature_id", *names], keep=usable)
        measured = pieces.withColumnRenamed("area", "m")
    elif kind == "line":
        pieces = LN.line_pieces(layer.where(usable).withColumn("k", F.lit(1.0)), grid, cut_regions, lattice, names)
        measured = pieces.withColumnRenamed("length", "m")
    else:
        measured = PT.point_terms(layer.where(usable).withColumn("k", F.lit(1.0)), grid, cut_regions, lattice, names)
        measured = measured.withColumnRenamed("w", "m")
    per_code = F.array(*[F.struct(F.lit(int(n[2:])).alias("code"), (F.col(n) * F.col("m")).alias("w"))
                         for n in names])
    terms = (measured.select("region_id", "col", "row", F.explode(per_code).alias("t"))
             .where(valid_weight(F.col("t.w")))
             .select(F.col("t.code").alias("code"), "region_id", "col", "row", F.col("t.w").alias("w")))
    return assemble(terms, grid, None, ["code"])
