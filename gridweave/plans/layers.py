"""Layer jobs: projection, measures, densities, keys, filters, the region layer, the catalog and grids.

Each is a chain of column expressions over one scan, so Spark keeps the
work in the JVM, prunes unread columns and pushes filters to the reader.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.functions import measure as M
from gridweave.functions.projection import forward, inverse
from gridweave.model import LAMBERT_40N97W, LONLAT, Crs, geometry_kind
from gridweave.operators import layers as L
from gridweave.operators.allocate import whole_measure
from gridweave.operators.repair import repair
from gridweave.plans import common as C
from gridweave.plans.recipes import selected
from gridweave.session import output_dir
from gridweave.sources.layers import gathered, store_layer
from gridweave.sources.tables import Tables

#: Projection families a catalog row may name.
FAMILIES = ["lcc", "latlong", "utm", "eqdc", "stere"]

#: Transverse Mercator and equidistant conic used to check the projection families.
TMERC_93W = Crs("tmerc", lat_0=0.0, lon_0=-93.0, k_0=0.9996, x_0=500_000.0)
EQDC_20_60 = Crs("eqdc", lat_1=20.0, lat_2=60.0, lat_0=40.0, lon_0=-96.0)

#: Weight layers that recipe filters may select from, with their feature key.
FILTER_LAYERS = {"point_sites": "site_fid", "land_cover": "lc_fid", "road_links": "link_fid",
                 "rail_lines": "rail_fid"}

#: Layers with geometry and their feature key.
LAYER_KEYS = {"block_groups": "bg_fid", "land_cover": "lc_fid", "counties": "county_fid",
              "road_links": "link_fid", "rail_lines": "rail_fid", "point_sites": "site_fid"}


def layer_reproject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block-group outlines projected from longitude/latitude to the layers' Lambert coordinates."""
    bg = Tables(spark, tables_dir).block_groups.select("bg_fid", "geom")
    return L.reproject(bg, LONLAT, LAMBERT_40N97W)


def layer_unproject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County outlines converted from Lambert coordinates back to longitude/latitude."""
    c = Tables(spark, tables_dir).counties.select("county_fid", "geom")
    return L.reproject(c, LAMBERT_40N97W, LONLAT)


def layer_reproject_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First point of every site in longitude/latitude, transverse Mercator and equidistant conic."""
    sites = Tables(spark, tables_dir).point_sites.where(F.size("geom") > 0)
    p = F.get(F.col("geom"), 0)
    lon, lat = inverse(LAMBERT_40N97W, p["x"], p["y"])
    staged = sites.select("site_fid", lon.alias("lon"), lat.alias("lat"))
    ux, uy = forward(TMERC_93W, F.col("lon"), F.col("lat"))
    ex, ey = forward(EQDC_20_60, F.col("lon"), F.col("lat"))
    return staged.select("site_fid", "lon", "lat", ux.alias("utm_x"), uy.alias("utm_y"),
                         ex.alias("eqdc_x"), ey.alias("eqdc_y"))


def layer_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar area or length of every feature of every stored layer, in Lambert metres."""
    t = Tables(spark, tables_dir)
    parts = []
    for name in ("block_groups", "land_cover", "counties", "road_links", "rail_lines"):
        df = C.projected_block_groups(t) if name == "block_groups" else t(name)
        df = df.where(F.col("geom").isNotNull())
        parts.append(df.select(F.lit(name).alias("layer"), F.col(LAYER_KEYS[name]).cast("long").alias("feature_id"),
                               L.measure_of(df).alias("measure")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area density of every block-group attribute."""
    bg = L.with_measure(C.projected_block_groups(Tables(spark, tables_dir)), "area")
    dens = L.with_density(bg, C.BLOCK_GROUP_ATTRS, measure="area")
    return dens.select("bg_fid", "area", *[f"{a}_dens" for a in C.BLOCK_GROUP_ATTRS])


def layer_keep_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road links with only real paths kept (two or more distinct vertices), with path and vertex counts."""
    roads = L.keep_kind(Tables(spark, tables_dir).road_links.select("link_fid", "geom"))
    return roads.select("link_fid", F.size("geom").alias("n_paths"),
                        F.size(F.flatten("geom")).alias("n_vertices"))


def region_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per county key: domain, rows and parts pooled, and total area."""
    c = Tables(spark, tables_dir).counties
    return (c.groupBy(F.trim("geoid").alias("region_id"))
            .agg(F.first("domain").alias("domain"), F.count("*").cast("int").alias("n_rows"),
                 F.sum(F.size("geom")).cast("int").alias("n_parts"),
                 F.sum(M.polygon_area(F.col("geom"))).alias("area")))


def road_key_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County key from the fips text and integer road class from the moves2014 text."""
    r = Tables(spark, tables_dir).road_links
    return r.select("link_fid", L.county_key(F.col("fips")).alias("region_id"),
                    L.as_int(F.col("moves2014")).alias("road_class"), "aadt")


def derived_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite block-group weight: dwellings heated by any fuel, the six fuel counts summed.

    One missing (null or NaN) count makes the weight null, as a sum in SQL would.
    """
    bg = Tables(spark, tables_dir).block_groups.select("bg_fid", *C.HEATING_FUELS)
    return L.with_weights(bg, {"heated_dwellings": C.weight_sum(C.HEATING_FUELS)}).select("bg_fid", "heated_dwellings")


def rail_key_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County key of each rail line from its state and county code parts."""
    r = Tables(spark, tables_dir).rail_lines
    return r.select("rail_fid", L.state_county_key(F.col("statefips"), F.col("cntyfips")).alias("region_id"),
                    "railtype")


def parse_catalog(catalog: DataFrame) -> DataFrame:
    proj = F.trim("projection")
    family = "|".join(FAMILIES)
    usable = F.coalesce(proj.rlike(rf"^proj=({family})([,\s+].*)?$"), F.lit(False))
    return catalog.select(F.lower(F.trim("layer_name")).alias("layer"), F.trim("directory").alias("directory"),
                          F.trim("ellipsoid").alias("ellipsoid"), proj.alias("projection"), usable.alias("usable"))


def catalog_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layer catalog as clean rows, flagging projections that cannot be used."""
    return parse_catalog(Tables(spark, tables_dir).layer_catalog)


def grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every grid with its corner coordinates.

    Columns are exploded first and spread over tasks, then rows, so a large
    grid is generated in parallel.
    """
    g = Tables(spark, tables_dir).grid_specs
    cols = (g.select(F.trim("grid_name").alias("grid_name"), "xorig", "yorig", "xcell", "ycell", "nrows",
                     F.explode(F.sequence(F.lit(1), F.col("ncols"))).alias("col"))
            .repartition("grid_name", "col"))
    cells = cols.select("*", F.explode(F.sequence(F.lit(1), F.col("nrows"))).alias("row"))
    x0 = F.col("xorig") + (F.col("col") - 1) * F.col("xcell")
    y0 = F.col("yorig") + (F.col("row") - 1) * F.col("ycell")
    return cells.select("grid_name", "col", "row", x0.alias("x0"), y0.alias("y0"),
                        (x0 + F.col("xcell")).alias("x1"), (y0 + F.col("ycell")).alias("y1"))


def filter_rules(spark: SparkSession, tables_dir: str, include: Sequence[str] = ("mines", "schools"),
                 exclude: Sequence[str] = ("Occurrence",), total_range: tuple | None = None,
                 name_pattern: str | None = None) -> DataFrame:
    """Point sites passing rule lists on kind, development status, total and name (all ANDed)."""
    sites = Tables(spark, tables_dir).point_sites
    rules = {"include": {"layer": list(include)} if include else None,
             "exclude": {"dev_stat": list(exclude)} if exclude else None,
             "ranges": {"total": total_range} if total_range else None,
             "patterns": {"site_name": name_pattern} if name_pattern else None}
    return L.select_rules(sites, **rules).select("site_fid")


def filter_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features passing each generated recipe's SQL filter on its weight layer: ``domain, code, feature_id``.

    The recipe table is configuration: its few rows are read on the driver. Each layer is scanned once; a feature then
    has one row for every recipe whose filter it passes.
    """
    t = Tables(spark, tables_dir)
    recipes = (selected(t.surrogate_recipes)
               .where(F.col("generate") & F.col("filter").isNotNull() & F.col("weight_layer").isin(list(FILTER_LAYERS)))
               .select("domain", "code", "weight_layer", "filter").distinct().collect())
    out = spark.createDataFrame([], "domain string, code int, feature_id bigint")
    for name in sorted({r["weight_layer"] for r in recipes}):
        layer = spark.read.parquet(t.path(name))
        if name == "road_links":
            layer = layer.withColumn("moves2014", L.as_int(F.col("moves2014")))
        passed = [F.when(F.expr(r["filter"]), F.struct(F.lit(r["domain"]).alias("domain"), F.lit(r["code"]).cast("int").alias("code")))
                  for r in recipes if r["weight_layer"] == name]
        rows = layer.select(F.col(FILTER_LAYERS[name]).cast("long").alias("feature_id"), F.explode(F.array_compact(F.array(*passed))).alias("r"))
        out = out.unionByName(rows.select("r.domain", "r.code", "feature_id"))
    return out


#: Road keys and classes, stated in SQL (used to test ``road_key_conform``).
ROAD_KEY_CONFORM_SQL = """
SELECT link_fid,
       CASE WHEN nullif(trim(fips), '') IS NOT NULL THEN lpad(trim(fips), 5, '0') END AS region_id,
       CASE WHEN regexp_full_match(trim(moves2014), '[+-]?[0-9]+') THEN TRY_CAST(trim(moves2014) AS INTEGER) END AS road_class,
       aadt
FROM road_links
"""

#: Heated dwellings, stated in SQL (used to test ``derived_weights``).
DERIVED_WEIGHTS_SQL = """
SELECT bg_fid,
       CASE WHEN isnan(util_gas) OR isnan(fuel_oil) OR isnan(wood) OR isnan(lp_gas) OR isnan(elec) OR isnan(solar)
            THEN NULL ELSE util_gas + fuel_oil + wood + lp_gas + elec + solar END AS heated_dwellings
FROM block_groups
"""

#: Rail keys, stated in SQL (used to test ``rail_key_conform``).
RAIL_KEY_CONFORM_SQL = """
SELECT rail_fid,
       CASE WHEN cntyfips IS NOT NULL THEN trim(statefips) || lpad(trim(cntyfips), 3, '0') END AS region_id,
       railtype
FROM rail_lines
"""

#: Clean catalog rows, stated in SQL (used to test ``catalog_parse``).
CATALOG_PARSE_SQL = """
SELECT lower(trim(layer_name)) AS layer, trim(directory) AS directory, trim(ellipsoid) AS ellipsoid,
       trim(projection) AS projection,
       coalesce(regexp_full_match(trim(projection), 'proj=(lcc|latlong|utm|eqdc|stere)([,\\s+].*)?'), false) AS usable
FROM layer_catalog
"""

#: Every cell of every grid, stated in SQL (used to test ``grid_cells``).
GRID_CELLS_SQL = """
SELECT trim(grid_name) AS grid_name, CAST(c.col AS INTEGER) AS col, CAST(r.row AS INTEGER) AS row,
       xorig + (c.col - 1) * xcell AS x0, yorig + (r.row - 1) * ycell AS y0,
       xorig + (c.col - 1) * xcell + xcell AS x1, yorig + (r.row - 1) * ycell + ycell AS y1
FROM grid_specs,
     LATERAL (SELECT unnest(range(1, ncols + 1)) AS col) c,
     LATERAL (SELECT unnest(range(1, nrows + 1)) AS row) r
"""

#: Sites passing the default rules, stated in SQL (used to test ``filter_rules``).
FILTER_RULES_SQL = """
SELECT site_fid FROM point_sites
WHERE coalesce(layer IN ('mines', 'schools'), false) AND coalesce(dev_stat NOT IN ('Occurrence'), true)
"""


def layer_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-cover and block-group shapes checked for validity; invalid ones repaired, valid ones untouched.

    Columns: ``layer, feature_id, valid, problems, geom`` (null shapes keep a null flag).
    """

    t = Tables(spark, tables_dir)
    out = None
    for name in ("land_cover", "block_groups"):
        df = t(name).select(F.col(LAYER_KEYS[name]).cast("long").alias("feature_id"), "geom")
        part = repair(df, ["feature_id"]).select(F.lit(name).alias("layer"), "*")
        out = part if out is None else out.unionByName(part)
    return out


#: Numeric weight attributes of each layer that get a density column on ingest.
DENSITY_ATTRS = {
    "block_groups": C.BLOCK_GROUP_ATTRS,
    "road_links": ["aadt"],
    "rail_lines": ["dens"],
    "point_sites": ["total", "rev_truck"],
}


def ingest_layer(df: DataFrame, name: str, source: Crs, target: Crs) -> DataFrame:
    """One layer made ready for overlays: reprojected, polygons repaired, measure and densities added.

    ``measure`` is the area or length of which the overlays' pieces are parts; ``usable`` tells which rows came with a shape.
    """
    kind = geometry_kind(df)
    df = df.withColumn("usable", ~M.is_empty(F.col("geom"), kind))
    out = L.reproject(df, source, target) if source != target else df
    if kind == "polygon":
        others = [c for c in out.columns if c != "geom"]
        out = repair(out, others).drop("problems")
    out = out.withColumn("measure", whole_measure(out))
    dens = [a for a in DENSITY_ATTRS.get(name, []) if a in out.columns]
    return L.with_density(out, dens, measure="measure") if dens else out


def ingest(tables: Tables, names: Sequence[str], out_dir: str, target: Crs = LAMBERT_40N97W) -> list[tuple]:
    """Store the named layers in ``out_dir``, each from its projection in the catalog; one pass over each.

    Returns ``(layer, rows_in, rows_stored, rows_quarantined, status)`` per name. The status is ``loaded``, ``missing``
    without a table, or ``unusable_projection`` if no catalog row of the layer tells where it lies.
    """
    systems: dict[str, Crs] = {}
    for row in parse_catalog(tables.layer_catalog).where("usable").collect():
        try:
            systems.setdefault(row["layer"], Crs.from_proj(row["projection"], row["ellipsoid"]))
        except (ValueError, KeyError):
            continue
    report = []
    for name in names:
        if not tables.exists(name):
            report.append((name, None, None, None, "missing"))
        elif name not in systems:
            report.append((name, None, None, None, "unusable_projection"))
        else:
            ready = ingest_layer(gathered(tables(name), systems[name], target), name, systems[name], target)
            counts = {r["usable"]: r["count"] for r in store_layer(ready, os.path.join(out_dir, name), by_place=True).collect()}
            stored, left = counts.get(True, 0), counts.get(False, 0)
            report.append((name, stored + left, stored, left, "loaded"))
    return report


def layer_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 target: Crs = LAMBERT_40N97W) -> DataFrame:
    """Load every catalogued layer once and store it for reuse by many grids.

    Each catalogued layer with a table is reprojected from the catalog's projection to ``target``, its invalid
    polygons are repaired, and measure, densities and bounding boxes are added. It is written, sorted by place, to
    ``<out_dir>/<layer>`` (overwriting), where rows without geometry stand apart (see ``sources.layers``). Returns one
    status row per catalogued layer: ``layer, rows_in, rows_stored, rows_quarantined, status``.
    """
    t = Tables(spark, tables_dir)
    names = [r["layer"] for r in parse_catalog(t.layer_catalog).select("layer").distinct().collect()]
    report = ingest(t, sorted(names), out_dir or output_dir(spark, "layer_ingest"), target)
    return spark.createDataFrame(report, "layer string, rows_in bigint, rows_stored bigint, "
                                         "rows_quarantined bigint, status string")
