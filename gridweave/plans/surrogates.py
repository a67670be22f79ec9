"""Surrogate jobs: the share of each region's weight that falls in each grid cell.

Every job reads a folder of Parquet tables, prepares one weight layer with
column expressions (projection, filters, weights) and hands it to
``allocate.surrogate`` with a grid and, unless the layer carries its own
region key, the county regions. Output columns are always
``code, region_id, col, row, frac, numer, denom``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridweave.operators import layers as L
from gridweave.operators.allocate import multi_grid_terms, surrogate, surrogate_set, weighted_terms
from gridweave.operators.surrogates import cell_and_region_totals
from gridweave.plans import common as C
from gridweave.sources.tables import Tables

HEATING_FUELS = C.HEATING_FUELS


# ----------------------------------------------------------------------------- block groups

def block_group_surrogate(spark: SparkSession, tables_dir: str, weight, code: int,
                          grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Block-group attribute spread by area over USA counties and grid cells."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    bg = C.projected_block_groups(t).withColumnRenamed("bg_fid", "feature_id")
    return surrogate(bg, g, code, regions=C.regions(t, "USA"), weight=weight, mode="total")


def polygon_weighted(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                     code: int = 201) -> DataFrame:
    """Residents: each county's block-group population per grid cell, spread by area."""
    return block_group_surrogate(spark, tables_dir, "pop2016", code, grid)


def dwelling_change_weighted(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                             code: int = 230) -> DataFrame:
    """Signed dwelling change per county and cell; negative weights are kept."""
    return block_group_surrogate(spark, tables_dir, "hu_change", code, grid)


def heated_dwellings_weighted(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                              code: int = 220) -> DataFrame:
    """Dwellings heated by any fuel: the six fuel counts summed (null if any is null)."""
    return block_group_surrogate(spark, tables_dir, C.weight_sum(HEATING_FUELS), code, grid)


def block_group_attribute(spark: SparkSession, tables_dir: str, attribute: str, code: int,
                          grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Any block-group attribute as a surrogate weight (dwellings, one heating fuel, ...)."""
    return block_group_surrogate(spark, tables_dir, attribute, code, grid)


def polygon_self_weighted(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                          code: int = 202) -> DataFrame:
    """Residents keyed by the county part of each block group's own key; shapes are not cut by regions."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    bg = C.projected_block_groups(t).withColumnRenamed("bg_fid", "feature_id")
    return surrogate(bg, g, code, region_key=F.substring("geoid_bg", 1, 5), weight="pop2016", mode="total")


def cell_totals(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Residents numerators: block-group population of each county in each grid cell, before dividing.

    ``region_id, col, row, numer`` with numer = Σ k·area(block group ∩ county ∩ cell)
    over on-grid cells, k = population per unit of the whole block group's area;
    zero sums are dropped. These are the numerators of ``polygon_weighted``.
    """
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    bg = C.projected_block_groups(t).withColumnRenamed("bg_fid", "feature_id")
    terms = weighted_terms(bg, g, regions=C.regions(t, "USA"), weight="pop2016", mode="total")
    totals = cell_and_region_totals(terms, g)
    return totals.where(F.col("col").isNotNull() & (F.col("v") != 0)).select(
        "region_id", F.col("col").cast("int").alias("col"), F.col("row").cast("int").alias("row"),
        F.col("v").alias("numer"))


def multi_grid_residents(spark: SparkSession, tables_dir: str, code: int = 201) -> DataFrame:
    """Residents for every grid in the grid table, from one overlay pass measuring all grids.

    Region totals do not depend on the grid, so they are computed once and
    reach every grid's cells of the region through one window over the
    aggregated rows (the overlay itself runs once).
    """
    t = Tables(spark, tables_dir)
    grids = C.load_grids(t)
    bg = C.projected_block_groups(t).withColumnRenamed("bg_fid", "feature_id")
    terms = multi_grid_terms(bg, grids, C.regions(t, "USA"), "pop2016", "total")
    names = F.create_map(*[x for i, g in enumerate(grids) for x in (F.lit(i), F.lit(g.name))])
    on_grid = None
    for i, g in enumerate(grids):
        cond = (F.col("grid") == i) & g.on_grid(F.col("col"), F.col("row"))
        on_grid = cond if on_grid is None else (on_grid | cond)
    totals = (terms.where(F.col("grid").isNull() | on_grid)
              .groupBy("grid", "region_id", "col", "row").agg(F.sum("w").alias("v")))
    region = Window.partitionBy("region_id")
    with_denom = totals.withColumn("denom", F.sum(F.when(F.col("grid").isNull(), F.col("v"))).over(region))
    kept = with_denom.where(F.col("grid").isNotNull() & (F.col("v") != 0) & (F.col("denom") != 0))
    return kept.select(names[F.col("grid")].alias("grid_name"), F.lit(int(code)).alias("code"), "region_id",
                       "col", "row", (F.col("v") / F.col("denom")).alias("frac"), F.col("v").alias("numer"),
                       "denom")


# ----------------------------------------------------------------------------- land cover

def polygon_area(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID, code: int = 310,
                 where: str | None = None) -> DataFrame:
    """Land-cover area per county and cell (k = 1), optionally for selected classes."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    lc = t.land_cover.withColumnRenamed("lc_fid", "feature_id")
    return surrogate(lc, g, code, regions=C.regions(t, "USA"), where=where)


def polygon_area_filtered(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                          code: int = 301) -> DataFrame:
    """Forest: area of land cover with gridcode 41, 42 or 43."""
    return polygon_area(spark, tables_dir, grid, code, where="gridcode IN (41, 42, 43)")


def land_cover_class_batch(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                           base_code: int = 1000) -> DataFrame:
    """One area surrogate per land-cover class (code = base + gridcode) from a single overlay."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    lc = (t.land_cover.where(F.col("gridcode").isNotNull())
          .withColumnRenamed("lc_fid", "feature_id")
          .withColumn("code", (F.lit(base_code) + F.col("gridcode")).cast("int")))
    return surrogate(lc, g, None, regions=C.regions(t, "USA"), keys=["code"])


# ----------------------------------------------------------------------------- points

def point_surrogate(spark: SparkSession, tables_dir: str, code: int, weight: str | None = None,
                    where: str | None = None, grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Point sites per county and cell; the weight is an amount per site."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    sites = t.point_sites.withColumnRenamed("site_fid", "feature_id")
    return surrogate(sites, g, code, regions=C.regions(t, "USA"), weight=weight, mode="rate", where=where)


def point_count(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID, code: int = 600) -> DataFrame:
    """Count of all point sites per county and cell."""
    return point_surrogate(spark, tables_dir, code, grid=grid)


def point_count_filtered(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                         code: int = 602) -> DataFrame:
    """Producing mines per county and cell."""
    return point_surrogate(spark, tables_dir, code, where="layer = 'mines' AND dev_stat = 'Producer'", grid=grid)


def point_weighted(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID, code: int = 603) -> DataFrame:
    """Schools weighted by enrolment (``total``)."""
    return point_surrogate(spark, tables_dir, code, weight="total", grid=grid)


def point_weighted_filtered(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                            code: int = 604) -> DataFrame:
    """Truck idling sites weighted by truck revenue."""
    return point_surrogate(spark, tables_dir, code, weight="rev_truck", where="layer = 'idling_sites'", grid=grid)


# ----------------------------------------------------------------------------- lines

def rail_surrogate(spark: SparkSession, tables_dir: str, code: int, where: str | None = None,
                   grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Rail length per county and cell, lines cut by county outlines."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    rail = t.rail_lines.withColumnRenamed("rail_fid", "feature_id")
    return surrogate(rail, g, code, regions=C.regions(t, "USA"), where=where)


def line_length(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID, code: int = 501) -> DataFrame:
    """Rail length surrogate."""
    return rail_surrogate(spark, tables_dir, code, grid=grid)


def line_length_filtered(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                         code: int = 502) -> DataFrame:
    """Mainline rail (class R1011) length surrogate."""
    return rail_surrogate(spark, tables_dir, code, where="mtfcc = 'R1011'", grid=grid)


def rail_length_prekeyed(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                         code: int = 501) -> DataFrame:
    """Rail length keyed by each line's own state and county codes; lines are not cut by outlines."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    rail = t.rail_lines.withColumnRenamed("rail_fid", "feature_id")
    return surrogate(rail, g, code, region_key=L.state_county_key(F.col("statefips"), F.col("cntyfips")))


def road_surrogate(spark: SparkSession, tables_dir: str, code: int, classes: list[int],
                   weight: str | None = None, mode: str = "rate", grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Road links of some road classes, keyed by their own county code, per grid cell."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    roads = (t.road_links.withColumnRenamed("link_fid", "feature_id")
             .where(L.as_int(F.col("moves2014")).isin(classes)))
    return surrogate(roads, g, code, region_key=L.county_key(F.col("fips")), weight=weight, mode=mode)


def line_length_prekeyed(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                         code: int = 402) -> DataFrame:
    """Unrestricted road length (classes 3 and 5)."""
    return road_surrogate(spark, tables_dir, code, [3, 5], grid=grid)


def line_weighted_total(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                        code: int = 411) -> DataFrame:
    """Urban unrestricted traffic: each link's daily traffic spread evenly along it."""
    return road_surrogate(spark, tables_dir, code, [5], weight="aadt", mode="total", grid=grid)


def line_weighted_rate(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                       code: int = 412) -> DataFrame:
    """Rural restricted traffic times length (daily traffic as a rate per metre)."""
    return road_surrogate(spark, tables_dir, code, [2], weight="aadt", mode="rate", grid=grid)


def block_group_surrogates(spark: SparkSession, tables_dir: str, codes: dict[int, str],
                           grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Several block-group attribute surrogates (code to attribute) from one overlay."""
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    bg = C.projected_block_groups(t).withColumnRenamed("bg_fid", "feature_id")
    return surrogate_set(bg, g, [(c, w, None) for c, w in codes.items()], regions=C.regions(t, "USA"))
