"""Shared building blocks of the jobs: grids, regions and prepared weight layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweave.model import LAMBERT_40N97W, LONLAT, Grid
from gridweave.operators import layers as L
from gridweave.operators.overlay import covered_area
from gridweave.sources.tables import Tables

DEFAULT_GRID = "na12_520x450"

#: Block-group attributes that carry weights.
BLOCK_GROUP_ATTRS = ["pop2016", "hu2016", "hu_change", "util_gas", "fuel_oil", "wood", "lp_gas", "elec", "solar"]

#: Block-group dwelling counts by heating fuel; their sum is the heated-dwellings weight.
HEATING_FUELS = ["util_gas", "fuel_oil", "wood", "lp_gas", "elec", "solar"]


def load_grid(tables: Tables, name: str = DEFAULT_GRID) -> Grid:
    """One grid definition from the ``grid_specs`` table (a small configuration row)."""
    rows = tables.grid_specs.where(F.trim("grid_name") == name).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"grid {name!r} not found in grid_specs")
    return Grid.from_spec(rows[0].asDict())


def load_grids(tables: Tables) -> list[Grid]:
    """Every grid definition (configuration rows, bounded by the grid table's size)."""
    return [Grid.from_spec(r.asDict()) for r in tables.grid_specs.collect()]


def regions(tables: Tables, domain: str | None = "USA") -> DataFrame:
    return L.region_layer(tables.counties, domain)


def projected_block_groups(tables: Tables) -> DataFrame:
    """Block groups moved from longitude/latitude to the layers' Lambert projection, with the area they cover."""
    bg = L.reproject(tables.block_groups, LONLAT, LAMBERT_40N97W)
    return bg.withColumn("area", covered_area(F.col("geom")))


def weight_sum(columns: list[str]) -> Column:
    """Sum of columns; null if any term is null or NaN."""
    total = None
    for c in columns:
        term = L.clean_number(F.col(c))
        total = term if total is None else total + term
    return total
