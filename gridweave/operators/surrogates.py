"""Surrogates: cell and region totals and the fraction step.

A surrogate row says which fraction of a region's weight falls in one grid
cell::

    numer(r, c) = Σ_f k(f) · μ(f ∩ r ∩ c)
    denom(r)    = Σ_f k(f) · μ(f ∩ r)      (taken before gridding, so off-grid weight counts)
    frac(r, c)  = numer / denom             (rows with numer = 0 or denom = 0 dropped)

Measured pieces arrive as rows ``region_id, col, row, w`` where a null
``col`` marks a region-level term. One hash aggregate computes both sums
(map-side partial aggregation first, so a hot region is pre-summed before
the shuffle). The region total then reaches its cells through a window over
the aggregated rows, so the overlay that produced the pieces runs once; the
window's shuffle moves only aggregated rows, at most one per region and cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweave.model import Grid


def valid_weight(k: Column) -> Column:
    """Null and NaN weights are skipped."""
    return k.isNotNull() & ~F.isnan(k)


def cell_and_region_totals(terms: DataFrame, grid: Grid, keys: list[str] | None = None) -> DataFrame:
    """Sum weighted measures per (keys, region, cell) and per (keys, region) in one aggregate.

    ``terms`` has ``region_id, col, row, w`` (null ``col`` for region-level
    terms). Cells off the grid are dropped before the shuffle; region-level
    terms are kept whole, since the denominator counts weight off the grid.
    """
    keys = keys or []
    kept = terms.where(F.col("col").isNull() | grid.on_grid(F.col("col"), F.col("row")))
    return kept.groupBy(*keys, "region_id", "col", "row").agg(F.sum("w").alias("v"))


def fractions(totals: DataFrame, code: int | Column | None, keys: list[str] | None = None) -> DataFrame:
    """Give each cell total its region's total, drop zeros, divide and stamp the code.

    ``totals`` comes from ``cell_and_region_totals``. A region without a
    region-level row has a null denominator and yields no rows.
    """
    keys = keys or []
    region = Window.partitionBy(*keys, "region_id")
    with_denom = totals.withColumn("denom", F.sum(F.when(F.col("col").isNull(), F.col("v"))).over(region))
    kept = with_denom.where(F.col("col").isNotNull() & (F.col("v") != 0) & (F.col("denom") != 0))
    code_col = F.col("code") if code is None else (code if isinstance(code, Column) else F.lit(int(code)))
    out_keys = [k for k in keys if k != "code"]
    return kept.select(*out_keys, code_col.cast("int").alias("code"), "region_id",
                       F.col("col").cast("int").alias("col"), F.col("row").cast("int").alias("row"),
                       (F.col("v") / F.col("denom")).alias("frac"), F.col("v").alias("numer"), "denom")


def assemble(terms: DataFrame, grid: Grid, code: int | None, keys: list[str] | None = None) -> DataFrame:
    """Weighted pieces (``region_id, col, row, w``) → surrogate rows."""
    return fractions(cell_and_region_totals(terms, grid, keys), code, keys)
