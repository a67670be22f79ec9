"""The files of a surrogate run: one text file per surrogate with full headers, and their manifest.

A file starts with the grid (``#GRID``), the surrogate's code and name (``#SRGDESC``) and comments that say what it
was made from. Data lines follow by region and cell. Rows of a region whose weight is close to nothing are written as
comments: a model skips them, a reader still sees them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gridweave.model import Grid
from gridweave.sources import text as X

#: Rows with a smaller denominator are written as comments and count as absent.
SMALL_DENOMINATOR = 0.0005


def store(rows: DataFrame, path: str, overwrite: bool = True) -> DataFrame:
    """Write rows as a Parquet table and read them back: what follows never computes them again."""
    rows.write.mode("overwrite" if overwrite else "error").parquet(path)
    return rows.sparkSession.read.parquet(path)


def file_name(domain: str, code: int, suffix: str) -> str:
    return f"{domain.upper()}_{code}_{suffix}.txt"


def grid_header(grid: Grid) -> str:
    """The ``#GRID`` header line: name, origin, cell size, counts and projection parameters."""
    c = grid.crs
    kind, unit = {"latlong": ("LAT-LON", "degrees"), "tmerc": ("UTM", "meters")}.get(c.family, ("LAMBERT", "meters"))
    fields = ["#GRID", grid.name, grid.xorig, grid.yorig, grid.xcell, grid.ycell, grid.ncols, grid.nrows, 1,
              kind, unit, c.lat_1, c.lat_2, c.lon_0, c.lon_0, c.lat_0]
    return "\t".join(str(f) for f in fields)


def headers(grid: Grid, recipe: Row) -> list[str]:
    """The lines before a surrogate's data: grid, description, and what it was made from."""
    fallbacks = ", ".join(x for x in (recipe["fallback_1"], recipe["fallback_2"], recipe["fallback_3"]) if x)
    made = {"WEIGHT LAYER": recipe["weight_layer"], "WEIGHT ATTRIBUTE": recipe["weight_attribute"], "FILTER": recipe["filter"],
            "MERGE": recipe["merge"], "FALLBACKS": fallbacks, "REGIONS": f"counties of domain {recipe['domain'].upper()}"}
    return [grid_header(grid), f"#SRGDESC={recipe['code']},{recipe['name']}", *(f"#{k}={v or 'NONE'}" for k, v in made.items())]


def surrogate_lines(rows: DataFrame, grid: Grid, recipes: Sequence[Row], suffix: str, threshold: float = SMALL_DENOMINATOR) -> DataFrame:
    """``file_name, line_no, line`` of one file per recipe, a surrogate without rows included.

    ``rows`` has domain, code, region_id, col, row, frac, numer and denom. Lines are numbered within their
    file, which a single task writes in any case; its size is bounded by regions and cells.
    """
    text = X.surrogate_line(*[F.col(c) for c in ("code", "region_id", "col", "row", "frac", "numer", "denom")])
    small = F.coalesce(F.col("denom") < threshold, F.lit(False))
    name = F.concat_ws("_", "domain", F.col("code").cast("string"), F.lit(f"{suffix}.txt"))
    data = rows.select(name.alias("file_name"), F.struct(F.lit(1).alias("part"), "region_id", "col", "row").alias("place"),
                       F.when(small, F.concat(F.lit("#"), text)).otherwise(text).alias("line"))
    top = [(file_name(r["domain"], r["code"], suffix), (0, "", i, 0), line) for r in recipes for i, line in enumerate(headers(grid, r))]
    order = Window.partitionBy("file_name").orderBy("place", "line")
    return (rows.sparkSession.createDataFrame(top, data.schema).unionByName(data)
            .select("file_name", F.row_number().over(order).alias("line_no"), "line"))


def manifest_of(lines: DataFrame) -> DataFrame:
    """``file_name, domain, surrogate_code, n_lines`` of a run's files, from their lines."""
    code = F.regexp_extract("file_name", r"^[^_]*_([0-9]+)_", 1).cast("int")
    return lines.groupBy("file_name").agg(F.count("*").cast("int").alias("n_lines")).select(
        "file_name", X.domain_of(F.col("file_name")).alias("domain"), code.alias("surrogate_code"), "n_lines")


def write_surrogates(rows: DataFrame, grid: Grid, recipes: Sequence[Row], out_dir: str, overwrite: bool, suffix: str = "NOFILL") -> None:
    """Write one file per recipe, then list the files in ``_manifest``; the lines stay as a table in ``_lines``.

    Rows of surrogates without a recipe are not written.
    """
    spark = rows.sparkSession
    names = spark.createDataFrame([(r["domain"].upper(), r["code"]) for r in recipes], "domain string, code int").distinct()
    lines = store(surrogate_lines(rows.join(F.broadcast(names), ["domain", "code"]), grid, recipes, suffix), os.path.join(out_dir, "_lines"), overwrite)
    X.write_text_files(lines, out_dir, overwrite)
    store(manifest_of(lines), os.path.join(out_dir, "_manifest"), overwrite)
