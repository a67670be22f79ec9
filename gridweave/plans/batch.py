"""Surrogate runs: every recipe marked for generation, finished and written as model-ready files.

A run groups the selected recipes by (domain, weight layer, keying) and
computes each group with one overlay (``allocate.surrogate_set``), so ten
land-cover recipes cost one land-cover overlay. The surrogate rows are
written once as a Parquet table in the run folder (cutting the lineage, so a
lost executor never recomputes an overlay), and the text files are written
from that table.

Recipes that blend or stack other surrogates are made from those rows
(``operators.combine``).
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.model import Grid, geometry_kind
from gridweave.operators import layers as L
from gridweave.operators.allocate import surrogate_set
from gridweave.operators.combine import combine
from gridweave.plans import common as C
from gridweave.plans.layers import LAYER_KEYS
from gridweave.plans.recipes import recipe_inputs, selected
from gridweave.plans.run_files import SMALL_DENOMINATOR, store, write_surrogates
from gridweave.session import output_dir
from gridweave.sources import text as X
from gridweave.sources.tables import Tables

#: Added to the line numbers of a second specification, to tell them from the first one's.
SECOND_SPECIFICATION = 1_000_000

ROW_COLUMNS = ["domain", "code", "region_id", "col", "row", "frac", "numer", "denom"]


def prepared(name: str, layer: DataFrame) -> tuple[DataFrame, Column | None]:
    """A weight layer in Lambert coordinates with its ``feature_id`` and typed columns, and its own region key, if any."""
    layer = layer.withColumnRenamed(LAYER_KEYS[name], "feature_id")
    if name == "road_links":
        return layer.withColumn("moves2014", L.as_int(F.col("moves2014"))), L.county_key(F.col("fips"))
    if name == "rail_lines":
        return layer, L.state_county_key(F.col("statefips"), F.col("cntyfips"))
    return layer, None


def weight_layer(t: Tables, name: str) -> DataFrame:
    """A weight layer as it arrives, moved to Lambert coordinates."""
    return C.projected_block_groups(t) if name == "block_groups" else t(name)


def weight_mode(kind: str) -> str:
    """Polygon and line weights are amounts spread over the feature; point weights belong to the point."""
    return "rate" if kind == "point" else "total"


def generated_recipes(t: Tables, codes: list[tuple[str, int]] | None = None) -> list:
    """Selected recipes marked for generation with a weight layer present in the folder (configuration rows)."""
    rows = (selected(t.surrogate_recipes)
            .where(F.col("generate") & F.col("weight_layer").isNotNull() & F.col("code").isNotNull())
            .collect())
    there = {name: t.exists(name) for name in {r["weight_layer"] for r in rows}}
    for r in rows:
        if not there[r["weight_layer"]]:
            warnings.warn(f"recipe {r['domain']} {r['code']} is left out: no table {r['weight_layer']}", stacklevel=2)
    rows = [r for r in rows if there[r["weight_layer"]]]
    if codes is not None:
        wanted = {(d.upper(), int(c)) for d, c in codes}
        rows = [r for r in rows if (r["domain"].upper(), r["code"]) in wanted]
    return rows


def compute_recipes(spark: SparkSession, tables_dir: str, grid: Grid, recipes: list,
                    load: Callable[[str, str | None], DataFrame] | None = None) -> DataFrame | None:
    """Surrogate rows (``ROW_COLUMNS``) of the given recipes, one overlay per (domain, layer, keying) group.

    ``load`` gives a layer by its name, for the regions of a domain or, with None, whole; by default layers are read
    from the tables. A layer with a ``measure`` column is not measured again.
    """
    t = Tables(spark, tables_dir)
    load = load or (lambda name, domain: weight_layer(t, name))
    groups: dict[tuple, list] = {}
    for r in recipes:
        keyed = (r["template"] or "").lower().endswith("keyed")
        groups.setdefault((r["domain"], r["weight_layer"], keyed), []).append(r)
    out = None
    for (domain, layer_name, keyed), members in sorted(groups.items()):
        keyed = keyed and layer_name in ("road_links", "rail_lines")
        layer, own_key = prepared(layer_name, load(layer_name, None if keyed else domain.upper()))
        specs = [(r["code"], r["weight_attribute"], r["filter"]) for r in members]
        where = {"region_key": own_key} if keyed else {"regions": C.regions(t, domain.upper())}
        measure = F.col("measure") if "measure" in layer.columns else None
        rows = surrogate_set(layer, grid, specs, mode=weight_mode(geometry_kind(layer)), measure=measure, **where)
        rows = rows.select(F.lit(domain.upper()).alias("domain"), *[c for c in ROW_COLUMNS if c != "domain"])
        out = rows if out is None else out.unionByName(rows)
    return out


def recipe_batch(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                 out_dir: str | None = None) -> DataFrame:
    """Compute every recipe marked for generation on one grid, make its blends, and write all surrogate files.

    Returns the surrogate rows: ``domain, code, region_id, col, row, frac, numer, denom``.
    """
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    rows = compute_recipes(spark, tables_dir, g, generated_recipes(t))
    return write_run(_or_none(spark, rows), t, g, out_dir or output_dir(spark, "recipe_batch"))


def _or_none(spark: SparkSession, rows: DataFrame | None) -> DataFrame:
    """``rows``, or a table without rows where no recipe could be computed."""
    return rows if rows is not None else spark.createDataFrame(
        [], "domain string, code int, region_id string, col int, row int, frac double, numer double, denom double")


def finish(rows: DataFrame, recipes: DataFrame, threshold: float | None = SMALL_DENOMINATOR) -> DataFrame:
    """Apply every recipe's formula, then its fallback chain, to a run's surrogate rows (see ``operators.combine``)."""
    inputs = recipe_inputs(selected(recipes))
    return combine(rows.select(*ROW_COLUMNS), inputs, list(inputs), threshold)


def recipe_finish(spark: SparkSession, tables_dir: str, threshold: float = SMALL_DENOMINATOR) -> DataFrame:
    """Blend, stack and gap-fill the surrogates of a run (its surrogate files) by the recipe table."""
    t = Tables(spark, tables_dir)
    return finish(X.good_rows(t.external_surrogate_lines), t.surrogate_recipes, threshold)


def domain_stacks(spark: SparkSession, tables_dir: str, threshold: float = SMALL_DENOMINATOR) -> DataFrame:
    """Finish a run by a second specification, which blends and stacks surrogates of several domains.

    Its recipes may name those of the first specification. Returns the surrogates that it marks for generation, made from
    the run's files; repeated lines of a file count once.
    """
    t = Tables(spark, tables_dir)
    second = t.merge_recipes.withColumn("recipe_line", F.col("recipe_line") + SECOND_SPECIFICATION)
    sel = selected(t.surrogate_recipes.unionByName(second))
    marked = sel.where(F.col("generate") & F.col("code").isNotNull() & (F.col("recipe_line") > SECOND_SPECIFICATION))
    rows = X.good_rows(t.run_surrogate_lines.dropDuplicates(["file_name", "line"])).select(*ROW_COLUMNS)
    return combine(rows, recipe_inputs(sel), [(r["domain"].upper(), r["code"]) for r in marked.collect()], threshold)


def complete_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Surrogate files of a stopped run that are whole: ``domain, code, file_name``.

    The run lists each file in its ``manifest`` once it is written, with its number of lines.
    A file that is not listed was never finished; one with fewer lines now, or with a
    malformed line, was cut short afterwards.
    """
    now = X.parse_lines(uncommented(lines)).groupBy("file_name").agg(
        F.countDistinct("line_no").alias("lines_now"), F.count(F.when(F.col("kind") == "bad", 1)).alias("n_bad"))
    return (manifest.join(now, "file_name").where((F.col("lines_now") == F.col("n_lines")) & (F.col("n_bad") == 0))
            .select(F.upper(F.trim("domain")).alias("domain"), F.col("surrogate_code").alias("code"), "file_name"))


def uncommented(lines: DataFrame) -> DataFrame:
    """Lines with the rows that were written as comments, for their small denominators, as rows again."""
    return lines.withColumn("line", F.regexp_replace("line", r"^#(?=[0-9]+\t)", ""))


def write_run(rows: DataFrame, t: Tables, grid: Grid, out_dir: str) -> DataFrame:
    """Store a run's computed rows and the blends made of them, and write one file per surrogate; returns the stored rows."""
    recipes = selected(t.surrogate_recipes).where(F.col("generate") & F.col("code").isNotNull()).collect()
    inputs = recipe_inputs(selected(t.surrogate_recipes))
    blends = [name for r in recipes if inputs.get(name := (r["domain"].upper(), r["code"])) and inputs[name].made_from]
    stored = store(rows, os.path.join(out_dir, "_computed"))
    if blends:
        made = combine(stored, inputs, blends, fill=False).select(*ROW_COLUMNS)
        stored = store(stored.unionByName(made), os.path.join(out_dir, "_rows"))
    write_surrogates(stored, grid, recipes, out_dir, overwrite=True)
    return stored


def surrogate_run_restart(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                          out_dir: str | None = None) -> DataFrame:
    """Resume a stopped run: keep the surrogates whose files are whole, compute only the missing ones.

    The stopped run's files and manifest are the tables ``stopped_run_lines`` and
    ``stopped_run_manifest``. Every recipe marked for generation ends with one file in ``out_dir``,
    as an uninterrupted run would leave it; files of other recipes are not taken over.
    Returns all surrogate rows of the run.
    """
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    out_dir = out_dir or output_dir(spark, "surrogate_run_restart")
    lines = t.stopped_run_lines
    wanted = generated_recipes(t)
    keys = spark.createDataFrame([(r["domain"].upper(), r["code"]) for r in wanted], "domain string, code int").distinct()
    done = complete_files(lines, t.stopped_run_manifest).join(keys, ["domain", "code"])
    done_keys = {(r["domain"], r["code"]) for r in done.select("domain", "code").distinct().collect()}
    missing = [r for r in wanted if (r["domain"].upper(), r["code"]) not in done_keys]
    rows = (X.good_rows(uncommented(lines)).join(done.select("file_name", F.col("code").alias("file_code")), "file_name")
            .where(F.col("code") == F.col("file_code")).select(*ROW_COLUMNS))
    # Files hold fractions to ten places; numerator and denominator give them in full.
    rows = rows.withColumn("frac", F.coalesce(F.try_divide("numer", "denom"), "frac"))
    computed = compute_recipes(spark, tables_dir, g, missing)
    return write_run(rows if computed is None else rows.unionByName(computed), t, g, out_dir)


def export_provenance(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID,
                      out_dir: str | None = None) -> DataFrame:
    """Block-group surrogates and the blends of them, written with full headers.

    Each file starts with the grid, the surrogate's code and name, and comments naming its weight layer, attribute,
    filter, formula and fallbacks (see ``plans.run_files``). Returns ``file_name, line_no, line``.
    """
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    recipes = [r for r in generated_recipes(t) if r["weight_layer"] == "block_groups"]
    out_dir = out_dir or output_dir(spark, "export_provenance")
    write_run(_or_none(spark, compute_recipes(spark, tables_dir, g, recipes)), t, g, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "_lines"))
