"""From raw layers to finished surrogates in one run.

The run stores each layer once, ready for overlays, and computes every recipe marked for generation from there.
Then it makes the blends, fills missing regions from fallbacks, rescales the fractions and writes one file per
surrogate. What it cannot make is reported, not guessed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.operators import postprocess as P
from gridweave.operators.combine import COLUMNS, Inputs, Name, combine, in_order
from gridweave.plans import common as C
from gridweave.plans.batch import compute_recipes
from gridweave.plans.layers import ingest
from gridweave.plans.recipes import recipe_inputs, selected
from gridweave.plans.run_files import SMALL_DENOMINATOR, file_name, store, write_surrogates
from gridweave.session import output_dir
from gridweave.sources import text as X
from gridweave.sources.layers import extent, stored_layer
from gridweave.sources.tables import Tables

SUFFIX = "FILLED"


def missing_inputs(inputs: dict[Name, Inputs], wanted: dict[Name, object]) -> list[tuple]:
    """(domain, code, problem, detail) of blends, stacks and fallbacks that name a surrogate the run does not make."""
    found = []
    for name in wanted:
        r = inputs[name]
        named = {"term": [s for _, s in r.terms], "part": r.parts, "fallback": r.fallbacks}
        for kind, sources in named.items():
            for place, source in enumerate(sources, 1):
                if source is None:
                    found.append((*name, "unknown_surrogate", f"{kind} {place}"))
                elif source not in wanted:
                    found.append((*name, "surrogate_not_in_run", f"{kind} {place}: {source[0]} {source[1]}"))
    return found + [(*name, "circular_formula", "") for name in sorted(in_order(inputs, wanted)[1])]


def model_ready_run(spark: SparkSession, tables_dir: str, grid: str = C.DEFAULT_GRID, out_dir: str | None = None,
                    overwrite: bool = False, threshold: float = SMALL_DENOMINATOR, tolerance: float = P.SUM_TOLERANCE) -> DataFrame:
    """Every recipe marked for generation, computed, blended, filled, normalized and written.

    Returns ``domain, code, source_domain, source_code, region_id, col, row, frac``; the source is the surrogate
    whose rows a region has, its own or a fallback's. ``out_dir`` receives the text files and, as tables, ``_layers``,
    ``_computed`` (before finishing), ``_rows`` (the result), ``_manifest`` and ``_problems``. Output of an earlier run there is an
    error unless ``overwrite`` is set.
    """
    t = Tables(spark, tables_dir)
    g = C.load_grid(t, grid)
    out_dir = out_dir or output_dir(spark, "model_ready_run")
    sel = selected(t.surrogate_recipes)
    inputs = recipe_inputs(sel)
    recipes = {(r["domain"].upper(), r["code"]): r for r in sel.where(F.col("generate") & F.col("code").isNotNull()).collect()}
    names = ["_layers", "_computed", "_rows", "_lines", "_manifest", "_problems", *(file_name(*name, SUFFIX) for name in recipes)]
    if not overwrite and (there := X.existing_outputs(spark, out_dir, names)):
        raise FileExistsError(f"output exists: {', '.join(sorted(there))}")

    layers = os.path.join(out_dir, "_layers")
    status = {row[0]: row[-1] for row in ingest(t, sorted({r["weight_layer"] for r in recipes.values() if r["weight_layer"]}), layers)}
    own = {name: r for name, r in recipes.items() if r["weight_layer"]}
    problems = [(*name, "layer_" + status[r["weight_layer"]], r["weight_layer"]) for name, r in own.items() if status[r["weight_layer"]] != "loaded"]
    problems += missing_inputs(inputs, recipes)
    store(spark.createDataFrame(problems, "domain string, code int, problem string, detail string"), os.path.join(out_dir, "_problems"))

    areas = {domain: extent(C.regions(t, domain)) for domain in {name[0] for name in own}}

    def load(layer: str, domain: str | None) -> DataFrame:
        return stored_layer(spark, os.path.join(layers, layer), domain and areas[domain])

    usable = [r for r in own.values() if status[r["weight_layer"]] == "loaded"]
    rows = compute_recipes(spark, tables_dir, g, usable, load)
    if rows is None:
        return spark.createDataFrame([], "domain string, code int, source_domain string, source_code int, region_id string, col int, row int, frac double")
    computed = store(rows, os.path.join(out_dir, "_computed"))
    made = combine(computed, inputs, list(recipes), threshold)
    finished = store(P.normalize(made, t.region_exclusions, tolerance, ["domain", "code", "source_domain", "region_id"]), os.path.join(out_dir, "_rows"))
    small = computed.where(F.col("denom") < threshold)
    write_surrogates(finished.select(*small.columns).unionByName(small), g, list(recipes.values()), out_dir, overwrite, SUFFIX)
    return finished.select(*COLUMNS[:8])
