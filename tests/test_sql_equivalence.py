"""Queries whose result SQL can state are compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from gridweave.plans import files, layers, recipes

CASES = {
    "recipe_selection": (recipes.recipe_selection, recipes.RECIPE_SELECTION_SQL),
    "recipe_fallback_chains": (recipes.recipe_fallback_chains, recipes.RECIPE_FALLBACK_CHAINS_SQL),
    "road_key_conform": (layers.road_key_conform, layers.ROAD_KEY_CONFORM_SQL),
    "rail_key_conform": (layers.rail_key_conform, layers.RAIL_KEY_CONFORM_SQL),
    "derived_weights": (layers.derived_weights, layers.DERIVED_WEIGHTS_SQL),
    "catalog_parse": (layers.catalog_parse, layers.CATALOG_PARSE_SQL),
    "grid_cells": (layers.grid_cells, layers.GRID_CELLS_SQL),
    "filter_rules": (layers.filter_rules, layers.FILTER_RULES_SQL),
    "surrogate_scan": (files.surrogate_scan, files.SURROGATE_SCAN_SQL),
    "denominator_threshold": (files.denominator_threshold, files.DENOMINATOR_THRESHOLD_SQL),
    "qa_files": (files.qa_files, files.QA_FILES_SQL),
    "concat_domains": (files.concat_domains, files.CONCAT_DOMAINS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    got = job(spark, folder)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert want_cols == got.columns
    assert _rows(got.collect()) == _rows(want)
