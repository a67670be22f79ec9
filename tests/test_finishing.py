"""Finishing steps on surrogates worked out by hand.

Two regions: A (01001) has all its weight on the grid, B (01003) only five sixths of it.
"""

from __future__ import annotations

from fractions import Fraction

import pytest
from gridweave.operators.combine import Inputs, combine, in_order
from gridweave.plans.recipes import recipe_inputs, selected

A, B = "01001", "01003"
RESIDENTS = {(A, 1, 1): (50, 140), (A, 1, 2): (40, 140), (A, 2, 1): (50, 140), (B, 2, 1): (50, 150), (B, 3, 1): (50, 150), (B, 3, 2): (25, 150)}
SITES = {(A, 1, 1): (2, 20), (A, 2, 1): (6, 20), (B, 3, 2): (3, 4)}
FOREST = {(B, 3, 2): (50, 100)}
SCHEMA = "domain string, code int, region_id string, col int, row int, frac double, numer double, denom double"


@pytest.fixture(scope="module")
def run(spark):
    """Residents 100, sites 200 and forest 300 of one domain."""
    rows = [("USA", code, *key, n / d, float(n), float(d)) for code, s in ((100, RESIDENTS), (200, SITES), (300, FOREST)) for key, (n, d) in s.items()]
    return spark.createDataFrame(rows, SCHEMA)


def fractions_of(rows, **where):
    return {(r["region_id"], r["col"], r["row"]): r["frac"] for r in rows.collect() if all(r[k] == v for k, v in where.items())}


def near(found, want):
    assert found.keys() == want.keys()
    for key, value in want.items():
        assert found[key] == pytest.approx(float(value), abs=1e-12)


BLEND = {(A, 1, 1): Fraction(8, 35), (A, 1, 2): Fraction(1, 7), (A, 2, 1): Fraction(23, 70),
         (B, 2, 1): Fraction(1, 6), (B, 3, 1): Fraction(1, 6), (B, 3, 2): Fraction(11, 24)}


def test_blend_leaves_out_regions_that_a_term_lacks(run):
    recipes = {("USA", 250): Inputs(terms=[(0.5, ("USA", 100)), (0.5, ("USA", 300))]),
               ("USA", 251): Inputs(terms=[(1.0, ("USA", 100)), (1.0, None)])}
    found = combine(run, recipes, list(recipes))
    assert {k[0] for k in fractions_of(found, code=250)} == {B} and not fractions_of(found, code=251)


def test_blends_of_blends_are_made_in_order(run):
    recipes = {("USA", 3): Inputs(terms=[(2.0, ("USA", 2))]), ("USA", 2): Inputs(terms=[(0.5, ("USA", 1))]),
               ("USA", 1): Inputs(terms=[(1.0, ("USA", 100))]), ("USA", 8): Inputs(terms=[(1.0, ("USA", 9))]), ("USA", 9): Inputs(terms=[(1.0, ("USA", 8))])}
    assert in_order(recipes, list(recipes)) == ([[("USA", 1)], [("USA", 2)], [("USA", 3)]], {("USA", 8), ("USA", 9)})
    found = combine(run, recipes, [("USA", 3), ("USA", 8)])
    near(fractions_of(found), {k: Fraction(*v) for k, v in RESIDENTS.items()})


def test_stacks_tell_regions_of_different_domains_apart(spark, run):
    abroad = spark.createDataFrame([("MEX", 100, A, 5, 5, 1.0, 7.0, 7.0), ("MEX", 400, A, 6, 6, 1.0, 7.0, 7.0), ("MEX", 400, "M", 7, 7, 1.0, 7.0, 7.0)], SCHEMA)
    recipes = {("NAM", 1): Inputs(parts=[("USA", 300), ("MEX", 100), None], fallbacks=[("USA", 100), ("MEX", 400)])}
    found = {(r["source_domain"], r["source_code"], r["region_id"]) for r in combine(run.unionByName(abroad), recipes, [("NAM", 1)]).collect()}
    assert found == {("USA", 300, B), ("MEX", 100, A), ("USA", 100, A), ("MEX", 400, "M")}


def test_small_denominators_count_as_absent(spark):
    rows = spark.createDataFrame([("USA", 1, A, 1, 1, 1.0, 0.0004, 0.0004), ("USA", 2, A, 2, 2, 1.0, 3.0, 3.0), ("USA", 1, B, 1, 1, 1.0, None, None)], SCHEMA)
    found = combine(rows, {("USA", 1): Inputs(fallbacks=[("USA", 2)])}, [("USA", 1)])
    assert fractions_of(found) == {(A, 2, 2): 1.0, (B, 1, 1): 1.0}


def test_inputs_of_recipes(spark):
    columns = ["domain", "surrogate", "surrogate_code", "merge_function", "secondary_surrogate", "tertiary_surrogate"]
    rows = [("USA", "A+B", "1", None, "Other[can]", " "), ("CAN", "other", "2", None, None, None), ("USA", "Mix", "3", "0.5*A+B + 1e-1*Other [CAN]+2*Gone", None, None),
            ("NAM", "All", "4", "a+b[USA]; Other[CAN];Gone[USA]", "A+B", "mix[USA]"), ("#USA", "A+B", "9", None, None, None)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "recipe_line int, " + ", ".join(f"{c} string" for c in columns))
    others = ["weight_shapefile", "weight_attribute", "filter_function", "pg_script", "generate", "quality_assurance", "quarternary_surrogate"]
    found = recipe_inputs(selected(table.selectExpr("*", *[f"cast(null as string) {c}" for c in others])))
    a, other = ("USA", 1), ("CAN", 2)
    assert found == {a: Inputs(fallbacks=[other]), other: Inputs(), ("USA", 3): Inputs(terms=[(0.5, a), (0.1, other), (2.0, None)]),
                     ("NAM", 4): Inputs(parts=[a, other, None], fallbacks=[None, ("USA", 3)])}
