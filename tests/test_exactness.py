"""Spread amounts add up, files read as stated, and runs leave nothing out silently."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridweave.model import OVERLAY_LATTICE, POLYGONS, Grid, TileLattice
from gridweave.operators.allocate import surrogate
from gridweave.plans import batch, recipes, run_files
from gridweave.sources import text as X
from gridweave.sources.tables import Tables

GRID = Grid("near", 2_000_000.0, 1_000_000.0, 10.0, 10.0, 4, 2)


def ring(*points):
    return [{"x": 2_000_000.0 + x, "y": 1_000_000.0 + y} for x, y in points]


@pytest.mark.parametrize("lattice", [OVERLAY_LATTICE, TileLattice(1_999_996.7, 999_997.3, 7.0, 7.0)])
def test_an_amount_spread_over_any_shape_adds_up_to_itself(spark, lattice):
    shapes = [
        ("flat", ring((1, 1), (31, 1.00001), (31, 1.00002), (1, 1.00001))),
        ("crossing", ring((2, 2), (12, 12), (12, 2), (2, 13))),
        ("nearly nothing after crossing", ring((0, 0), (20, 1), (20, 0), (0, 1.001))),
        ("tiny", ring((5, 5), (5.01, 5), (5.01, 5.01), (5, 5.01))),
    ]
    layer = spark.createDataFrame([(i, 100.0, name, [[r]]) for i, (name, r) in enumerate(shapes)],
                                  f"feature_id long, weight double, name string, geom {POLYGONS.simpleString()}")
    regions = spark.createDataFrame([("west", [[ring((-5, -5), (15, -5), (15, 25), (-5, 25))]]), ("east", [[ring((15, -5), (45, -5), (45, 25), (15, 25))]])],
                                    f"region_id string, geom {POLYGONS.simpleString()}")
    rows = surrogate(layer, GRID, 1, regions=regions, weight="weight", lattice=lattice, keys=["name"])
    sums = {r["name"]: r["s"] for r in rows.groupBy("name", "region_id").agg(F.first("denom").alias("d")).groupBy("name").agg(F.sum("d").alias("s")).collect()}
    assert sums == {name: pytest.approx(100.0, rel=1e-3) for name, _ in shapes}


def test_only_one_trailing_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("USA_1.txt", i, f"1\t01001\t2\t3\t0.5{end}") for i, end in enumerate(["", "\r", "\r\r"])], "file_name string, line_no int, line string")
    assert [r["text"][-3:] for r in X.parse_lines(lines).orderBy("line_no").collect()] == ["0.5", "0.5", ".5\r"]


def selected(spark, rows):
    """Selected recipes made up for the test, from (line, name, code, merge, first fallback)."""
    return spark.createDataFrame([(line, "USA", name, code, None, None, None, merge, None, True, True, fallback, None, None) for line, name, code, merge, fallback in rows],
                                 "recipe_line int, domain string, name string, code int, weight_layer string, weight_attribute string, filter string, merge string, "
                                 "template string, generate boolean, qa boolean, fallback_1 string, fallback_2 string, fallback_3 string")


def test_a_recipe_with_a_bad_code_is_still_a_known_name(spark):
    sel = selected(spark, [(1, "People", None, None, None), (2, "Blend", 7, "0.5*People+0.5*Nobody", "People")])
    catalog = spark.createDataFrame([("x",)], "layer_name string")
    assert {(r[0], r[1]) for r in recipes.validation(sel, catalog).collect()} == {(1, "bad_code"), (1, "no_source"), (2, "unknown_merge_term")}


def test_a_blend_with_an_unknown_term_gives_no_rows(spark, monkeypatch):
    sel = selected(spark, [(1, "People", 5, None, None), (2, "Blend", 7, "0.5*People+0.5*Nobody", None), (3, "Half", 8, "0.5*People", None)])
    monkeypatch.setattr(batch, "selected", lambda recipes: recipes)
    rows = spark.createDataFrame([("USA", 5, "01001", 1, 1, 1.0, 2.0, 2.0)], "domain string, code int, region_id string, col int, row int, frac double, numer double, denom double")
    assert {(r["code"], r["frac"]) for r in batch.finish(rows, sel).collect()} == {(5, 1.0), (8, 0.5)}


def test_tables_are_found_by_path_and_by_uri(spark, small):
    for folder in (small, f"file://{small}"):
        assert Tables(spark, folder).exists("counties")
        assert not Tables(spark, folder).exists("no_such_table")
    assert len(batch.generated_recipes(Tables(spark, small))) == len(batch.generated_recipes(Tables(spark, f"file://{small}"))) > 0


def test_only_whole_listed_files_of_a_stopped_run_are_kept(spark):
    body = ["#GRID", "1\t01001\t2\t3\t0.5\t!\t1\t2", "#1\t01003\t2\t3\t0.5\t!\t0.0001\t0.0002"]
    files = {"USA_1_NOFILL.txt": body, "USA_2_NOFILL.txt": body[:2], "USA_3_NOFILL.txt": body, "USA_4_NOFILL.txt": [*body[:2], "4\t010"]}
    lines = spark.createDataFrame([(name, i, line) for name, rows in files.items() for i, line in enumerate(rows, 1)], "file_name string, line_no int, line string")
    listed = spark.createDataFrame([(f"USA_{i}_NOFILL.txt", "USA", i, 3) for i in (1, 2, 4, 5)], "file_name string, domain string, surrogate_code int, n_lines int")
    assert [tuple(r) for r in batch.complete_files(lines, listed).collect()] == [("USA", 1, "USA_1_NOFILL.txt")]
    assert X.good_rows(batch.uncommented(lines)).where("file_name = 'USA_1_NOFILL.txt'").count() == 2
    again = run_files.manifest_of(lines)
    assert {r["file_name"] for r in batch.complete_files(lines, again).collect()} == set(files) - {"USA_4_NOFILL.txt"}
