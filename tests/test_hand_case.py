"""A small case worked out by hand: two box regions, a 3 x 2 grid of 10 m cells, and features of every kind.

Region A is [0, 15] x [0, 20] and region B is [15, 40] x [0, 20] (B overhangs
the grid). The expected numerators and denominators were computed by hand
from the surrogate rules; they are checked with the overlay lattice used in
production and with a fine lattice whose seams cut every feature.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridweave.model import LINES, OVERLAY_LATTICE, POINTS, POLYGONS, Grid, TileLattice
from gridweave.operators.allocate import surrogate

GRID = Grid("hand", 0.0, 0.0, 10.0, 10.0, 3, 2)
LATTICES = [OVERLAY_LATTICE, TileLattice(-3.3, -2.7, 7.0, 7.0)]


def box(x0, x1, y0, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}]


def pts(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


@pytest.fixture(scope="module")
def regions(spark):
    rows = [("01001", [[box(0.0, 15.0, 0.0, 20.0)]]), ("01003", [[box(15.0, 40.0, 0.0, 20.0)]])]
    return spark.createDataFrame(rows, f"region_id string, geom {POLYGONS.simpleString()}")


@pytest.fixture(scope="module")
def polygons(spark):
    rows = [
        (1, 200.0, 21, [[box(5.0, 25.0, 0.0, 10.0)]]),
        (2, 50.0, 22, [[box(25.0, 35.0, 10.0, 20.0)]]),
        (3, 40.0, 21, [[box(0.0, 10.0, 10.0, 20.0), box(2.0, 7.0, 12.0, 16.0)]]),
    ]
    return spark.createDataFrame(rows, f"feature_id long, weight double, gridcode int, geom {POLYGONS.simpleString()}")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, 100.0, [pts((2, 5), (22, 5))]),
        (2, 100.0, [pts((2, 15), (7, 15))]),
        (3, 60.0, [pts((10, 12), (10, 18))]),  # along a cell edge
    ]
    return spark.createDataFrame(rows, f"feature_id long, weight double, geom {LINES.simpleString()}")


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (1, 2.0, pts((3, 3))), (2, 6.0, pts((12, 3))), (3, 2.0, pts((10, 5))), (4, 9.0, pts((15, 5))),
        (5, 1.0, pts((35, 5))), (6, 3.0, pts((22, 12))), (7, 7.0, pts((50, 50))),
        (8, 10.0, pts((3, 13), (13, 13))),
    ]
    return spark.createDataFrame(rows, f"feature_id long, weight double, geom {POINTS.simpleString()}")


def as_table(df):
    cells, denoms = {}, {}
    for r in df.collect():
        cells[(r["region_id"], r["col"], r["row"])] = pytest.approx(r["numer"], abs=1e-9)
        denoms[r["region_id"]] = pytest.approx(r["denom"], abs=1e-9)
        assert r["frac"] == pytest.approx(r["numer"] / r["denom"])
    return cells, denoms


def expect(a, b, a_denom, b_denom):
    cells = {}
    for (c, r), v in a.items():
        cells[("01001", c, r)] = v
    for (c, r), v in b.items():
        cells[("01003", c, r)] = v
    denoms = {}
    if a:
        denoms["01001"] = a_denom
    if b:
        denoms["01003"] = b_denom
    return cells, denoms


@pytest.mark.parametrize("lattice", LATTICES)
def test_weighted_polygons(polygons, regions, lattice):
    got = surrogate(polygons, GRID, 1, regions=regions, weight="weight", mode="total", lattice=lattice)
    assert as_table(got) == expect({(1, 1): 50, (1, 2): 40, (2, 1): 50}, {(2, 1): 50, (3, 1): 50, (3, 2): 25},
                                   140, 150)


@pytest.mark.parametrize("lattice", LATTICES)
def test_polygon_area(polygons, regions, lattice):
    got = surrogate(polygons, GRID, 1, regions=regions, lattice=lattice)
    assert as_table(got) == expect({(1, 1): 50, (1, 2): 80, (2, 1): 50}, {(2, 1): 50, (3, 1): 50, (3, 2): 50},
                                   180, 200)


@pytest.mark.parametrize("lattice", LATTICES)
def test_polygon_area_filtered(polygons, regions, lattice):
    got = surrogate(polygons, GRID, 1, regions=regions, where="gridcode = 21", lattice=lattice)
    assert as_table(got) == expect({(1, 1): 50, (1, 2): 80, (2, 1): 50}, {(2, 1): 50, (3, 1): 50}, 180, 100)


@pytest.mark.parametrize("lattice", LATTICES)
def test_line_length(lines, regions, lattice):
    got = surrogate(lines, GRID, 1, regions=regions, lattice=lattice)
    assert as_table(got) == expect({(1, 1): 8, (1, 2): 5, (2, 1): 5}, {(2, 1): 5, (3, 1): 2}, 24, 7)


@pytest.mark.parametrize("lattice", LATTICES)
def test_line_total_mode(lines, regions, lattice):
    got = surrogate(lines, GRID, 1, regions=regions, weight="weight", mode="total", lattice=lattice)
    assert as_table(got) == expect({(1, 1): 40, (1, 2): 100, (2, 1): 25}, {(2, 1): 25, (3, 1): 10}, 225, 35)


@pytest.mark.parametrize("lattice", LATTICES)
def test_line_rate_mode(lines, regions, lattice):
    got = surrogate(lines, GRID, 1, regions=regions, weight="weight", mode="rate", lattice=lattice)
    assert as_table(got) == expect({(1, 1): 800, (1, 2): 500, (2, 1): 500}, {(2, 1): 500, (3, 1): 200},
                                   2160, 700)


@pytest.mark.parametrize("lattice", LATTICES)
def test_point_count(points, regions, lattice):
    got = surrogate(points, GRID, 1, regions=regions, lattice=lattice)
    assert as_table(got) == expect({(1, 1): 1, (2, 1): 1}, {(3, 2): 1}, 4, 2)


@pytest.mark.parametrize("lattice", LATTICES)
def test_weighted_points(points, regions, lattice):
    got = surrogate(points, GRID, 1, regions=regions, weight="weight", mode="rate", lattice=lattice)
    assert as_table(got) == expect({(1, 1): 2, (2, 1): 6}, {(3, 2): 3}, 20, 4)


def test_prekeyed_lines_are_not_cut(lines):
    keyed = lines.withColumn("region_id", F.lit("01001"))
    got = surrogate(keyed, GRID, 1, region_key="region_id")
    # All three lines belong to the key; the edge-only line counts in the denominator only.
    cells, denoms = as_table(got)
    assert cells == {("01001", 1, 1): 8, ("01001", 2, 1): 10, ("01001", 3, 1): 2, ("01001", 1, 2): 5}
    assert denoms == {"01001": 31}


@pytest.mark.parametrize("lattice", LATTICES)
def test_surrogate_set_matches_single_surrogates(polygons, lines, points, regions, lattice):
    from gridweave.operators.allocate import surrogate_set

    for layer, mode, specs in (
        (polygons, "total", [(1, "weight", None), (2, None, None), (3, None, "gridcode = 21")]),
        (lines, "rate", [(1, None, None), (2, "weight", None)]),
        (points, "rate", [(1, None, None), (2, "weight", None)]),
    ):
        together = surrogate_set(layer, GRID, specs, regions=regions, mode=mode, lattice=lattice)
        for code, weight, where in specs:
            alone = surrogate(layer, GRID, code, regions=regions, weight=weight, mode=mode, where=where,
                              lattice=lattice)
            assert as_table(together.where(F.col("code") == code)) == as_table(alone)
