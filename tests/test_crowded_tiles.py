"""Joins of shapes in crowded tiles: the same pairs as without splitting, and work in proportion to the shapes."""

from __future__ import annotations

import random

import pytest

from gridweave.model import POLYGONS, TileLattice
from gridweave.operators import overlay as O

LATTICE = TileLattice(-1.5, -2.5, 100.0, 100.0)


def boxes(spark, n, seed, key, tag, reach=190.0):
    """Small boxes, some on tile edges, and one that fills whole tiles."""
    rng = random.Random(seed)
    rows = [(-1, [[[{"x": x, "y": y} for x, y in ((-50.0, -50.0), (250.0, -50.0), (250.0, 250.0), (-50.0, 250.0))]]])]
    side = 40.0 / n ** 0.5
    for i in range(n):
        x, y = (98.5, 97.5) if i == 0 else (rng.uniform(0, reach), rng.uniform(0, reach))
        rows.append((i, [[[{"x": a, "y": b} for a, b in ((x, y), (x + side, y), (x + side, y + side), (x, y + side))]]]))
    shapes = spark.createDataFrame(rows, f"{key} int, geom {POLYGONS.simpleString()}")
    return O.tagged(O.polygon_tiles(shapes, LATTICE), tag)


@pytest.mark.parametrize("n", [3, 400])
def test_split_tiles_give_the_same_pairs(spark, n):
    left, right = boxes(spark, n, 1, "a", "l"), boxes(spark, n, 2, "b", "r")
    want = sorted(map(tuple, O.meet(left, "l", right, "r").select("a", "b", "tc", "tr").collect()))
    found = sorted(map(tuple, O.meet_crowded(left, "l", right, "r", LATTICE).select("a", "b", "tc", "tr").collect()))
    assert found == want and len(want) > n


def test_ten_times_the_shapes_are_compared_about_ten_times_as_often(spark):
    def compared(n):
        left, right = boxes(spark, n, 1, "a", "l", 90.0).where("a >= 0"), boxes(spark, n, 2, "b", "r", 90.0).where("b >= 0")
        splits = O.split_tiles(right, "r", LATTICE)
        parts = [O.in_parts(side, tag, splits, LATTICE).groupBy("tc", "tr", "pc", "pr").count() for side, tag in ((left, "l"), (right, "r"))]
        return parts[0].join(parts[1].withColumnRenamed("count", "others"), ["tc", "tr", "pc", "pr"]).selectExpr("sum(count * others)").first()[0]

    assert compared(4000) < 20 * compared(400)


def test_shapes_inside_a_region_do_not_carry_its_outline(spark):
    """Only a shape at the border keeps the region's outline; one in its hole or beside it is no longer paired."""
    def square(x, y, side):
        return [{"x": float(a), "y": float(b)} for a, b in ((x, y), (x + side, y), (x + side, y + side), (x, y + side))]

    kind = POLYGONS.simpleString()
    region = spark.createDataFrame([("r", [[square(0, 0, 60), square(20, 20, 20)], [square(80, 80, 5)]])], f"region_id string, geom {kind}")
    shapes = {"inside": square(5, 5, 5), "hole": square(25, 25, 5), "border": square(55, 5, 10), "beside": square(70, 70, 5)}
    layer = spark.createDataFrame([(name, [[ring]]) for name, ring in shapes.items()], f"name string, geom {kind}")
    pairs = O.meet(O.tagged(O.polygon_tiles(layer, LATTICE), "t"), "t", O.tagged(O.polygon_tiles(region, LATTICE), "r"), "r")
    found = O.settled(pairs, "r", "t")
    assert {r["name"]: (r["r_full"], len(r["r_piece"])) for r in found.collect()} == {"inside": (True, 0), "border": (False, 2)}
    areas = O.measure_pairs(found, LATTICE, None, [("t_piece", "t_full"), ("r_piece", "r_full")], ["name"])
    assert {r["name"]: r["area"] for r in areas.collect()} == {"inside": pytest.approx(25), "border": pytest.approx(50)}
