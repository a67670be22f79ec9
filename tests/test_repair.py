"""Validity of whole columns of polygons against a look at each shape, and repaired areas."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridweave.model import POLYGONS
from gridweave.operators import _kernels as K
from gridweave.operators.repair import repair


def ring(*points):
    return np.array(points, float)


SQUARE = ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0))
SHAPES = {
    "square": ([[SQUARE]], []),
    "bow tie": ([[ring((0, 0), (4, 4), (4, 0), (0, 4), (0, 0))]], ["self_crossing"]),
    "open": ([[SQUARE[:-1]]], ["unclosed"]),
    "repeated": ([[SQUARE[[0, 1, 1, 2, 3, 4]]]], ["repeated_vertex"]),
    "flat": ([[ring((0, 0), (4, 4), (2, 2), (0, 0))]], ["degenerate_ring"]),
    "second part crossing": ([[SQUARE], [SQUARE[[0, 2, 1, 3, 0]] + 10]], ["self_crossing"]),
    "with a hole": ([[SQUARE, SQUARE[::-1] / 4 + 1]], []),
    "stray hole": ([[SQUARE, SQUARE / 2 + 9]], ["stray_hole"]),
    "concave": ([[ring((0, 0), (6, 0), (6, 6), (3, 1), (0, 6), (0, 0))]], []),
}


def area(parts):
    return sum(abs(K._signed_area(r[:-1])) * (1 if i == 0 else -1) for part in parts for i, r in enumerate(part))


def test_known_shapes(spark):
    names = [*SHAPES, "null", "empty"]
    plain = [[[[{"x": float(x), "y": float(y)} for x, y in r] for r in part] for part in SHAPES[n][0]] if n in SHAPES else None if n == "null" else [] for n in names]
    found = {r["name"]: r for r in repair(spark.createDataFrame(list(zip(names, plain)), f"name string, geom {POLYGONS.simpleString()}"), ["name"]).collect()}
    for name, (_, problems) in SHAPES.items():
        assert (found[name]["valid"], found[name]["problems"]) == (not problems, problems)
        if not problems:
            assert [[[p.asDict() for p in r] for r in part] for part in found[name]["geom"]] == plain[names.index(name)]
    areas = {n: area([[np.array([(p["x"], p["y"]) for p in r]) for r in part] for part in found[n]["geom"]]) for n in SHAPES}
    assert areas == pytest.approx({"square": 16, "bow tie": 8, "open": 16, "repeated": 16, "flat": 0, "second part crossing": 24, "with a hole": 15, "stray hole": 20, "concave": 21})
    assert found["null"]["valid"] is None and found["null"]["geom"] is None and found["empty"]["valid"] and found["empty"]["geom"] == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["land_cover", "block_groups", "counties"])
def test_every_invalid_shape_is_suspected_and_few_others(data_dir, scale, name):
    column = pq.read_table(os.path.join(data_dir, scale, f"{name}.parquet")).column("geom").combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    shapes = K.polygon_parts_column(column)
    suspects = K.suspect_polygons(column)
    invalid = np.array([parts is not None and bool(K.repair_polygon(parts)[0]) for parts in shapes])
    assert not (invalid & ~suspects).any()
    single = np.array([parts is not None and all(len(part) == 1 for part in parts) for parts in shapes])
    assert (suspects & ~invalid & single).sum() <= 0.02 * len(shapes) + 1


def test_random_rings():
    rng = np.random.default_rng(4)
    rings = [rng.integers(0, 9, (rng.integers(3, 9), 2)).astype(float) for _ in range(3000)]
    shapes = [[[np.vstack([r, r[:1]])]] for r in rings]
    invalid = np.array([bool(K.repair_polygon(parts)[0]) for parts in shapes])
    assert not (invalid & ~K.suspect_polygons(K.parts_to_arrow(shapes))).any() and 0 < invalid.sum() < len(shapes)
