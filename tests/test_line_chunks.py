"""Lines cut by regions a few edges at a time give the same pieces as all at once."""

from __future__ import annotations

import math
import random

from gridweave.model import LINES, POLYGONS, Grid, TileLattice
from gridweave.operators import _kernels as K
from gridweave.operators import lines as L


def test_ranges_cover_all_sizes_within_the_bound():
    assert K.bounded_ranges([], 5) == []
    assert K.bounded_ranges([0, 0, 0], 5) == [(0, 3)]
    assert K.bounded_ranges([2, 3, 1, 9, 4, 1], 5) == [(0, 2), (2, 3), (3, 4), (4, 6)]


def _ring(x, y, r, corners):
    return [{"x": x + r * math.cos(2 * math.pi * i / corners), "y": y + r * math.sin(2 * math.pi * i / corners)} for i in range(corners)]


def test_few_edges_at_a_time_give_the_same_pieces(spark, monkeypatch):
    rng = random.Random(4)
    regions = spark.createDataFrame(
        [("01001", [[_ring(30, 30, 25, 40), _ring(30, 30, 8, 9)]]), ("01003", [[_ring(70, 50, 28, 60)]])],
        f"region_id string, geom {POLYGONS.simpleString()}")
    paths = [[{"x": rng.uniform(0, 100), "y": rng.uniform(0, 90)} for _ in range(rng.randint(2, 6))] for _ in range(60)]
    layer = spark.createDataFrame([(i, 1.0, [path]) for i, path in enumerate(paths)], f"feature_id long, k double, geom {LINES.simpleString()}")
    grid, lattice = Grid("test", 0.0, 0.0, 10.0, 10.0, 10, 9), TileLattice(-3.3, -2.7, 37.0, 41.0)

    def pieces():
        cut = L.cut_by_regions(L.segments(layer, ["feature_id", "k"]), regions, lattice, grid, ["feature_id", "k"])
        return sorted(map(tuple, cut.collect()))

    whole = pieces()
    monkeypatch.setattr(L, "CHUNK_EDGES", 7)
    assert len(whole) > 500 and pieces() == whole


def test_region_pieces_are_decoded_a_few_edges_at_a_time(spark, monkeypatch):
    region = spark.createDataFrame([("01001", [[_ring(50, 50, 40, 100)]])], f"region_id string, geom {POLYGONS.simpleString()}")
    paths = [[{"x": 20.0 + i, "y": 5.0}, {"x": 20.0 + i, "y": 95.0}] for i in range(30)]
    layer = spark.createDataFrame([(i, 1.0, [path]) for i, path in enumerate(paths)], f"feature_id long, k double, geom {LINES.simpleString()}")
    steps, run, decode, sizes = [], type(layer).mapInArrow, K.rings_column, []

    def noted(pairs, step, *more):
        steps.append((pairs, step))
        return run(pairs, step, *more)

    def decoded(pieces):
        sizes.append(int(K.vertex_counts(pieces).sum()))
        return decode(pieces)

    monkeypatch.setattr(L, "CHUNK_EDGES", 250)
    monkeypatch.setattr(type(layer), "mapInArrow", noted)
    L.cut_by_regions(L.segments(layer, ["feature_id", "k"]), region, TileLattice(-10.0, -10.0, 200.0, 200.0), None, ["feature_id", "k"])
    pairs, step = steps[-1]
    monkeypatch.setattr(K, "rings_column", decoded)
    assert sum(b.num_rows for b in step(pairs.toArrow().combine_chunks().to_batches())) >= 30
    assert sum(sizes) == 3000 and max(sizes) <= 250
