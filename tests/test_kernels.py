"""Geometry kernels and projections checked against closed forms and published values."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridweave.functions.projection import forward, inverse
from gridweave.model import LAMBERT_40N97W
from gridweave.operators import _kernels as K
from gridweave.operators import overlay

from one_item_area import slab_areas


def shoelace(r):
    x, y = r[:, 0], r[:, 1]
    return 0.5 * abs(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def star(n, seed):
    rng = np.random.default_rng(seed)
    ang = np.sort(rng.uniform(0, 2 * math.pi, n))
    rad = rng.uniform(5, 50, n)
    return np.column_stack((1000 + rad * np.cos(ang), 2000 + rad * np.sin(ang)))


@pytest.mark.parametrize("seed", range(20))
def test_slab_area_equals_shoelace_and_cells_sum_to_total(seed):
    ring = star(40, seed)
    total, cols, rows, areas = slab_areas([[ring]], (0.0, 0.0, 7.0, 9.0))
    assert total == pytest.approx(shoelace(ring), rel=1e-9)
    assert areas.sum() == pytest.approx(total, rel=1e-9)


def test_slab_area_of_intersection_with_a_box():
    ring = np.array([[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0]])
    other = np.array([[5.0, 5.0], [15.0, 5.0], [15.0, 15.0], [5.0, 15.0]])
    total, *_ = slab_areas([[ring], [other]])
    assert total == pytest.approx(25.0)


def test_hole_and_ring_direction_do_not_matter():
    shell = np.array([[0.0, 0.0], [0.0, 10.0], [10.0, 10.0], [10.0, 0.0]])  # clockwise
    hole = np.array([[2.0, 2.0], [4.0, 2.0], [4.0, 4.0], [2.0, 4.0]])        # same direction as a shell
    total, *_ = slab_areas([[shell, hole]])
    assert total == pytest.approx(96.0)


def test_bow_tie_counts_as_both_lobes():
    bow = np.array([[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0]])
    total, *_ = slab_areas([[bow]])
    assert total == pytest.approx(2.0)
    problems, parts = K.repair_polygon([[np.vstack([bow, bow[:1]])]])
    assert problems == ["self_crossing"]
    assert sum(shoelace(p[0][:-1]) for p in parts) == pytest.approx(2.0)


def test_repair_closes_rings_and_leaves_valid_shapes_alone():
    square = np.array([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]])
    assert K.repair_polygon([[square]]) == ([], [[square]])
    problems, parts = K.repair_polygon([[square[:-1]]])
    assert problems == ["unclosed"]
    assert np.array_equal(parts[0][0][0], parts[0][0][-1])


def test_tiles_conserve_area():
    ring = star(60, 7) * 300
    lattice = (-1234.5678, -4321.0987, 2000.0, 2000.0)
    pieces = list(K.tile_pieces([ring], lattice))
    assert len(pieces) > 4
    area = 0.0
    for tc, tr, full, rings in pieces:
        area += lattice[2] * lattice[3] if full else slab_areas([rings])[0]
    assert area == pytest.approx(shoelace(ring), rel=1e-9)


def test_grid_cut_batch_lengths():
    ax, ay = np.array([2.0, 10.0]), np.array([5.0, 12.0])
    bx, by = np.array([22.0, 10.0]), np.array([5.0, 18.0])
    seg, length, ca, ra, cb, rb = K.grid_cut_batch(ax, ay, bx, by, (0.0, 10.0, 0.0, 10.0))
    assert sorted(zip(seg.tolist(), length.round(9).tolist())) == [(0, 2.0), (0, 8.0), (0, 10.0), (1, 6.0)]
    edge = seg == 1
    assert (ca[edge] != cb[edge]).all()


@pytest.mark.parametrize("lon, lat, x, y", [(-97, 40, 0.0, 0.0), (-97, 45, 0.0, 554025.827),
                                            (-80, 35, 1534585.963, -409267.035),
                                            (-120, 47, -1733093.430, 997345.114)])
def test_lambert_projection_examples(spark, lon, lat, x, y):
    df = spark.createDataFrame([(float(lon), float(lat))], "lon double, lat double")
    fx, fy = forward(LAMBERT_40N97W, F.col("lon"), F.col("lat"))
    got = df.select(fx.alias("x"), fy.alias("y")).first()
    assert got["x"] == pytest.approx(x, abs=1e-3)
    assert got["y"] == pytest.approx(y, abs=1e-3)
    back = df.select(fx.alias("x"), fy.alias("y"))
    ilon, ilat = inverse(LAMBERT_40N97W, F.col("x"), F.col("y"))
    r = back.select(ilon.alias("lon"), ilat.alias("lat")).first()
    assert r["lon"] == pytest.approx(lon, abs=1e-9)
    assert r["lat"] == pytest.approx(lat, abs=1e-9)


def _cut_one_by_one(ax, ay, bx, by, tiles, rings, grid):
    out = [[] for _ in range(7)]
    for i in range(len(ax)):
        res = K.cut_segment(float(ax[i]), float(ay[i]), float(bx[i]), float(by[i]), tuple(tiles[i]), rings[i], grid)
        out[0].append(np.full(len(res[0]), i))
        for j in range(6):
            out[j + 1].append(res[j])
    return [np.concatenate(o) for o in out]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_batch_segment_cutting_equals_one_by_one(seed):
    rng = np.random.default_rng(seed)
    n = 300
    tiles, rings, ax, ay, bx, by = [], [], [], [], [], []
    square = np.array([[0.0, 0.0], [100.0, 0.0], [100.0, 100.0], [0.0, 100.0]])
    for i in range(n):
        tc, tr = int(rng.integers(-2, 3)), int(rng.integers(-2, 3))
        x0, y0 = -7.5 + tc * 100.0, 3.25 + tr * 100.0
        tiles.append((x0, y0, x0 + 100.0, y0 + 100.0))
        kind = i % 5
        if kind == 0:
            rings.append(None)
        elif kind == 1:
            rings.append([])
        else:
            shell = square * rng.uniform(0.3, 1.0) + [x0 + rng.uniform(0, 20), y0 + rng.uniform(0, 20)]
            ring = [shell]
            if kind == 3:
                ring.append(shell[::-1] * 0.5 + shell.mean(axis=0) * 0.5)
            rings.append(ring)
        if kind == 4 and rings[-1]:
            # Along an edge of the piece, from one vertex past the next.
            v = rings[-1][0]
            a, b = v[0], v[1] + (v[1] - v[0]) * 0.2
        elif i % 7 == 0:
            # Very short; degenerate segments are dropped before cutting.
            a = np.array([x0 + 10.0, y0 + 10.0])
            b = a + [1e-7, 0.0]
        else:
            a = np.array([x0, y0]) + rng.uniform(-20, 120, 2)
            b = np.array([x0, y0]) + rng.uniform(-20, 120, 2)
        ax.append(a[0])
        ay.append(a[1])
        bx.append(b[0])
        by.append(b[1])
    args = (np.array(ax), np.array(ay), np.array(bx), np.array(by), np.array(tiles, dtype=np.float64), rings)
    for grid in (None, (-2.0, 12.0, 1.5, 9.0)):
        with np.errstate(all="ignore"):
            want = _cut_one_by_one(*args, grid)
            got = K.cut_segments(*args, grid)
        for w, g in zip(want, got):
            np.testing.assert_array_equal(np.asarray(g), np.asarray(w))


def _random_polygon(rng):
    k = int(rng.integers(3, 12))
    c = rng.uniform(0, 50000, 2)
    r = rng.uniform(1000, 30000)
    ang = np.sort(rng.uniform(0, 2 * np.pi, k))
    shell = c + np.column_stack((np.cos(ang), np.sin(ang))) * r * rng.uniform(0.5, 1.0, (k, 1))
    rings = [shell]
    if rng.random() < 0.3:
        rings.append(c + (shell - c) * 0.3)
    if rng.random() < 0.1:
        rings.append(np.array([[c[0], c[1]], [c[0] + r, c[1] + r], [c[0] + r, c[1]], [c[0], c[1] + r]]))
    if rng.random() < 0.05:
        rings.append(np.array([[0.0, 0.0], [1.0, 1.0]]))
    return rings


@pytest.mark.parametrize("lattice", [None, (-2556000.0, -1728000.0, 12000.0, 12000.0)])
def test_batch_slab_measuring_equals_one_by_one(lattice):
    rng = np.random.default_rng(9)
    items = [[_random_polygon(rng) for _ in range(1 + i % 3)] for i in range(300)]
    items.append([_random_polygon(rng), [np.array([[1e6, 1e6], [1e6 + 10, 1e6], [1e6 + 10, 1e6 + 10]])]])
    totals, item, cols, rows, areas = K.slab_areas_many(items, lattice)
    for i, polys in enumerate(items):
        want_total, wc, wr, wa = slab_areas(polys, lattice)
        assert math.isclose(totals[i], want_total, rel_tol=1e-9, abs_tol=1e-6)
        if lattice is None:
            continue
        m = item == i
        got = sorted(zip(cols[m].tolist(), rows[m].tolist(), areas[m].tolist()))
        want = sorted(zip(wc.tolist(), wr.tolist(), wa.tolist()))
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(math.isclose(g[2], w[2], rel_tol=1e-9, abs_tol=1e-6) for g, w in zip(got, want))


def test_batch_slab_measuring_skips_polygons_without_width():
    # A ring whose edges are all vertical has no area and meets nothing.
    flat = [np.array([[0.0, 0.0], [0.0, 5.0], [0.0, 9.0]])]
    square = [np.array([[-1.0, -1.0], [1.0, -1.0], [1.0, 1.0], [-1.0, 1.0]])]
    totals, item, _, _, _ = K.slab_areas_many([[flat, square], [square]], (0.0, 0.0, 1.0, 1.0))
    assert totals[0] == 0.0 and math.isclose(totals[1], 4.0)
    assert set(item.tolist()) == {1}


def test_batches_are_cut_where_they_hold_too_many_vertices(monkeypatch):
    monkeypatch.setattr(overlay, "CHUNK_VERTICES", 10)
    sizes = [3, 3, None, 4, 25, 0, 9, 3]
    shapes = pa.array([None if n is None else [[[{"x": float(i), "y": 0.0} for i in range(n)]]] for n in sizes])
    cut = list(overlay.few_vertices([pa.RecordBatch.from_arrays([shapes, pa.array(range(8))], ["geom", "id"])], ["geom"]))
    assert [b.column("id").to_pylist() for b in cut] == [[0, 1, 2, 3], [4], [5, 6], [7]]
    assert pa.Table.from_batches(cut).column("geom").to_pylist() == shapes.to_pylist()
