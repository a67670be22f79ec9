"""NumPy geometry kernels that run inside Spark tasks.

They are small, stateless helpers applied to one record (or one joined pair
of records) at a time by ``mapInArrow`` steps in the overlay jobs. Spark does
the partitioning, the tile equi-join and all aggregation; these functions
only measure.

Area of overlap (``slab_areas_many``) uses the vertical-slab sweep: the x axis is
cut at every vertex, every crossing between edges, every grid column line and
every point where an edge crosses a grid row line. Inside one slab no two
edges cross, so the cross-section is a fixed stack of edges whose heights are
linear in x, and the area of each stacked interval is its width times its
height at the slab's midpoint, exactly. Membership uses the even-odd rule per
polygon, so ring direction does not matter, holes need no matching to their
shells, unclosed rings are closed and a self-crossing shell counts as the
union of its lobes. Coincident edges produce zero-height intervals, so shared
borders and clipping seams need no special handling.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

# Heights and areas up to this many rounding steps of an item's own coordinates are coincident edges, not area.
ROUNDING = 8 * np.finfo(np.float64).eps


# --------------------------------------------------------------------------- arrow

def bounded_ranges(sizes: list[int], most: int) -> list[tuple[int, int]]:
    """Consecutive (start, stop) ranges over all ``sizes`` that add up to ``most`` at most; a larger one stands alone."""
    ranges, start, total = [], 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            ranges.append((start, i))
            start, total = i, 0
        total += size
    return ranges + [(start, len(sizes))] if sizes else []


def _offsets(arr: pa.Array) -> list[np.ndarray]:
    """Where the parts of each row, the rings of each part and the vertices of each ring begin and end, in a ``Polygons`` column."""
    # An empty list array from another process may come without offsets.
    return [np.asarray(a.offsets) if len(a) else np.zeros(1, np.int32) for a in (arr, arr.values, arr.values.values)]


def vertex_counts(arr: pa.Array) -> np.ndarray:
    """The number of vertices in each row of an Arrow ``Polygons`` column."""
    rows, parts, rings = _offsets(arr)
    return np.diff(rings[parts[rows]])


def polygons_column(arr: pa.Array) -> list[list[np.ndarray] | None]:
    """Decode an Arrow ``Polygons`` column into per-row lists of (n, 2) rings (parts flattened).

    Part structure is dropped: the even-odd rule needs only the rings.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks else pa.array([], arr.type)
    n = len(arr)
    valid = np.asarray(arr.is_valid())
    po = np.asarray(arr.offsets)
    parts = arr.values
    ro = np.asarray(parts.offsets)
    rings = parts.values
    vo = np.asarray(rings.offsets)
    pts = rings.values
    xs = np.asarray(pts.field("x").to_numpy(zero_copy_only=False), dtype=np.float64)
    ys = np.asarray(pts.field("y").to_numpy(zero_copy_only=False), dtype=np.float64)
    out: list[list[np.ndarray] | None] = []
    for i in range(n):
        if not valid[i]:
            out.append(None)
            continue
        rr = []
        for p in range(po[i], po[i + 1]):
            for r in range(ro[p], ro[p + 1]):
                a, b = vo[r], vo[r + 1]
                if b > a:
                    rr.append(np.column_stack((xs[a:b], ys[a:b])))
        out.append(rr)
    return out


def rings_column(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(x, y, sizes, row)`` of an Arrow ``Polygons`` column: the vertices ring after ring, each ring's size and row."""
    rows, parts, rings = _offsets(arr)
    first = parts[rows]
    ends = rings[first[0]: first[-1] + 1]
    held = arr.values.values.values.slice(ends[0], ends[-1] - ends[0])
    x, y = (np.asarray(held.field(c).to_numpy(zero_copy_only=False), np.float64) for c in ("x", "y"))
    return x, y, np.diff(ends).astype(np.int64), np.repeat(np.arange(len(arr)), np.diff(first))


def next_vertices(sizes: np.ndarray) -> np.ndarray:
    """The place of the vertex that follows each one in its ring, for rings of the given sizes that lie one after another."""
    start = np.cumsum(sizes) - sizes
    nxt = np.arange(1, int(sizes.sum()) + 1)
    nxt[(start + sizes - 1)[sizes > 0]] = start[sizes > 0]
    return nxt


def in_one_tile(arr: pa.Array, lattice: tuple[float, float, float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, tile_cols, tile_rows, boxes)`` of the polygons that lie in a single lattice tile as they are.

    Polygons with a ring of under three vertices are left to ``tile_pieces``.
    """
    x, y, sizes, row = rings_column(arr)
    vertices = np.bincount(row, sizes, len(arr)).astype(np.int64)
    short = np.bincount(row, sizes < 3, len(arr)) > 0
    rows = np.flatnonzero(vertices)
    if not len(rows):
        return rows, rows, rows, np.zeros((0, 4))
    start = (np.cumsum(vertices) - vertices)[rows]
    box = np.stack([f.reduceat(v, start) for f in (np.minimum, np.maximum) for v in (x, y)], axis=1)
    origin, size = np.array([lattice[:2], lattice[2:]])
    whole = ~short[rows] & np.isfinite(box).all(axis=1)
    rows, box = rows[whole], box[whole]
    first = np.floor((box[:, :2] - origin) / size)
    last = np.ceil((box[:, 2:] - origin) / size) - 1
    one = (last <= first).all(axis=1)
    return rows[one], first[one, 0].astype(np.int32), first[one, 1].astype(np.int32), box[one]


def outline_at_boxes(arr: pa.Array, x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(near, inside)``: whether an edge of each row's polygon comes near the row's box, and whether the box's middle is inside."""
    x, y, sizes, row = rings_column(arr)
    used = np.repeat(sizes >= 3, sizes)
    nxt = next_vertices(sizes)
    row, xb, yb = np.repeat(row, sizes), x[nxt], y[nxt]
    near = used & (np.maximum(x, xb) >= x0[row]) & (np.minimum(x, xb) <= x1[row]) & (np.maximum(y, yb) >= y0[row]) & (np.minimum(y, yb) <= y1[row])
    px, py = ((x0 + x1) / 2)[row], ((y0 + y1) / 2)[row]
    with np.errstate(divide="ignore", invalid="ignore"):
        crossed = used & ((y > py) != (yb > py)) & (px < x + (py - y) * (xb - x) / (yb - y))
    return np.bincount(row, near, len(arr)) > 0, np.bincount(row, crossed, len(arr)) % 2 == 1


def points_in_polygons(arr: pa.Array, px: np.ndarray, py: np.ndarray, on_edge: float) -> np.ndarray:
    """For each row 2 if its point is strictly inside its polygon, 1 if closer than ``on_edge`` to an edge, else 0 (even-odd rule)."""
    x, y, sizes, row = rings_column(arr)
    nxt, row = next_vertices(sizes), np.repeat(row, sizes)
    ex, ey, dx, dy = x[nxt] - x, y[nxt] - y, px[row] - x, py[row] - y
    dot, square = dx * ex + dy * ey, ex * ex + ey * ey
    near = (np.abs(ex * dy - ey * dx) <= on_edge * np.hypot(ex, ey)) & (dot >= 0) & (dot <= square)
    with np.errstate(divide="ignore", invalid="ignore"):
        crossed = ((y > py[row]) != (y[nxt] > py[row])) & (px[row] < x + dy * ex / ey)
    inside = np.bincount(row, crossed, len(arr)) % 2 == 1
    return np.where(np.bincount(row, near, len(arr)) > 0, 1, np.where(inside, 2, 0))


def rings_to_arrow(rows: list[list[np.ndarray]]) -> pa.Array:
    """Encode per-row ring lists as an Arrow ``Polygons`` column, one part per ring list."""
    part_off = [0]
    ring_off = [0]
    vert_off = [0]
    xs: list[np.ndarray] = []
    ys: list[np.ndarray] = []
    nring = 0
    nvert = 0
    for rings in rows:
        part_off.append(part_off[-1] + 1)
        nring += len(rings)
        ring_off.append(nring)
        for r in rings:
            nvert += len(r)
            vert_off.append(nvert)
            xs.append(r[:, 0])
            ys.append(r[:, 1])
    x = np.concatenate(xs) if xs else np.zeros(0)
    y = np.concatenate(ys) if ys else np.zeros(0)
    pts = pa.StructArray.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.float64())], names=["x", "y"])
    ring_arr = pa.ListArray.from_arrays(pa.array(vert_off, pa.int32()), pts)
    part_arr = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), ring_arr)
    return pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), part_arr)


# --------------------------------------------------------------------------- clipping

def _clip_half(p: np.ndarray, axis: int, value: float, keep_ge: bool) -> np.ndarray:
    """Sutherland-Hodgman step: keep the side ``coord >= value`` (or ``<=``) of a closed ring."""
    if len(p) == 0:
        return p
    c = p[:, axis]
    inside = c >= value if keep_ge else c <= value
    if inside.all():
        return p
    if not inside.any():
        return p[:0]
    q = np.roll(p, -1, axis=0)
    inq = np.roll(inside, -1)
    cross = inside != inq
    cq = q[:, axis]
    denom = np.where(cross, cq - c, 1.0)
    t = np.where(cross, (value - c) / denom, 0.0)
    hit = p + t[:, None] * (q - p)
    hit[:, axis] = value
    stacked = np.stack((hit, q), axis=1)
    mask = np.stack((cross, inq), axis=1)
    return stacked[mask]


def clip_rect(ring: np.ndarray, x0: float, y0: float, x1: float, y1: float) -> np.ndarray:
    """Clip a ring to a closed rectangle; the result has the same winding inside the rectangle."""
    r = _clip_half(ring, 0, x0, True)
    r = _clip_half(r, 0, x1, False)
    r = _clip_half(r, 1, y0, True)
    return _clip_half(r, 1, y1, False)


def _ray_parity(rings: list[np.ndarray], y: float, xq: np.ndarray) -> np.ndarray:
    """Even-odd membership of points ``(xq, y)`` by a horizontal ray to +x."""
    xs = []
    for r in rings:
        a = r
        b = np.roll(r, -1, axis=0)
        up = (a[:, 1] > y) != (b[:, 1] > y)
        if not up.any():
            continue
        aa, bb = a[up], b[up]
        t = (y - aa[:, 1]) / (bb[:, 1] - aa[:, 1])
        xs.append(aa[:, 0] + t * (bb[:, 0] - aa[:, 0]))
    if not xs:
        return np.zeros(len(xq), dtype=bool)
    cx = np.sort(np.concatenate(xs))
    right = len(cx) - np.searchsorted(cx, xq, side="right")
    return (right % 2) == 1


def _has_interior_edge(ring: np.ndarray, x0: float, y0: float, x1: float, y1: float) -> bool:
    """True if some edge of a clipped ring is not a seam along one rectangle side."""
    if len(ring) < 2:
        return False
    a = ring
    b = np.roll(ring, -1, axis=0)
    seam = (((a[:, 0] == x0) & (b[:, 0] == x0)) | ((a[:, 0] == x1) & (b[:, 0] == x1))
            | ((a[:, 1] == y0) & (b[:, 1] == y0)) | ((a[:, 1] == y1) & (b[:, 1] == y1))
            | ((a[:, 0] == b[:, 0]) & (a[:, 1] == b[:, 1])))
    return not bool(seam.all())


def tile_range(lo: float, hi: float, origin: float, size: float) -> tuple[int, int]:
    first = math.floor((lo - origin) / size)
    last = math.ceil((hi - origin) / size) - 1
    return first, max(first, last)


def tile_pieces(rings: list[np.ndarray], lattice: tuple[float, float, float, float]):
    """Cut a polygon into lattice tiles.

    Yields ``(tile_col, tile_row, full, rings)``: ``full`` marks a tile wholly
    inside the polygon (its rings are then empty), else ``rings`` are the
    polygon clipped to the tile. Tiles the polygon only touches are skipped.
    """
    rings = [r for r in rings if len(r) >= 3]
    if not rings:
        return
    tx, ty, tdx, tdy = lattice
    allv = np.concatenate(rings)
    c0, c1 = tile_range(allv[:, 0].min(), allv[:, 0].max(), tx, tdx)
    r0, r1 = tile_range(allv[:, 1].min(), allv[:, 1].max(), ty, tdy)
    if c0 == c1 and r0 == r1:
        yield c0, r0, False, rings
        return
    cols = np.arange(c0, c1 + 1)
    centers_x = tx + (cols + 0.5) * tdx
    center_in: dict[int, np.ndarray] = {}

    def inside_center(rr: int, ci: int) -> bool:
        # Even-odd state of a tile centre, one ray per tile row, computed on demand.
        if rr not in center_in:
            center_in[rr] = _ray_parity(rings, ty + (rr + 0.5) * tdy, centers_x)
        return bool(center_in[rr][ci])

    for ci, c in enumerate(cols):
        xa, xb = tx + c * tdx, tx + (c + 1) * tdx
        strip = [s for s in (clip_rect(r, xa, -np.inf, xb, np.inf) for r in rings) if len(s) >= 3]
        if strip:
            sv = np.concatenate(strip)
            sr0, sr1 = tile_range(sv[:, 1].min(), sv[:, 1].max(), ty, tdy)
        else:
            sr0, sr1 = r0 - 1, r0 - 2
        for rr in range(r0, r1 + 1):
            ya, yb = ty + rr * tdy, ty + (rr + 1) * tdy
            if rr < sr0 or rr > sr1:
                # The boundary never enters this tile: it is wholly inside or outside.
                if inside_center(rr, ci):
                    yield int(c), rr, True, []
                continue
            if sr0 == sr1:
                piece = strip
            else:
                piece = [s for s in (clip_rect(r, -np.inf, ya, np.inf, yb) for r in strip) if len(s) >= 3]
            if any(_has_interior_edge(p, xa, ya, xb, yb) for p in piece):
                yield int(c), rr, False, piece
            elif inside_center(rr, ci):
                yield int(c), rr, True, []


# --------------------------------------------------------------------------- slab sweep

def _count_below(key_v: np.ndarray, v: np.ndarray, key_q: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each query, the number of values with the same key that are strictly below it.

    The values must be sorted by ``(key, value)``; the result, added to the
    first index of the key's run, is ``searchsorted(..., side='left')`` per key.
    """
    n_v = len(v)
    kind = np.concatenate((np.ones(n_v, np.int8), np.zeros(len(q), np.int8)))
    keys = np.concatenate((key_v, key_q))
    vals = np.concatenate((v, q))
    order = np.lexsort((kind, vals, keys))
    is_v = order < n_v
    before = np.cumsum(is_v) - is_v
    run_start = np.searchsorted(key_v, keys[order], side="left")
    out = np.empty(len(q), np.int64)
    qpos = ~is_v
    out[order[qpos] - n_v] = before[qpos] - run_start[qpos]
    return out


def slab_areas_many(items: list[list[list[np.ndarray]]], lattice: tuple[float, float, float, float] | None = None):
    """``slab_areas`` of items given as lists of polygons, a polygon being a list of (n, 2) rings."""
    rings, r_item, r_lab = [], [], []
    for i, polys in enumerate(items):
        for k, poly in enumerate(polys):
            rings.extend(poly)
            r_item.extend([i] * len(poly))
            r_lab.extend([k] * len(poly))
    v = np.concatenate([np.zeros((0, 2)), *rings])
    return slab_areas(v[:, 0], v[:, 1], np.array([len(r) for r in rings], np.int64), np.array(r_item, np.int64), np.array(r_lab, np.int64),
                      np.array([len(polys) for polys in items], np.int64), lattice)


def slab_areas(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, r_item: np.ndarray, r_lab: np.ndarray, npoly: np.ndarray,
               lattice: tuple[float, float, float, float] | None = None):
    """Area of the intersection of each item's polygons, whole and by lattice cell.

    The vertices ``x, y`` of all rings lie one ring after another. Each ring has a size, an item and its polygon's number
    there; ``npoly`` counts each item's polygons. An item with a polygon without rings of three vertices measures nothing.
    Overlaps no larger than the rounding error of the item's own coordinates count as none.
    Returns ``(totals, item, cols, rows, areas)``: one total per item (0 where
    the intersection is empty) and the per-cell areas of all items.
    """
    n = len(npoly)
    totals = np.zeros(n)
    none = (totals, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    start = np.cumsum(sizes) - sizes
    real = sizes >= 3
    if not real.any():
        return none
    # The box of each ring, polygon and item.
    kmax = int(npoly.max())
    polygon = r_item[real] * kmax + r_lab[real]
    ends = np.stack((start[real], start[real] + sizes[real]), axis=1).ravel()
    ends = ends[:-1] if ends[-1] == len(x) else ends
    xmin, ymin = np.full(n * kmax, np.inf), np.full(n * kmax, np.inf)
    xmax, ymax = np.full(n * kmax, -np.inf), np.full(n * kmax, -np.inf)
    for at, low, high in ((x, xmin, xmax), (y, ymin, ymax)):
        np.minimum.at(low, polygon, np.minimum.reduceat(at, ends)[::2])
        np.maximum.at(high, polygon, np.maximum.reduceat(at, ends)[::2])
    xmin, ymin, xmax, ymax = (v.reshape(n, kmax) for v in (xmin, ymin, xmax, ymax))
    present = np.arange(kmax)[None, :] < npoly[:, None]
    lo, bottom = (np.where(present, v, -np.inf).max(axis=1) for v in (xmin, ymin))
    hi, top = (np.where(present, v, np.inf).min(axis=1) for v in (xmax, ymax))
    alive = (lo < hi) & (bottom <= top) & (npoly > 0) & ~(present & ~np.isfinite(xmin)).any(axis=1)
    multi = npoly > 1
    # What rounding can add: a height, and an area along the common bounding box.
    with np.errstate(invalid="ignore"):
        farthest = np.where(present & alive[:, None], np.maximum.reduce([np.abs(v) for v in (xmin, ymin, xmax, ymax)]), 0.0).max(axis=1)
        thin = ROUNDING * farthest
        noise = np.where(alive, thin * (np.maximum(hi - lo, 0) + np.maximum(top - bottom, 0)), 0.0)
    # Edges, but for those beside the common box or above it, which bound no part of the overlap.
    used = np.repeat(real & alive[r_item], sizes)
    nxt = np.arange(1, len(x) + 1)
    nxt[start[sizes > 0] + sizes[sizes > 0] - 1] = start[sizes > 0]
    a = np.flatnonzero(used)
    b = nxt[a]
    item, lab = np.repeat(r_item, sizes)[a], np.repeat(r_lab, sizes)[a]
    xa, ya, xb, yb = x[a], y[a], x[b], y[b]
    near = (xa != xb) & (np.maximum(xa, xb) > lo[item]) & (np.minimum(xa, xb) < hi[item]) & (np.minimum(ya, yb) <= top[item])
    xa, ya, xb, yb, item, lab = xa[near], ya[near], xb[near], yb[near], item[near], lab[near]
    if len(xa) == 0:
        return none
    swap = xa > xb
    x0, x1 = np.where(swap, xb, xa), np.where(swap, xa, xb)
    y0, y1 = np.where(swap, yb, ya), np.where(swap, ya, yb)
    # Local origins on lattice points.
    xmin = np.full(n, np.inf)
    ymin = np.full(n, np.inf)
    np.minimum.at(xmin, item, x0)
    np.minimum.at(ymin, item, np.minimum(y0, y1))
    if lattice is not None:
        gx, gy, dx, dy = lattice
        with np.errstate(invalid="ignore"):
            ox = gx + dx * np.floor((xmin - gx) / dx)
            oy = gy + dy * np.floor((ymin - gy) / dy)
    else:
        ox, oy = xmin, ymin
    x0 = x0 - ox[item]
    x1 = x1 - ox[item]
    y0 = y0 - oy[item]
    y1 = y1 - oy[item]
    slope = (y1 - y0) / (x1 - x0)
    bp_item, bp = [item, item], [x0, x1]
    # Crossings between edges of one item whose x ranges overlap.
    order = np.lexsort((x0, item))
    sitem, sx0, sx1, sy0, sslope = item[order], x0[order], x1[order], y0[order], slope[order]
    run0 = np.searchsorted(sitem, sitem, side="left")
    end = run0 + _count_below(sitem, sx0, sitem, sx1)
    counts = np.maximum(end - np.arange(len(sx0)) - 1, 0)
    total_pairs = int(counts.sum())
    if total_pairs:
        ii = np.repeat(np.arange(len(sx0)), counts)
        starts = np.cumsum(counts) - counts
        jj = ii + 1 + (np.arange(total_pairs) - np.repeat(starts, counts))
        xl = np.maximum(sx0[ii], sx0[jj])
        xr = np.minimum(sx1[ii], sx1[jj])
        okx = xr > xl
        ii, jj, xl, xr = ii[okx], jj[okx], xl[okx], xr[okx]
        dl = (sy0[ii] + sslope[ii] * (xl - sx0[ii])) - (sy0[jj] + sslope[jj] * (xl - sx0[jj]))
        dr = (sy0[ii] + sslope[ii] * (xr - sx0[ii])) - (sy0[jj] + sslope[jj] * (xr - sx0[jj]))
        hit = dl * dr < 0
        if hit.any():
            bp_item.append(sitem[ii[hit]])
            bp.append(xl[hit] + (xr[hit] - xl[hit]) * dl[hit] / (dl[hit] - dr[hit]))
    if lattice is not None:
        x1max = np.full(n, -np.inf)
        np.maximum.at(x1max, item, x1)
        have = np.isfinite(xmin) & alive
        with np.errstate(invalid="ignore"):
            k0 = np.where(have, np.ceil((xmin - ox) / dx), 0)
            k1 = np.where(have, np.floor(x1max / dx), -1)
        nk = np.maximum(k1 - k0 + 1, 0).astype(np.int64)
        tot = int(nk.sum())
        if tot:
            it = np.repeat(np.arange(n), nk)
            st = np.cumsum(nk) - nk
            bp_item.append(it)
            bp.append((k0[it] + (np.arange(tot) - np.repeat(st, nk))) * dx)
        ylo = np.minimum(y0, y1)
        yhi = np.maximum(y0, y1)
        first = np.floor(ylo / dy).astype(np.int64) + 1
        last = np.ceil(yhi / dy).astype(np.int64) - 1
        nc = np.maximum(last - first + 1, 0)
        nct = int(nc.sum())
        if nct:
            e = np.repeat(np.arange(len(x0)), nc)
            st = np.cumsum(nc) - nc
            k = first[e] + (np.arange(nct) - np.repeat(st, nc))
            bp_item.append(item[e])
            bp.append(x0[e] + (k * dy - y0[e]) / slope[e])
    xi = np.concatenate(bp_item)
    xs = np.concatenate(bp)
    o = np.lexsort((xs, xi))
    xi, xs = xi[o], xs[o]
    first_x = np.ones(len(xs), dtype=bool)
    first_x[1:] = (xi[1:] != xi[:-1]) | (xs[1:] != xs[:-1])
    xi, xs = xi[first_x], xs[first_x]
    inrange = ~multi[xi] | ((xs >= lo[xi] - ox[xi]) & (xs <= hi[xi] - ox[xi]))
    xi, xs = xi[inrange], xs[inrange]
    # Per-edge slab ranges within its item's breakpoints.
    nxs = np.bincount(xi, minlength=n)
    xs_start = np.cumsum(nxs) - nxs
    last_idx = xs_start + nxs - 1
    s0 = xs_start[item] + _count_below(xi, xs, item, x0)
    s1 = xs_start[item] + _count_below(xi, xs, item, x1)
    s0 = np.clip(s0, xs_start[item], last_idx[item])
    s1 = np.clip(s1, xs_start[item], last_idx[item])
    ns = np.where(nxs[item] >= 2, np.maximum(s1 - s0, 0), 0)
    nt = int(ns.sum())
    if nt == 0:
        return none
    e = np.repeat(np.arange(len(x0)), ns)
    st = np.cumsum(ns) - ns
    s = s0[e] + (np.arange(nt) - np.repeat(st, ns))
    xm = (xs[s] + xs[s + 1]) * 0.5
    y = y0[e] + slope[e] * (xm - x0[e])
    lab_e = lab[e]
    o = np.lexsort((y, s))
    s, y, lab_e, xm, e = s[o], y[o], lab_e[o], xm[o], e[o]
    it_e = item[e]
    inside = np.ones(nt, dtype=bool)
    new_slab = np.ones(nt, dtype=bool)
    new_slab[1:] = s[1:] != s[:-1]
    group_start = np.maximum.accumulate(np.where(new_slab, np.arange(nt), 0))
    for k in range(kmax):
        m = (lab_e == k).astype(np.int64)
        c = np.cumsum(m)
        before = c[group_start] - m[group_start]
        inside &= (((c - before) % 2) == 1) | (npoly[it_e] <= k)
    same = np.zeros(nt, dtype=bool)
    same[:-1] = s[:-1] == s[1:]
    take = np.nonzero(same & inside)[0]
    if len(take) == 0:
        return none
    ylo_i, yhi_i = y[take], y[take + 1]
    h = yhi_i - ylo_i
    good = h > thin[it_e[take]]
    take, ylo_i, yhi_i, h = take[good], ylo_i[good], yhi_i[good], h[good]
    if len(take) == 0:
        return none
    w = xs[s[take] + 1] - xs[s[take]]
    it_t = it_e[take]
    totals = np.bincount(it_t, weights=w * h, minlength=n)
    totals = np.where(totals > noise, totals, 0.0)
    if lattice is None:
        return none[0:0] + (totals,) + none[1:]
    col = np.floor(xm[take] / dx).astype(np.int64)
    rlo = np.floor(ylo_i / dy).astype(np.int64)
    rhi = np.maximum(np.ceil(yhi_i / dy).astype(np.int64) - 1, rlo)
    nr = rhi - rlo + 1
    idx = np.repeat(np.arange(len(take)), nr)
    stn = np.cumsum(nr) - nr
    r = rlo[idx] + (np.arange(int(nr.sum())) - np.repeat(stn, nr))
    portion = np.minimum(yhi_i[idx], (r + 1) * dy) - np.maximum(ylo_i[idx], r * dy)
    a = w[idx] * np.maximum(portion, 0.0)
    cc, ci = col[idx], it_t[idx]
    o = np.lexsort((r, cc, ci))
    ci, cc, r, a = ci[o], cc[o], r[o], a[o]
    brk = np.ones(len(a), dtype=bool)
    brk[1:] = (ci[1:] != ci[:-1]) | (cc[1:] != cc[:-1]) | (r[1:] != r[:-1])
    heads = np.nonzero(brk)[0]
    sums = np.add.reduceat(a, heads)
    ci, cc, r = ci[heads], cc[heads], r[heads]
    keep = (sums > noise[ci]) & (totals[ci] > 0)
    with np.errstate(invalid="ignore"):
        key_c0 = np.rint(np.where(alive, (ox - gx) / dx, 0.0)).astype(np.int64)
        key_r0 = np.rint(np.where(alive, (oy - gy) / dy, 0.0)).astype(np.int64)
    ci, cc, r, sums = ci[keep], cc[keep], r[keep], sums[keep]
    return totals, ci, cc + key_c0[ci], r + key_r0[ci], sums


# --------------------------------------------------------------------------- line cutting

# Sub-segments are classified by two probe points this far (metres) either
# side of their midpoint: both inside a polygon means its interior, one
# inside means its border.
PROBE = 1e-6


def _even_odd(rings: list[np.ndarray], px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Even-odd membership of many points in one polygon (all rings), by +x rays."""
    count = np.zeros(len(px), dtype=np.int64)
    for r in rings:
        a = r
        b = np.roll(r, -1, axis=0)
        ay, by_ = a[:, 1][None, :], b[:, 1][None, :]
        straddle = (ay > py[:, None]) != (by_ > py[:, None])
        with np.errstate(divide="ignore", invalid="ignore"):
            xat = a[:, 0][None, :] + (py[:, None] - ay) * (b[:, 0] - a[:, 0])[None, :] / (by_ - ay)
        count += np.sum(straddle & (px[:, None] < xat), axis=1)
    return (count % 2) == 1


def _segment_cuts(ax, ay, bx, by, rings: list[np.ndarray]) -> np.ndarray:
    """Parameters ``t`` in [0, 1] where segment a→b meets any ring edge (touching included)."""
    out = []
    dx, dy = bx - ax, by - ay
    for r in rings:
        c = r
        d = np.roll(r, -1, axis=0)
        ex, ey = d[:, 0] - c[:, 0], d[:, 1] - c[:, 1]
        den = dx * ey - dy * ex
        ok = den != 0
        if not ok.any():
            continue
        cx, cy = c[ok, 0] - ax, c[ok, 1] - ay
        t = (cx * ey[ok] - cy * ex[ok]) / den[ok]
        u = (cx * dy - cy * dx) / den[ok]
        hit = (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        out.append(t[hit])
        # Ring vertices lying on the segment (collinear runs start and end there).
        vx, vy = c[:, 0] - ax, c[:, 1] - ay
        seg2 = dx * dx + dy * dy
        on = np.abs(vx * dy - vy * dx) <= 1e-9 * max(seg2, 1.0)
        tv = (vx * dx + vy * dy) / seg2
        out.append(tv[on & (tv >= 0) & (tv <= 1)])
    return np.concatenate(out) if out else np.zeros(0)


def _grid_cuts(ax, ay, bx, by, x0, dx, y0, dy) -> list[np.ndarray]:
    out = []
    for a, b, o, s in ((ax, bx, x0, dx), (ay, by, y0, dy)):
        if a == b:
            continue
        k0 = math.ceil((min(a, b) - o) / s)
        k1 = math.floor((max(a, b) - o) / s)
        if k1 >= k0:
            out.append((o + np.arange(k0, k1 + 1) * s - a) / (b - a))
    return out


def cut_segment(ax: float, ay: float, bx: float, by: float, tile: tuple[float, float, float, float],
                rings: list[np.ndarray] | None, grid: tuple[float, float, float, float] | None):
    """Cut segment a→b inside one tile by a region piece's edges and the grid lines.

    ``rings`` is the region clipped to the tile (None when the tile is wholly
    inside the region). Returns per sub-segment: length, the number of probe
    points inside the region (0, 1 or 2), and the 0-based grid cells of the two
    probes (equal when the sub-segment is inside one cell, different when it
    runs along a grid line).
    """
    length = math.hypot(bx - ax, by - ay)
    tx0, ty0, tx1, ty1 = tile
    cuts = [np.array([0.0, 1.0])]
    cuts += _grid_cuts(ax, ay, bx, by, tx0, tx1 - tx0, ty0, ty1 - ty0)
    if rings:
        cuts.append(_segment_cuts(ax, ay, bx, by, rings))
    if grid is not None:
        cuts += _grid_cuts(ax, ay, bx, by, *grid)
    t = np.unique(np.clip(np.concatenate(cuts), 0.0, 1.0))
    t0, t1 = t[:-1], t[1:]
    tm = (t0 + t1) * 0.5
    mx, my = ax + tm * (bx - ax), ay + tm * (by - ay)
    keep = (t1 > t0) & (mx >= tx0) & (mx <= tx1) & (my >= ty0) & (my <= ty1)
    t0, t1, mx, my = t0[keep], t1[keep], mx[keep], my[keep]
    nx, ny = -(by - ay) / length * PROBE, (bx - ax) / length * PROBE
    if rings is None:
        inside = np.full(len(mx), 2, dtype=np.int64)
    else:
        inside = (_even_odd(rings, mx + nx, my + ny).astype(np.int64)
                  + _even_odd(rings, mx - nx, my - ny).astype(np.int64))
    if grid is not None:
        gx, dx, gy, dy = grid
        ca = np.floor((mx + nx - gx) / dx).astype(np.int64)
        ra = np.floor((my + ny - gy) / dy).astype(np.int64)
        cb = np.floor((mx - nx - gx) / dx).astype(np.int64)
        rb = np.floor((my - ny - gy) / dy).astype(np.int64)
    else:
        ca = ra = cb = rb = np.zeros(len(mx), dtype=np.int64)
    return (t1 - t0) * length, inside, ca, ra, cb, rb


def _lattice_cuts(pair, ax, ay, bx, by, x0, dx, y0, dy):
    """``(pair, t)`` where each segment crosses its lattice lines (``x0 + k dx``, ``y0 + k dy``), per pair."""
    seg, val = [], []
    for a, b, o, s in ((ax, bx, x0, dx), (ay, by, y0, dy)):
        with np.errstate(divide="ignore", invalid="ignore"):
            k0 = np.ceil((np.minimum(a, b) - o) / s)
            k1 = np.floor((np.maximum(a, b) - o) / s)
        cnt = np.where(a != b, np.maximum(k1 - k0 + 1, 0), 0).astype(np.int64)
        total = int(cnt.sum())
        if total:
            idx = np.repeat(np.arange(len(a)), cnt)
            start = np.cumsum(cnt) - cnt
            k = k0[idx] + (np.arange(total) - np.repeat(start, cnt))
            o_i = o[idx] if isinstance(o, np.ndarray) else o
            s_i = s[idx] if isinstance(s, np.ndarray) else s
            seg.append(pair[idx])
            val.append((o_i + k * s_i - a[idx]) / (b[idx] - a[idx]))
    return seg, val


def cut_segments(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, tiles: np.ndarray,
                 rings: list[list[np.ndarray] | None], grid: tuple[float, float, float, float] | None):
    """``cut_segment`` for many (segment, tile, region piece) pairs at once.

    ``rings[i]`` is the region piece of pair ``i`` (None when the tile is wholly inside
    the region); otherwise as ``cut_by_rings``.
    """
    held = [(i, r) for i, rr in enumerate(rings) for r in rr or []]
    v = np.concatenate([np.zeros((0, 2)), *(r for _, r in held)])
    sizes, row = np.array([len(r) for _, r in held], np.int64), np.array([i for i, _ in held], np.int64)
    return cut_by_rings(ax, ay, bx, by, tiles, np.array([rr is None for rr in rings], bool), v[:, 0], v[:, 1], sizes, row, grid)


def cut_by_rings(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, tiles: np.ndarray, full: np.ndarray,
                 x: np.ndarray, y: np.ndarray, sizes: np.ndarray, row: np.ndarray, grid: tuple[float, float, float, float] | None):
    """Cut the segment of each pair by its tile, the edges of its region piece and the grid lines.

    ``tiles`` is an (n, 4) array of tile bounds; ``full`` tells tiles wholly inside the region. The vertices
    ``x, y`` of all region pieces lie ring after ring, each ring with its size and pair (see ``rings_column``). Returns
    ``(pair, length, inside, ca, ra, cb, rb)`` per sub-segment, in pair order.
    """
    n = len(ax)
    pair = np.arange(n)
    tx0, ty0, tx1, ty1 = tiles[:, 0], tiles[:, 1], tiles[:, 2], tiles[:, 3]
    dx, dy = bx - ax, by - ay
    # Python's hypot, as in ``cut_segment``, so both give the same lengths to the last bit.
    length = np.fromiter(map(math.hypot, dx.tolist(), dy.tolist()), dtype=np.float64, count=n)
    segs, vals = [pair, pair], [np.zeros(n), np.ones(n)]
    s2, v2 = _lattice_cuts(pair, ax, ay, bx, by, tx0, tx1 - tx0, ty0, ty1 - ty0)
    segs += s2
    vals += v2
    # Region edges of every pair; ``e_pair`` and ``e_ring`` say where each edge belongs.
    e_pair, e_ring = np.repeat(row, sizes), np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.searchsorted(e_pair, np.arange(n + 1))
    if len(x):
        nxt = next_vertices(sizes)
        xb, yb = x[nxt], y[nxt]
        ex, ey = xb - x, yb - y
        sdx, sdy = dx[e_pair], dy[e_pair]
        den = sdx * ey - sdy * ex
        ok = den != 0
        ring_ok = np.bincount(e_ring[ok], minlength=len(sizes)) > 0
        cx, cy = x - ax[e_pair], y - ay[e_pair]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (cx * ey - cy * ex) / den
            u = (cx * sdy - cy * sdx) / den
            hit = ok & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
            segs.append(e_pair[hit])
            vals.append(t[hit])
            seg2 = sdx * sdx + sdy * sdy
            on = np.abs(cx * sdy - cy * sdx) <= 1e-9 * np.maximum(seg2, 1.0)
            tv = (cx * sdx + cy * sdy) / seg2
        keep = on & (tv >= 0) & (tv <= 1) & ring_ok[e_ring]
        segs.append(e_pair[keep])
        vals.append(tv[keep])
    if grid is not None:
        s3, v3 = _lattice_cuts(pair, ax, ay, bx, by, grid[0], grid[1], grid[2], grid[3])
        segs += s3
        vals += v3
    seg = np.concatenate(segs)
    t = np.clip(np.concatenate(vals), 0.0, 1.0)
    order = np.lexsort((t, seg))
    seg, t = seg[order], t[order]
    first = np.ones(len(t), dtype=bool)
    first[1:] = (seg[1:] != seg[:-1]) | (t[1:] != t[:-1])
    seg, t = seg[first], t[first]
    same = seg[1:] == seg[:-1]
    p, t0, t1 = seg[:-1][same], t[:-1][same], t[1:][same]
    tm = (t0 + t1) * 0.5
    mx, my = ax[p] + tm * dx[p], ay[p] + tm * dy[p]
    keep = (t1 > t0) & (mx >= tx0[p]) & (mx <= tx1[p]) & (my >= ty0[p]) & (my <= ty1[p])
    p, t0, t1, mx, my = p[keep], t0[keep], t1[keep], mx[keep], my[keep]
    with np.errstate(divide="ignore", invalid="ignore"):
        nx, ny = -dy[p] / length[p] * PROBE, dx[p] / length[p] * PROBE
    inside = np.where(full[p], 2, 0).astype(np.int64)
    cnt = offsets[p + 1] - offsets[p]
    total = int(cnt.sum())
    if total:
        j = np.repeat(np.arange(len(p)), cnt)
        start = np.cumsum(cnt) - cnt
        e = offsets[p][j] + (np.arange(total) - np.repeat(start, cnt))
        a_x, a_y, b_x, b_y = x[e], y[e], xb[e], yb[e]
        for sign in (1.0, -1.0):
            qx, qy = (mx + sign * nx)[j], (my + sign * ny)[j]
            straddle = (a_y > qy) != (b_y > qy)
            with np.errstate(divide="ignore", invalid="ignore"):
                xat = a_x + (qy - a_y) * (b_x - a_x) / (b_y - a_y)
            crossings = np.bincount(j, weights=(straddle & (qx < xat)).astype(np.float64), minlength=len(p))
            inside += (crossings.astype(np.int64) % 2 == 1).astype(np.int64)
    if grid is not None:
        gx, gdx, gy, gdy = grid
        with np.errstate(invalid="ignore"):
            ca = np.floor((mx + nx - gx) / gdx).astype(np.int64)
            ra = np.floor((my + ny - gy) / gdy).astype(np.int64)
            cb = np.floor((mx - nx - gx) / gdx).astype(np.int64)
            rb = np.floor((my - ny - gy) / gdy).astype(np.int64)
    else:
        ca = ra = cb = rb = np.zeros(len(p), dtype=np.int64)
    return p, (t1 - t0) * length[p], inside, ca, ra, cb, rb


def grid_cut_batch(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray,
                   grid: tuple[float, float, float, float]):
    """Cut many segments at the grid lines at once (vectorized over the whole batch).

    ``grid`` is ``(x0, dx, y0, dy)``. Returns ``(seg, length, ca, ra, cb, rb)``
    per sub-segment: the index of its segment, its length and the 0-based
    cells of its two probes.
    """
    gx, dx, gy, dy = grid
    n = len(ax)
    seg_len = np.hypot(bx - ax, by - ay)
    ts_seg = [np.arange(n), np.arange(n)]
    ts_val = [np.zeros(n), np.ones(n)]
    for a, b, o, s in ((ax, bx, gx, dx), (ay, by, gy, dy)):
        lo = np.ceil((np.minimum(a, b) - o) / s)
        hi = np.floor((np.maximum(a, b) - o) / s)
        cnt = np.where(a != b, np.maximum(hi - lo + 1, 0), 0).astype(np.int64)
        total = int(cnt.sum())
        if total:
            idx = np.repeat(np.arange(n), cnt)
            start = np.cumsum(cnt) - cnt
            k = lo[idx] + (np.arange(total) - np.repeat(start, cnt))
            t = (o + k * s - a[idx]) / (b[idx] - a[idx])
            ok = (t > 0) & (t < 1)
            ts_seg.append(idx[ok])
            ts_val.append(t[ok])
    seg = np.concatenate(ts_seg)
    t = np.concatenate(ts_val)
    order = np.lexsort((t, seg))
    seg, t = seg[order], t[order]
    same = seg[1:] == seg[:-1]
    s_idx = seg[:-1][same]
    t0, t1 = t[:-1][same], t[1:][same]
    keep = t1 > t0
    s_idx, t0, t1 = s_idx[keep], t0[keep], t1[keep]
    tm = (t0 + t1) * 0.5
    sx, sy = bx[s_idx] - ax[s_idx], by[s_idx] - ay[s_idx]
    mx, my = ax[s_idx] + tm * sx, ay[s_idx] + tm * sy
    ln = seg_len[s_idx]
    nx, ny = -sy / ln * PROBE, sx / ln * PROBE
    ca = np.floor((mx + nx - gx) / dx).astype(np.int64)
    ra = np.floor((my + ny - gy) / dy).astype(np.int64)
    cb = np.floor((mx - nx - gx) / dx).astype(np.int64)
    rb = np.floor((my - ny - gy) / dy).astype(np.int64)
    return s_idx, (t1 - t0) * ln, ca, ra, cb, rb


# --------------------------------------------------------------------------- validity and repair

def _crossings(ring: np.ndarray):
    """Proper crossings between non-adjacent edges of a closed ring: ``(i, j, ti, tj, x, y)`` arrays."""
    n = len(ring)
    a = ring
    b = np.roll(ring, -1, axis=0)
    x0, x1 = np.minimum(a[:, 0], b[:, 0]), np.maximum(a[:, 0], b[:, 0])
    order = np.argsort(x0, kind="stable")
    end = np.searchsorted(x0[order], x1[order], side="right")
    counts = np.maximum(end - np.arange(n) - 1, 0)
    total = int(counts.sum())
    if total == 0:
        return None
    ii = np.repeat(np.arange(n), counts)
    starts = np.cumsum(counts) - counts
    jj = ii + 1 + (np.arange(total) - np.repeat(starts, counts))
    i, j = order[ii], order[jj]
    adjacent = (np.abs(i - j) == 1) | (np.abs(i - j) == n - 1)
    i, j = i[~adjacent], j[~adjacent]
    if len(i) == 0:
        return None
    p, r = a[i], b[i] - a[i]
    q, s = a[j], b[j] - a[j]
    den = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0]
    ok = den != 0
    qp = q - p
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (qp[:, 0] * s[:, 1] - qp[:, 1] * s[:, 0]) / den
        u = (qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) / den
    hit = ok & (t > 0) & (t < 1) & (u > 0) & (u < 1)
    if not hit.any():
        return None
    i, j, t, u = i[hit], j[hit], t[hit], u[hit]
    pts = p[hit] + t[:, None] * r[hit]
    return i, j, t, u, pts


def _split_loops(ring: np.ndarray, cross) -> list[np.ndarray]:
    """Split a self-crossing ring at its crossing points into simple loops (its lobes)."""
    i, j, t, u, pts = cross
    inserts: dict[int, list] = {}
    for k in range(len(i)):
        inserts.setdefault(int(i[k]), []).append((float(t[k]), k))
        inserts.setdefault(int(j[k]), []).append((float(u[k]), k))
    seq = []
    for e in range(len(ring)):
        seq.append((tuple(ring[e]), None))
        for _, k in sorted(inserts.get(e, [])):
            seq.append((tuple(pts[k]), k))
    loops, stack, seen = [], [], {}
    for xy, k in seq:
        if k is not None and k in seen:
            start = seen.pop(k)
            loop = stack[start:]
            del stack[start + 1:]
            for kk in [kk for kk, pos in seen.items() if pos > start]:
                seen.pop(kk)
            if len(loop) >= 3:
                loops.append(np.array(loop))
            continue
        if k is not None:
            seen[k] = len(stack)
        stack.append(xy)
    if len(stack) >= 3:
        loops.append(np.array(stack))
    return loops


def _signed_area(r: np.ndarray) -> float:
    x, y = r[:, 0] - r[0, 0], r[:, 1] - r[0, 1]
    return 0.5 * float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def repair_polygon(parts: list[list[np.ndarray]]):
    """Check one polygon and repair it if invalid.

    Returns ``(problems, parts)``: the problems found (``unclosed``,
    ``repeated_vertex``, ``degenerate_ring``, ``self_crossing``, ``stray_hole``)
    and the repaired parts (the input parts, unchanged, when there is no problem).
    Repair closes rings, drops repeated vertices and degenerate rings, splits
    self-crossing rings into their lobes, and makes a hole outside its shell a
    part of its own, as the even-odd rule has it; shells become
    counter-clockwise and holes clockwise.
    """
    problems: set[str] = set()
    out = []
    for rings in parts:
        fixed_part = []
        for ri, ring in enumerate(rings):
            r = np.asarray(ring, dtype=np.float64)
            if len(r) and not np.array_equal(r[0], r[-1]):
                problems.add("unclosed")
            else:
                r = r[:-1]
            keep = np.ones(len(r), dtype=bool)
            if len(r) > 1:
                keep[1:] = np.any(r[1:] != r[:-1], axis=1)
                if len(r) > 1 and np.array_equal(r[0], r[-1]):
                    keep[-1] = False
            if not keep.all():
                problems.add("repeated_vertex")
            r = r[keep]
            if len(r) < 3:
                problems.add("degenerate_ring")
                continue
            cross = _crossings(r)
            lobes = [r]
            if cross is not None:
                problems.add("self_crossing")
                lobes = [lp for lp in _split_loops(r, cross) if abs(_signed_area(lp)) > 0]
            elif abs(_signed_area(r)) == 0.0:
                problems.add("degenerate_ring")
                continue
            for lp in lobes:
                ccw = _signed_area(lp) > 0
                if (ri == 0) != ccw:
                    lp = lp[::-1]
                fixed_part.append((ri == 0, np.vstack([lp, lp[:1]])))
        shells = [r for is_shell, r in fixed_part if is_shell]
        holes = [r for is_shell, r in fixed_part if not is_shell]
        if not shells:
            continue
        groups = [[s] for s in shells]
        for h in holes:
            around = next((gi for gi, s in enumerate(shells) if _even_odd([s[:-1]], h[:, 0], h[:, 1]).any()), None)
            if around is None:
                problems.add("stray_hole")
                groups.append([h[::-1]])
            else:
                groups[around].append(h)
        out.extend(groups)
    if not problems:
        return [], parts
    return sorted(problems), out


#: Most pairs of edges compared in one vectorized call.
CHUNK_PAIRS = 4_000_000


def rings_that_cross(x: np.ndarray, y: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which rings may cross themselves: two edges of the ring, not neighbours, meet or come close.

    Ring i is closed and has the vertices ``offsets[i]`` to ``offsets[i + 1]``. Edges of all rings are sorted by
    their ring and western end, so each edge is compared only with those of its ring that begin before it ends.
    """
    n = np.diff(offsets)
    ring = np.repeat(np.arange(len(n)), np.maximum(n - 1, 0))
    edge = np.arange(len(ring)) - np.repeat(np.cumsum(np.maximum(n - 1, 0)) - np.maximum(n - 1, 0), np.maximum(n - 1, 0))
    start = offsets[ring] + edge
    ax, ay, bx, by = x[start], y[start], x[start + 1], y[start + 1]
    west, east = np.minimum(ax, bx), np.maximum(ax, bx)
    order = np.lexsort((west, ring))
    ring, edge, ax, ay, bx, by, west, east = (v[order] for v in (ring, edge, ax, ay, bx, by, west, east))
    low, high = np.minimum(ay, by), np.maximum(ay, by)
    # For each edge, the edges after it that begin no further east than it ends.
    first = np.concatenate(([0], np.cumsum(np.maximum(n - 1, 0))))
    after = first[ring] + _count_below(ring, west, ring, np.nextafter(east, np.inf)) - np.arange(len(ring)) - 1
    crossing = np.zeros(len(n), bool)
    done = 0
    total = np.cumsum(after)
    while done < len(ring):
        end = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + CHUNK_PAIRS, side="right")))
        i = np.repeat(np.arange(done, end), after[done:end])
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(after[done:end]) - after[done:end], after[done:end])
        near = (low[i] <= high[j]) & (low[j] <= high[i])
        i, j = i[near], j[near]
        apart = np.abs(edge[i] - edge[j])
        i, j = (v[(apart > 1) & (apart < n[ring[i]] - 2)] for v in (i, j))

        def side(a, b):  # on which sides of edge a the ends of edge b lie; 0 if that is too close to tell
            dx, dy = bx[a] - ax[a], by[a] - ay[a]
            error = 1e-12 * (np.abs(dx) + np.abs(dy)) * (np.abs(ax[a]) + np.abs(ay[a]) + np.abs(dx) + np.abs(dy))
            ends = [dx * (py[b] - ay[a]) - dy * (px[b] - ax[a]) for px, py in ((ax, ay), (bx, by))]
            return [np.where(np.abs(e) <= error, 0, np.sign(e)) for e in ends]

        (p, q), (r, s) = side(i, j), side(j, i)
        crossing[ring[i[(p * q <= 0) & (r * s <= 0)]]] = True
        done = end
    return crossing


def suspect_polygons(arr: pa.Array) -> np.ndarray:
    """Which rows of an Arrow ``Polygons`` column may be invalid, told for the whole column at once.

    Valid shapes with a single ring in each part pass, and so do null ones. All others are to be looked at one by one.
    """
    parts, rings = arr.values, arr.values.values
    part_ends, ring_ends, ends = (np.asarray(a.offsets, np.int64) for a in (arr, parts, rings))
    x, y = (np.asarray(rings.values.field(c).to_numpy(zero_copy_only=False), np.float64)[ends[0]:ends[-1]] for c in ("x", "y"))
    if not len(x):
        return np.diff(part_ends) > 0
    ends = ends - ends[0]
    n = np.diff(ends)
    ring = np.repeat(np.arange(len(n)), n)
    first, last = np.minimum(ends[:-1], len(x) - 1), np.maximum(ends[1:] - 1, 0)
    bad = (n < 4) | (x[first] != x[last]) | (y[first] != y[last])
    goes_on = ring[1:] == ring[:-1]
    bad[ring[1:][goes_on & (x[1:] == x[:-1]) & (y[1:] == y[:-1])]] = True
    u, v = x - x[first][ring], y - y[first][ring]
    twice_area = np.bincount(ring[1:], np.where(goes_on, u[:-1] * v[1:] - u[1:] * v[:-1], 0.0), len(n))
    size = np.bincount(ring, np.abs(u) + np.abs(v), len(n))
    bad |= np.abs(twice_area) <= 1e-12 * size * size
    bad |= rings_that_cross(x, y, ends)
    bad_part = np.diff(ring_ends) != 1
    bad_part[~bad_part] = bad[ring_ends[:-1][~bad_part]]
    before = np.concatenate(([0], np.cumsum(bad_part)))
    return before[part_ends[1:]] > before[part_ends[:-1]]


def polygon_parts_column(arr: pa.Array) -> list[list[list[np.ndarray]] | None]:
    """Decode an Arrow ``Polygons`` column keeping parts: per row a list of parts, each a list of rings."""
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks else pa.array([], arr.type)
    valid = np.asarray(arr.is_valid())
    po = np.asarray(arr.offsets)
    parts = arr.values
    ro = np.asarray(parts.offsets)
    rings = parts.values
    vo = np.asarray(rings.offsets)
    pts = rings.values
    xs = np.asarray(pts.field("x").to_numpy(zero_copy_only=False), dtype=np.float64)
    ys = np.asarray(pts.field("y").to_numpy(zero_copy_only=False), dtype=np.float64)
    out = []
    for i in range(len(arr)):
        if not valid[i]:
            out.append(None)
            continue
        out.append([[np.column_stack((xs[vo[r]:vo[r + 1]], ys[vo[r]:vo[r + 1]])) for r in range(ro[p], ro[p + 1])]
                    for p in range(po[i], po[i + 1])])
    return out


def parts_to_arrow(rows: list[list[list[np.ndarray]] | None]) -> pa.Array:
    """Encode per-row parts (lists of rings) as an Arrow ``Polygons`` column; None stays null."""
    part_off, ring_off, vert_off = [0], [0], [0]
    xs, ys, valid = [], [], []
    for parts in rows:
        valid.append(parts is not None)
        for rings in parts or []:
            for r in rings:
                xs.append(r[:, 0])
                ys.append(r[:, 1])
                vert_off.append(vert_off[-1] + len(r))
            ring_off.append(ring_off[-1] + len(rings))
        part_off.append(part_off[-1] + len(parts or []))
    x = np.concatenate(xs) if xs else np.zeros(0)
    y = np.concatenate(ys) if ys else np.zeros(0)
    pts = pa.StructArray.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.float64())], names=["x", "y"])
    ring_arr = pa.ListArray.from_arrays(pa.array(vert_off, pa.int32()), pts)
    part_arr = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), ring_arr)
    mask = pa.array([not v for v in valid], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), part_arr, mask=mask)
