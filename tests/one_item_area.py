"""The area of one intersection at a time, to compare the batch measure with."""

from __future__ import annotations

import math

import numpy as np

MIN_INTERVAL, MIN_AREA = 1e-7, 1e-4


def _edges(rings: list[np.ndarray]):
    xa, ya, xb, yb = [], [], [], []
    for r in rings:
        if len(r) < 3:
            continue
        q = np.roll(r, -1, axis=0)
        xa.append(r[:, 0])
        ya.append(r[:, 1])
        xb.append(q[:, 0])
        yb.append(q[:, 1])
    if not xa:
        z = np.zeros(0)
        return z, z, z, z
    return np.concatenate(xa), np.concatenate(ya), np.concatenate(xb), np.concatenate(yb)


def slab_areas(polys: list[list[np.ndarray]], lattice: tuple[float, float, float, float] | None = None):
    """Area of the intersection of all ``polys`` (even-odd rule each), split by lattice cell.

    ``polys`` is a list of polygons, each a list of (n, 2) rings. ``lattice`` is
    ``(x0, y0, dx, dy)``; cell ``(i, j)`` covers ``[x0 + i dx, x0 + (i+1) dx] x
    [y0 + j dy, ...]``. Returns ``(total, cols, rows, areas)`` with 0-based
    unbounded lattice indices; without a lattice only ``total`` is meaningful.
    """
    empty = (0.0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    parts = []
    for label, rings in enumerate(polys):
        xa, ya, xb, yb = _edges(rings)
        if len(xa) == 0:
            return empty
        parts.append((xa, ya, xb, yb, np.full(len(xa), label, np.int8)))
    npoly = len(parts)
    xa = np.concatenate([p[0] for p in parts])
    ya = np.concatenate([p[1] for p in parts])
    xb = np.concatenate([p[2] for p in parts])
    yb = np.concatenate([p[3] for p in parts])
    lab = np.concatenate([p[4] for p in parts])
    keep = xa != xb
    xa, ya, xb, yb, lab = xa[keep], ya[keep], xb[keep], yb[keep], lab[keep]
    if len(xa) == 0:
        return empty
    swap = xa > xb
    x0 = np.where(swap, xb, xa)
    x1 = np.where(swap, xa, xb)
    y0 = np.where(swap, yb, ya)
    y1 = np.where(swap, ya, yb)
    # Every polygon must span a common x range, else the intersection is empty.
    lo = max(x0[lab == k].min() for k in range(npoly))
    hi = min(x1[lab == k].max() for k in range(npoly))
    if lo >= hi:
        return empty
    if npoly > 1:
        # Only edges reaching into the common x range can bound a slab there.
        near = (x1 > lo) & (x0 < hi)
        x0, x1, y0, y1, lab = x0[near], x1[near], y0[near], y1[near], lab[near]
    # Local origin on a lattice point keeps coordinates small and lattice lines exact.
    if lattice is not None:
        gx, gy, dx, dy = lattice
        ox = gx + dx * math.floor((x0.min() - gx) / dx)
        oy = gy + dy * math.floor((min(y0.min(), y1.min()) - gy) / dy)
    else:
        ox, oy = float(x0.min()), float(min(y0.min(), y1.min()))
        dx = dy = 0.0
    x0 = x0 - ox
    x1 = x1 - ox
    y0 = y0 - oy
    y1 = y1 - oy
    slope = (y1 - y0) / (x1 - x0)
    bps = [x0, x1]
    # Crossings between edges whose x ranges overlap.
    order = np.argsort(x0, kind="stable")
    sx0, sx1, sy0, sslope = x0[order], x1[order], y0[order], slope[order]
    end = np.searchsorted(sx0, sx1, side="left")
    counts = np.maximum(end - np.arange(len(sx0)) - 1, 0)
    total_pairs = int(counts.sum())
    if total_pairs:
        ii = np.repeat(np.arange(len(sx0)), counts)
        starts = np.cumsum(counts) - counts
        jj = ii + 1 + (np.arange(total_pairs) - np.repeat(starts, counts))
        xl = np.maximum(sx0[ii], sx0[jj])
        xr = np.minimum(sx1[ii], sx1[jj])
        ok = xr > xl
        ii, jj, xl, xr = ii[ok], jj[ok], xl[ok], xr[ok]
        dl = (sy0[ii] + sslope[ii] * (xl - sx0[ii])) - (sy0[jj] + sslope[jj] * (xl - sx0[jj]))
        dr = (sy0[ii] + sslope[ii] * (xr - sx0[ii])) - (sy0[jj] + sslope[jj] * (xr - sx0[jj]))
        hit = dl * dr < 0
        if hit.any():
            xc = xl[hit] + (xr[hit] - xl[hit]) * dl[hit] / (dl[hit] - dr[hit])
            bps.append(xc)
    if lattice is not None:
        k0 = math.ceil(x0.min() / dx)
        k1 = math.floor(x1.max() / dx)
        if k1 >= k0:
            bps.append(np.arange(k0, k1 + 1) * dx)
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
            yl = k * dy
            bps.append(x0[e] + (yl - y0[e]) / slope[e])
    xs = np.unique(np.concatenate(bps))
    xs = xs[(xs >= lo - ox) & (xs <= hi - ox)] if npoly > 1 else xs
    if len(xs) < 2:
        return empty
    width = np.diff(xs)
    s0 = np.searchsorted(xs, x0, side="left")
    s1 = np.searchsorted(xs, x1, side="left")
    s0 = np.clip(s0, 0, len(xs) - 1)
    s1 = np.clip(s1, 0, len(xs) - 1)
    ns = np.maximum(s1 - s0, 0)
    nt = int(ns.sum())
    if nt == 0:
        return empty
    e = np.repeat(np.arange(len(x0)), ns)
    st = np.cumsum(ns) - ns
    s = s0[e] + (np.arange(nt) - np.repeat(st, ns))
    xm = (xs[s] + xs[s + 1]) * 0.5
    y = y0[e] + slope[e] * (xm - x0[e])
    lab_e = lab[e]
    o = np.lexsort((y, s))
    s, y, lab_e, xm = s[o], y[o], lab_e[o], xm[o]
    inside = np.ones(nt, dtype=bool)
    new_slab = np.ones(nt, dtype=bool)
    new_slab[1:] = s[1:] != s[:-1]
    group_start = np.maximum.accumulate(np.where(new_slab, np.arange(nt), 0))
    for k in range(npoly):
        m = (lab_e == k).astype(np.int64)
        c = np.cumsum(m)
        before = c[group_start] - m[group_start]
        inside &= ((c - before) % 2) == 1
    same = np.zeros(nt, dtype=bool)
    same[:-1] = s[:-1] == s[1:]
    take = np.nonzero(same & inside)[0]
    if len(take) == 0:
        return empty
    ylo_i = y[take]
    yhi_i = y[take + 1]
    h = yhi_i - ylo_i
    good = h > MIN_INTERVAL
    take, ylo_i, yhi_i, h = take[good], ylo_i[good], yhi_i[good], h[good]
    if len(take) == 0:
        return empty
    w = width[s[take]]
    total = float(np.sum(w * h))
    if lattice is None:
        return total, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    col = np.floor(xm[take] / dx).astype(np.int64)
    rlo = np.floor(ylo_i / dy).astype(np.int64)
    rhi = np.ceil(yhi_i / dy).astype(np.int64) - 1
    rhi = np.maximum(rhi, rlo)
    nr = rhi - rlo + 1
    idx = np.repeat(np.arange(len(take)), nr)
    stn = np.cumsum(nr) - nr
    r = rlo[idx] + (np.arange(int(nr.sum())) - np.repeat(stn, nr))
    portion = np.minimum(yhi_i[idx], (r + 1) * dy) - np.maximum(ylo_i[idx], r * dy)
    a = w[idx] * np.maximum(portion, 0.0)
    cc = col[idx]
    key_c0 = int(round((ox - gx) / dx))
    key_r0 = int(round((oy - gy) / dy))
    span = int(r.max() - r.min() + 1) if len(r) else 1
    rmin = int(r.min()) if len(r) else 0
    key = (cc - cc.min()) * span + (r - rmin)
    uk, inv = np.unique(key, return_inverse=True)
    sums = np.bincount(inv, weights=a)
    ucol = uk // span + cc.min()
    urow = uk % span + rmin
    keep = sums > MIN_AREA
    return total, ucol[keep] + key_c0, urow[keep] + key_r0, sums[keep]
