"""Map projections as Spark column expressions.

Every formula is written with built-in math functions, so that reprojection stays inside the JVM: a layer is moved
by ``transform`` over its nested vertex arrays, never by a Python function. Longitude and latitude are carried over
unchanged between coordinate systems (no datum shift).

On an ellipsoid, latitudes are first replaced by those of a sphere that keeps angles (conformal) or distances along
meridians (rectifying); Snyder's spherical formulas then apply. The replacements are series in the third flattening
n = f / (2 - f), cut after n^4, which is exact to about a micrometre. On a sphere n is 0 and nothing is replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridweave.model import Crs

_QUARTER = math.pi / 4.0

# Coefficients of n, n^2, n^3 and n^4 in the terms sin 2x, sin 4x, sin 6x and sin 8x of published series.
# Geodetic latitude to conformal latitude, and back.
TO_CONFORMAL = [(-2, 2 / 3, 4 / 3, -82 / 45), (0, 5 / 3, -16 / 15, -13 / 9), (0, 0, -26 / 15, 34 / 21), (0, 0, 0, 1237 / 630)]
FROM_CONFORMAL = [(2, -2 / 3, -2, 116 / 45), (0, 7 / 3, -8 / 5, -227 / 45), (0, 0, 56 / 15, -136 / 35), (0, 0, 0, 4279 / 630)]
# Geodetic latitude to rectifying latitude, and back.
TO_RECTIFYING = [(-3 / 2, 0, 9 / 16, 0), (0, 15 / 16, 0, -15 / 32), (0, 0, -35 / 48, 0), (0, 0, 0, 315 / 512)]
FROM_RECTIFYING = [(3 / 2, 0, -27 / 32, 0), (0, 21 / 16, 0, -55 / 32), (0, 0, 151 / 96, 0), (0, 0, 0, 1097 / 512)]
# Spherical to ellipsoidal transverse Mercator, and back (the latter is subtracted).
TO_TRANSVERSE = [(1 / 2, -2 / 3, 5 / 16, 41 / 180), (0, 13 / 48, -3 / 5, 557 / 1440), (0, 0, 61 / 240, -103 / 140), (0, 0, 0, 49561 / 161280)]
FROM_TRANSVERSE = [(1 / 2, -2 / 3, 37 / 96, -1 / 360), (0, 1 / 48, 1 / 15, -437 / 1440), (0, 0, 17 / 480, -37 / 840), (0, 0, 0, 4397 / 161280)]


def _terms(series: Sequence[tuple], crs: Crs) -> list[tuple[int, float]]:
    """(multiple of the angle, coefficient) of a series' terms on the system's ellipsoid; none on a sphere."""
    n = crs.flattening / (2.0 - crs.flattening)
    return [(2 * j, sum(c * n**i for i, c in enumerate(row, 1))) for j, row in enumerate(series, 1)] if n else []


def _replaced(angle, series: Sequence[tuple], crs: Crs, sin: Callable = F.sin):
    """An angle plus a series in its multiples; also for plain numbers, with ``math.sin``."""
    out = angle
    for multiple, c in _terms(series, crs):
        out = out + sin(angle * multiple) * c
    return out


def _parallel(phi: float, crs: Crs) -> float:
    """Radius of a parallel, as a part of the equator's."""
    e2 = crs.flattening * (2.0 - crs.flattening)
    return math.cos(phi) / math.sqrt(1.0 - e2 * math.sin(phi) ** 2)


def _meridian_radius(crs: Crs) -> float:
    """Radius of the sphere whose meridians are as long as the ellipsoid's."""
    n = crs.flattening / (2.0 - crs.flattening)
    return crs.radius / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)


def _lcc_constants(crs: Crs) -> tuple[float, float, float]:
    p1, p2, p0 = (math.radians(v) for v in (crs.lat_1, crs.lat_2, crs.lat_0))
    t1, t2, t0 = (math.tan(_QUARTER + _replaced(p, TO_CONFORMAL, crs, math.sin) / 2.0) for p in (p1, p2, p0))
    if abs(p1 - p2) < 1e-12:
        n = math.sin(p1)
    else:
        n = math.log(_parallel(p1, crs) / _parallel(p2, crs)) / math.log(t2 / t1)
    big_f = _parallel(p1, crs) * t1 ** n / n
    return n, big_f, crs.radius * big_f / t0 ** n


def _eqdc_constants(crs: Crs) -> tuple[float, float, float]:
    p1, p2, p0 = (math.radians(v) for v in (crs.lat_1, crs.lat_2, crs.lat_0))
    m1, m2, m0 = (_replaced(p, TO_RECTIFYING, crs, math.sin) for p in (p1, p2, p0))
    ratio = crs.radius / _meridian_radius(crs)
    if abs(p1 - p2) < 1e-12:
        n = math.sin(p1)
    else:
        n = ratio * (_parallel(p1, crs) - _parallel(p2, crs)) / (m2 - m1)
    g = ratio * _parallel(p1, crs) / n + m1
    return n, g, _meridian_radius(crs) * (g - m0)


def _stere_radius(crs: Crs) -> float:
    """What scales the tangent of half the distance from the pole, for true scale at ``lat_ts``."""
    if crs.lat_ts > 90.0 - 1e-9:
        e = math.sqrt(crs.flattening * (2.0 - crs.flattening))
        return 2.0 * crs.radius / math.sqrt((1.0 + e) ** (1.0 + e) * (1.0 - e) ** (1.0 - e))
    ts = math.radians(crs.lat_ts)
    return crs.radius * _parallel(ts, crs) * math.tan(_QUARTER + _replaced(ts, TO_CONFORMAL, crs, math.sin) / 2.0)


def forward(crs: Crs, lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project longitude and latitude (degrees) to ``crs`` coordinates (metres)."""
    if crs.family == "latlong":
        return (lon, lat) if crs.k_0 == 1.0 else (lon * crs.k_0, lat * crs.k_0)
    lam = F.radians(lon) - F.lit(math.radians(crs.lon_0))
    phi = F.radians(lat)
    if crs.family == "lcc":
        n, big_f, rho0 = _lcc_constants(crs)
        chi = _replaced(phi, TO_CONFORMAL, crs)
        rho = F.lit(crs.radius * big_f) / F.pow(F.tan(F.lit(_QUARTER) + chi / 2.0), F.lit(n))
        theta = lam * F.lit(n)
        x = rho * F.sin(theta)
        y = F.lit(rho0) - rho * F.cos(theta)
    elif crs.family == "eqdc":
        n, g, rho0 = _eqdc_constants(crs)
        rho = F.lit(_meridian_radius(crs)) * (F.lit(g) - _replaced(phi, TO_RECTIFYING, crs))
        theta = lam * F.lit(n)
        x = rho * F.sin(theta)
        y = F.lit(rho0) - rho * F.cos(theta)
    elif crs.family == "tmerc":
        r = _meridian_radius(crs) * crs.k_0
        chi = _replaced(phi, TO_CONFORMAL, crs)
        b = F.cos(chi) * F.sin(lam)
        across = F.lit(0.5) * F.log((F.lit(1.0) + b) / (F.lit(1.0) - b))
        up = F.atan2(F.tan(chi), F.cos(lam))
        x, y = across, up
        for m, c in _terms(TO_TRANSVERSE, crs):
            x = x + F.cos(up * m) * F.sinh(across * m) * c
            y = y + F.sin(up * m) * F.cosh(across * m) * c
        origin = _replaced(math.radians(crs.lat_0), TO_RECTIFYING, crs, math.sin)
        x, y = x * r, (y - F.lit(origin)) * r
    elif crs.family == "stere":
        # North polar aspect.
        rho = F.lit(_stere_radius(crs)) * F.tan(F.lit(_QUARTER) - _replaced(phi, TO_CONFORMAL, crs) / 2.0)
        x = rho * F.sin(lam)
        y = -rho * F.cos(lam)
    else:
        raise ValueError(f"unsupported projection family {crs.family!r}")
    return x + F.lit(crs.x_0), y + F.lit(crs.y_0)


def inverse(crs: Crs, x: Column, y: Column) -> tuple[Column, Column]:
    """Invert ``crs`` coordinates (metres) to longitude and latitude (degrees)."""
    if crs.family == "latlong":
        return (x, y) if crs.k_0 == 1.0 else (x / crs.k_0, y / crs.k_0)
    x = x - F.lit(crs.x_0)
    y = y - F.lit(crs.y_0)
    lon0 = math.radians(crs.lon_0)
    if crs.family in ("lcc", "eqdc"):
        n, g, rho0 = _lcc_constants(crs) if crs.family == "lcc" else _eqdc_constants(crs)
        sign = 1.0 if n > 0 else -1.0
        dy = F.lit(rho0) - y
        rho = F.lit(sign) * F.sqrt(x * x + dy * dy)
        lam = F.atan2(x * F.lit(sign), dy * F.lit(sign)) / F.lit(n) + F.lit(lon0)
        if crs.family == "lcc":
            chi = F.lit(2.0) * F.atan(F.pow(F.lit(crs.radius * g) / rho, F.lit(1.0 / n))) - F.lit(math.pi / 2.0)
            phi = _replaced(chi, FROM_CONFORMAL, crs)
        else:
            phi = _replaced(F.lit(g) - rho / F.lit(_meridian_radius(crs)), FROM_RECTIFYING, crs)
    elif crs.family == "tmerc":
        r = _meridian_radius(crs) * crs.k_0
        origin = _replaced(math.radians(crs.lat_0), TO_RECTIFYING, crs, math.sin)
        across, up = x / F.lit(r), y / F.lit(r) + F.lit(origin)
        xs, d = across, up
        for m, c in _terms(FROM_TRANSVERSE, crs):
            xs = xs - F.cos(up * m) * F.sinh(across * m) * c
            d = d - F.sin(up * m) * F.cosh(across * m) * c
        phi = _replaced(F.asin(F.sin(d) / F.cosh(xs)), FROM_CONFORMAL, crs)
        lam = F.atan2(F.sinh(xs), F.cos(d)) + F.lit(lon0)
    elif crs.family == "stere":
        rho = F.sqrt(x * x + y * y)
        phi = _replaced(F.lit(math.pi / 2.0) - F.lit(2.0) * F.atan(rho / F.lit(_stere_radius(crs))), FROM_CONFORMAL, crs)
        lam = F.atan2(x, -y) + F.lit(lon0)
    else:
        raise ValueError(f"unsupported projection family {crs.family!r}")
    return F.degrees(lam), F.degrees(phi)


def transform_xy(source: Crs, target: Crs):
    """Return a function mapping an ``XY`` struct column from ``source`` to ``target``."""

    def move(p: Column) -> Column:
        if source == target:
            return p
        lon, lat = inverse(source, p["x"], p["y"])
        x, y = forward(target, lon, lat)
        return F.struct(x.alias("x"), y.alias("y"))

    return move


def transform_geometry(geom: Column, kind: str, source: Crs, target: Crs) -> Column:
    """Reproject every vertex of a geometry column, keeping nesting and vertex order."""
    move = transform_xy(source, target)
    if kind == "point":
        return F.transform(geom, move)
    if kind == "line":
        return F.transform(geom, lambda path: F.transform(path, move))
    if kind == "polygon":
        return F.transform(geom, lambda part: F.transform(part, lambda ring: F.transform(ring, move)))
    raise ValueError(kind)
