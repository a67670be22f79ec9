"""Projections against worked examples of the standard manual, closed formulas, and the way back."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gridweave.functions.projection import forward, inverse
from gridweave.model import Crs

CLARKE = {"radius": 6378206.4, "flattening": 1 - math.sqrt(1 - 0.00676866)}
INTERNATIONAL = {"radius": 6378388.0, "flattening": 1 - math.sqrt(1 - 0.00672267)}
EXAMPLES = [
    (Crs("lcc", lat_1=33, lat_2=45, lat_0=23, lon_0=-96, **CLARKE), -75.0, 35.0, 1894410.9, 1564649.5),
    (Crs("eqdc", lat_1=29.5, lat_2=45.5, lat_0=23, lon_0=-96, **CLARKE), -75.0, 35.0, 1885051.9, 1540507.6),
    (Crs("tmerc", lat_0=0, lon_0=-75, k_0=0.9996, **CLARKE), -73.5, 40.5, 127106.5, 4484124.4),
    (Crs("stere", lat_ts=71, lon_0=-100, **INTERNATIONAL), -210.0, 75.0, -1540033.6, 560526.4),
    (Crs("lcc"), -80.0, 35.0, 1534585.963, -409267.035),
    (Crs("tmerc", lat_0=0, lon_0=-93, k_0=0.9996, x_0=500_000), -80.0, 35.0, 1686882.171, 3967670.641),
]


def project(spark, f, crs, points):
    rows = spark.createDataFrame(points, "a double, b double")
    return [tuple(r) for r in rows.select(*[c.alias(n) for c, n in zip(f(crs, F.col("a"), F.col("b")), "xy")]).collect()]


@pytest.mark.parametrize("crs, lon, lat, x, y", EXAMPLES)
def test_worked_examples(spark, crs, lon, lat, x, y):
    # The manual rounds its steps, so the ellipsoidal examples agree to some centimetres.
    assert project(spark, forward, crs, [(lon, lat)])[0] == pytest.approx((x, y), abs=0.06 if crs.flattening else 0.001)


NAD83 = {"radius": 6378137.0, "flattening": 1 / 298.257222101}


@pytest.mark.parametrize("crs", [Crs("lcc", **NAD83), Crs("eqdc", lat_1=20, lat_2=60, **NAD83), Crs("stere", lat_ts=70, lon_0=-155, **NAD83), Crs("stere", **NAD83),
                                 Crs("tmerc", lat_0=10, lon_0=-93, k_0=0.9996, x_0=5e5, **NAD83), Crs("latlong", k_0=1e5), Crs("tmerc"), Crs("eqdc")])
def test_the_way_back(spark, crs):
    points = [(crs.lon_0 + dx, lat) for dx in (-12.0, -3.0, 0.5, 9.0) for lat in (18.0, 40.0, 71.0)]
    back = project(spark, inverse, crs, project(spark, forward, crs, points))
    for found, want in zip(back, points):
        assert found == pytest.approx(want, abs=2e-9)


def test_ellipsoidal_latitudes_by_closed_formulas(spark):
    """Along a meridian: conformal latitudes by their definition, distances by adding up small steps."""
    a, f = NAD83["radius"], NAD83["flattening"]
    e = math.sqrt(f * (2 - f))
    phi = math.radians(52.0)
    half = math.tan(math.pi / 4 - phi / 2) * ((1 + e * math.sin(phi)) / (1 - e * math.sin(phi))) ** (e / 2)
    polar = 2 * a * half / math.sqrt((1 + e) ** (1 + e) * (1 - e) ** (1 - e))
    assert project(spark, forward, Crs("stere", lon_0=0, **NAD83), [(0.0, 52.0)])[0][1] == pytest.approx(-polar, abs=1e-5)
    steps = 20_000
    radii = [a * (1 - e * e) / (1 - (e * math.sin(phi * (i + 0.5) / steps)) ** 2) ** 1.5 for i in range(steps)]
    assert project(spark, forward, Crs("tmerc", lat_0=0, lon_0=0, **NAD83), [(0.0, 52.0)])[0][1] == pytest.approx(sum(radii) * phi / steps, abs=1e-4)


def test_ellipsoids_of_a_catalog():
    utm = Crs.from_proj("proj=utm,+zone=15", "datum=WGS84")
    assert (utm.family, utm.lon_0, utm.radius, utm.flattening) == ("tmerc", -93.0, 6378137.0, 1 / 298.257223563)
    assert Crs.from_proj("proj=lcc,+lat_1=33,+lat_2=45,+lat_0=40,+lon_0=-97", "+a=6370000,+b=6370000") == Crs("lcc")
    assert Crs.from_proj("proj=eqdc +a=10 +b=9").flattening == pytest.approx(0.1)
    for text, figure in (("=+proj=utm,+zone=15", ""), ("proj=lcc", "datum=unheard"), ("", None)):
        with pytest.raises(ValueError):
            Crs.from_proj(text, figure)
