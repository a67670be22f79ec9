"""Data model: geometry column types, grids and coordinate systems.

Geometry lives in ordinary nested array columns so that every layer is a
plain DataFrame:

* ``Points``   = ``array<struct<x double, y double>>``
* ``Lines``    = ``array<array<XY>>``              (paths, vertices)
* ``Polygons`` = ``array<array<array<XY>>>``       (parts, rings with the shell first, vertices)

The kind of a layer is read from the nesting depth of its ``geom`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POINTS = T.ArrayType(XY)
LINES = T.ArrayType(T.ArrayType(XY))
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(XY)))

#: The schema every surrogate table shares.
SURROGATE_COLUMNS = ["code", "region_id", "col", "row", "frac", "numer", "denom"]


def geometry_kind(df: DataFrame, column: str = "geom") -> str:
    """Return ``'point'``, ``'line'`` or ``'polygon'`` from the nesting depth of ``column``."""
    depth = 0
    dtype = df.schema[column].dataType
    while isinstance(dtype, T.ArrayType):
        depth += 1
        dtype = dtype.elementType
    kinds = {1: "point", 2: "line", 3: "polygon"}
    if depth not in kinds or not isinstance(dtype, T.StructType):
        raise ValueError(f"column {column!r} is not a geometry column: {df.schema[column].dataType}")
    return kinds[depth]


#: Equatorial radius and flattening of the ellipsoids that catalogs name.
ELLIPSOIDS = {
    "grs80": (6_378_137.0, 1 / 298.257222101),
    "nad83": (6_378_137.0, 1 / 298.257222101),
    "wgs84": (6_378_137.0, 1 / 298.257223563),
    "clrk66": (6_378_206.4, 1 / 294.978698214),
    "nad27": (6_378_206.4, 1 / 294.978698214),
}


@dataclass(frozen=True)
class Crs:
    """A coordinate system: a projection family with its parameters on a sphere or an ellipsoid.

    ``family`` is one of ``lcc``, ``latlong``, ``tmerc``, ``eqdc`` and ``stere`` (north polar).
    Angles are degrees, lengths metres. ``k_0`` is the scale; for ``latlong`` it is the units in a degree.
    """

    family: str
    lat_1: float = 33.0
    lat_2: float = 45.0
    lat_0: float = 40.0
    lon_0: float = -97.0
    k_0: float = 1.0
    x_0: float = 0.0
    y_0: float = 0.0
    lat_ts: float = 90.0
    radius: float = 6_370_000.0
    flattening: float = 0.0

    @staticmethod
    def from_proj(text: str, ellipsoid: str | None = None) -> "Crs":
        """Parse a ``proj=...,+key=value`` text as written in a layer catalog.

        ``ellipsoid`` names the figure of the earth in the same way: ``datum=NAD83``, ``ellps=GRS80`` or ``a=...,b=...``.
        What the projection text says of it goes first. Without either it is the sphere of 6,370,000 m.
        """
        params: dict[str, str] = {}
        for token in f"{text or ''},{ellipsoid or ''}".replace(" ", ",").split(","):
            key, _, value = token.strip().lstrip("+").partition("=")
            if key:
                params.setdefault(key.strip().lower(), value.strip())
        family = {"longlat": "latlong"}.get(params.get("proj", ""), params.get("proj", ""))
        if family == "latlong":
            return Crs("latlong")
        if family not in ("lcc", "utm", "tmerc", "eqdc", "stere"):
            raise ValueError(f"unsupported projection: {text!r}")

        def num(key: str, default: float) -> float:
            return float(params[key]) if params.get(key) else default

        named = (params.get("ellps") or params.get("datum") or "").lower()
        if named and named not in ELLIPSOIDS:
            raise ValueError(f"unsupported ellipsoid: {named!r}")
        radius, flattening = ELLIPSOIDS.get(named, (6_370_000.0, 0.0))
        if params.get("a"):
            radius = float(params["a"])
            flattening = 1.0 / float(params["rf"]) if params.get("rf") else 1.0 - num("b", radius) / radius
        if family == "utm":
            return Crs("tmerc", lat_0=0.0, lon_0=-183.0 + 6.0 * int(params["zone"]), k_0=0.9996, x_0=500_000.0,
                       y_0=10_000_000.0 if "south" in params else 0.0, radius=radius, flattening=flattening)
        return Crs(family, lat_1=num("lat_1", 33.0), lat_2=num("lat_2", 45.0), lat_0=num("lat_0", 40.0), lon_0=num("lon_0", -97.0),
                   k_0=num("k_0", num("k", 1.0)), x_0=num("x_0", 0.0), y_0=num("y_0", 0.0), lat_ts=num("lat_ts", 90.0),
                   radius=radius, flattening=flattening)


#: The Lambert conformal conic the layers and grids use: parallels 33 and 45,
#: origin 40 N 97 W, sphere of 6,370,000 m.
LAMBERT_40N97W = Crs("lcc", lat_1=33.0, lat_2=45.0, lat_0=40.0, lon_0=-97.0)
LONLAT = Crs("latlong")


@dataclass(frozen=True)
class Grid:
    """A regular grid: lower-left origin, cell sizes and counts, in the grid's projection.

    Cells are numbered from 1 at the origin; row 1 is southmost.
    """

    name: str
    xorig: float
    yorig: float
    xcell: float
    ycell: float
    ncols: int
    nrows: int
    crs: Crs = LAMBERT_40N97W

    @property
    def cells(self) -> int:
        return self.ncols * self.nrows

    def on_grid(self, col: Column, row: Column) -> Column:
        return col.between(1, self.ncols) & row.between(1, self.nrows)

    @staticmethod
    def from_spec(row) -> "Grid":
        """Build a grid from a ``grid_specs`` row (dict or Row)."""
        get = row.__getitem__
        crs = Crs("lcc", lat_1=float(get("p_alp")), lat_2=float(get("p_bet")),
                  lat_0=float(get("ycent")), lon_0=float(get("p_gam")))
        return Grid(str(get("grid_name")).strip(), float(get("xorig")), float(get("yorig")),
                    float(get("xcell")), float(get("ycell")), int(get("ncols")), int(get("nrows")), crs)


@dataclass(frozen=True)
class TileLattice:
    """The partitioning index of the spatial joins: an unbounded lattice of rectangles.

    Tiles are only a device for turning spatial predicates into equi-joins;
    their edges are never treated as borders.
    """

    x0: float
    y0: float
    dx: float
    dy: float

    def tile_col(self, x: Column) -> Column:
        return F.floor((x - F.lit(self.x0)) / F.lit(self.dx)).cast("int")

    def tile_row(self, y: Column) -> Column:
        return F.floor((y - F.lit(self.y0)) / F.lit(self.dy)).cast("int")


#: The tile lattice of all overlays: 60 km squares. Its seams sit at odd
#: offsets, off every grid line of a grid with whole-metre origin and cell
#: sizes, so a feature lying on a grid line never lies on a seam. Keeping one
#: lattice for every grid lets prepared region pieces serve all grids.
OVERLAY_LATTICE = TileLattice(-1234.5678, -4321.0987, 60_000.0, 60_000.0)
