"""Planar measures and bounding boxes as Spark column expressions.

Areas use the shoelace sum shifted to the ring's first vertex, which keeps
precision when coordinates reach millions of metres. Rings are treated as
closed whether or not their last vertex repeats the first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _next_vertices(ring: Column) -> Column:
    """The ring rotated by one vertex: ``ring[1:] + ring[:1]``."""
    return F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))


def ring_edges(ring: Column) -> Column:
    """Edges of a closed ring as ``array<struct<ax, ay, bx, by>>`` (the closing edge included)."""
    return F.zip_with(ring, _next_vertices(ring), lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))


def ring_signed_area(ring: Column) -> Column:
    """Signed shoelace area of one ring (counter-clockwise positive); 0 for fewer than 3 vertices."""
    origin = F.get(ring, 0)
    ox, oy = origin["x"], origin["y"]
    terms = F.zip_with(
        ring,
        _next_vertices(ring),
        lambda a, b: (a["x"] - ox) * (b["y"] - oy) - (b["x"] - ox) * (a["y"] - oy),
    )
    total = F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(ring) >= 3, total / 2.0).otherwise(F.lit(0.0))


def polygon_area(geom: Column) -> Column:
    """Planar area of a ``Polygons`` value: per part |shell| minus |holes|, ring direction ignored.

    Null geometry gives null; an empty one gives 0.
    """

    def part_area(part: Column) -> Column:
        areas = F.transform(part, lambda ring, i: F.when(i == 0, F.abs(ring_signed_area(ring)))
                            .otherwise(-F.abs(ring_signed_area(ring))))
        return F.aggregate(areas, F.lit(0.0), lambda acc, v: acc + v)

    return F.aggregate(F.transform(geom, part_area), F.lit(0.0), lambda acc, v: acc + v)


def path_length(path: Column) -> Column:
    n = F.size(path)
    steps = F.zip_with(
        F.slice(path, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(path, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]),
    )
    return F.when(n >= 2, F.aggregate(steps, F.lit(0.0), lambda acc, v: acc + v)).otherwise(F.lit(0.0))


def line_length(geom: Column) -> Column:
    """Total length of all paths of a ``Lines`` value."""
    return F.aggregate(F.transform(geom, path_length), F.lit(0.0), lambda acc, v: acc + v)


def vertices(geom: Column, kind: str) -> Column:
    """All vertices of a geometry as one ``array<XY>``."""
    if kind == "point":
        return geom
    if kind == "line":
        return F.flatten(geom)
    return F.flatten(F.flatten(geom))


def vertex_count(geom: Column, kind: str) -> Column:
    return F.size(vertices(geom, kind))


def is_empty(geom: Column, kind: str) -> Column:
    """True for null geometry or a geometry without vertices."""
    return geom.isNull() | (vertex_count(geom, kind) == 0)
