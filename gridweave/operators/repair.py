"""Polygon validity checks and repair, applied to invalid shapes only.

A shape is invalid when a ring is not closed, repeats a vertex, is
degenerate (fewer than three distinct vertices or no area) or crosses
itself. Repair closes rings, drops repeated vertices and degenerate rings,
and splits a self-crossing ring into its lobes, so a bow-tie becomes the
union of its two triangles. Valid shapes pass through untouched: a test of a
whole Arrow batch at once picks the few shapes that are looked at one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gridweave.model import POLYGONS
from gridweave.operators import _kernels as K


def repair(layer: DataFrame, keep: list[str], geom: str = "geom") -> DataFrame:
    """``keep`` columns plus ``valid``, ``problems`` and the (repaired) ``geom``; null shapes stay null."""
    out_schema = T.StructType([layer.schema[c] for c in keep] + [
        T.StructField("valid", T.BooleanType()),
        T.StructField("problems", T.ArrayType(T.StringType())),
        T.StructField(geom, POLYGONS),
    ])
    geom_type = to_arrow_type(POLYGONS)

    def run(batches):
        for b in batches:
            shapes = b.column(geom)
            suspects = np.flatnonzero(K.suspect_polygons(shapes) & np.asarray(shapes.is_valid()))
            checked = [K.repair_polygon(parts) for parts in K.polygon_parts_column(shapes.take(pa.array(suspects)))]
            # Shapes that pass stay as they are; suspects take their place in the repaired column behind them.
            place = np.arange(len(shapes))
            place[suspects] = len(shapes) + np.arange(len(suspects))
            fixed = K.parts_to_arrow([parts for _, parts in checked]).cast(geom_type)
            problems: list = [[] if there else None for there in shapes.is_valid().to_pylist()]
            for i, (found, _) in zip(suspects.tolist(), checked):
                problems[i] = found
            arrays = [b.column(c) for c in keep]
            arrays += [pa.array([None if p is None else not p for p in problems], pa.bool_()), pa.array(problems, pa.list_(pa.string())),
                       pa.concat_arrays([shapes.cast(geom_type), fixed]).take(pa.array(place))]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["valid", "problems", geom])

    return layer.select(*keep, geom).mapInArrow(run, out_schema)
