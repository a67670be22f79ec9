"""Reading layers stored as shapefile sets (``.shp`` geometry, ``.shx`` index, ``.dbf`` attributes, ``.prj``).

A layer may be one shapefile set or a folder of them (for instance one set
per writer task). Reading is split by record ranges: the driver lists the
sets and reads only their fixed-size headers; each Spark task then seeks
into the index for its range of records and reads just those geometry
records and attribute rows. No file passes through the driver, so a layer of
any size is read in parallel. Files are opened through ``pyarrow.fs``: a path on a
mount that all executors share, or a URI of an object store or HDFS.

Every shape is promoted to its multi-part form: points to ``Points``, lines
to ``Lines`` (one path per part) and polygons to ``Polygons`` (rings grouped
into parts: a clockwise ring starts a part, counter-clockwise rings are its
holes). Null shapes give null geometry. Attribute text is trimmed of dBASE
padding; blank values, and numbers that did not fit their field, read as null.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gridweave.model import LINES, POINTS, POLYGONS

#: Shape type codes of the format, by geometry kind.
SHAPE_KINDS = {0: None, 1: "point", 8: "point", 3: "line", 5: "polygon"}

#: Records read by one task.
RECORDS_PER_TASK = 50_000

#: Bytes of geometry decoded at once, unless a single record is larger.
BLOCK_BYTES = 2_000_000


def open_location(path: str) -> tuple[FileSystem, str]:
    """The file system that holds ``path``, a local path or a URI, and the path within it."""
    if re.match(r"file:/(?!/)", path):
        path = path[len("file:"):]
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", path):
        path = os.path.abspath(path)
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def shapefile_sets(fs: FileSystem, path: str) -> list[str]:
    """Base paths (without extension) of the shapefile sets at ``path`` (a set or a folder of sets)."""
    if path.endswith(".shp"):
        return [path[:-4]]
    if fs.get_file_info(path).type == FileType.Directory:
        return sorted(f.path[:-4] for f in fs.get_file_info(FileSelector(path)) if f.path.endswith(".shp"))
    return [path]


def _read(fs: FileSystem, path: str, size: int, start: int = 0) -> bytes:
    with fs.open_input_file(path) as f:
        return f.read_at(size, start)


def _shape_type(fs: FileSystem, base: str) -> int:
    return struct.unpack("<i", _read(fs, base + ".shp", 4, 32))[0]


def _dbf_header(fs: FileSystem, base: str) -> tuple[int, int, list[tuple[str, str, int, int]]]:
    """(header length, record length, fields as (name, type, width, decimals))."""
    header_len, record_len = struct.unpack("<HH", _read(fs, base + ".dbf", 4, 8))
    raw = _read(fs, base + ".dbf", header_len - 32, 32)
    fields = []
    for i in range(0, len(raw) - 1, 32):
        d = raw[i:i + 32]
        if d[0] == 0x0D:
            break
        name = d[:11].split(b"\x00")[0].decode("ascii").lower()
        kind = chr(d[11])
        # Long texts keep the high byte of their width where numbers keep their decimals.
        fields.append((name, kind, d[16] + 256 * d[17], 0) if kind == "C" else (name, kind, d[16], d[17]))
    return header_len, record_len, fields


def _spark_type(ftype: str, decimals: int) -> T.DataType:
    if ftype in ("N", "F"):
        return T.LongType() if decimals == 0 and ftype == "N" else T.DoubleType()
    if ftype == "L":
        return T.BooleanType()
    return T.StringType()


def _read_prj(fs: FileSystem, base: str) -> str | None:
    info = fs.get_file_info(base + ".prj")
    return _read(fs, info.path, info.size).decode("utf-8", "replace").strip() if info.is_file else None


def _rings_to_parts(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    parts: list[list[np.ndarray]] = []
    for r in rings:
        x, y = r[:, 0] - r[0, 0], r[:, 1] - r[0, 1]
        clockwise = float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y)) < 0
        if clockwise or not parts:
            parts.append([r])
        else:
            parts[-1].append(r)
    return parts


def _decode_shape(buf: bytes):
    """Decode one record's content into (kind, nested lists of (n, 2) arrays) or None for a null shape."""
    shape_type = struct.unpack("<i", buf[:4])[0]
    if shape_type == 0:
        return None
    if shape_type == 1:
        return [np.frombuffer(buf[4:20], "<f8").reshape(1, 2)]
    if shape_type == 8:
        n = struct.unpack("<i", buf[36:40])[0]
        return [np.frombuffer(buf[40:40 + 16 * n], "<f8").reshape(n, 2)]
    n_parts, n_points = struct.unpack("<ii", buf[36:44])
    starts = list(np.frombuffer(buf[44:44 + 4 * n_parts], "<i4")) + [n_points]
    pts = np.frombuffer(buf[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points], "<f8").reshape(n_points, 2)
    paths = [pts[starts[i]:starts[i + 1]] for i in range(n_parts)]
    if shape_type == 5:
        return _rings_to_parts(paths)
    return paths


def _nested(rows: list, depth: int) -> pa.Array:
    """Lists of lists of (n, 2) vertex arrays, ``depth`` levels with the vertices' own, as an Arrow array."""
    present = [r for r in rows if r is not None]
    if depth == 1:
        xy = np.concatenate([np.zeros((0, 2)), *present])
        values = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], names=["x", "y"])
    else:
        values = _nested([inner for r in present for inner in r], depth - 1)
    ends = np.cumsum([0, *(0 if r is None else len(r) for r in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array([r is None for r in rows], pa.bool_()))


def _geom_arrow(kind: str, shapes: list) -> pa.Array:
    if kind == "point":
        return _nested([None if s is None else s[0] for s in shapes], 1).cast(to_arrow_type(POINTS))
    return _nested(shapes, 2).cast(to_arrow_type(LINES)) if kind == "line" else _nested(shapes, 3).cast(to_arrow_type(POLYGONS))


def read_shapefile(spark: SparkSession, path: str, filesystem: FileSystem | None = None) -> DataFrame:
    """Read a shapefile set (or a folder of sets) into a DataFrame.

    Columns: the dBASE attributes (lower-case names), ``geom`` in its
    multi-part form and ``crs`` (the ``.prj`` text). ``path`` is a path or URI, or a
    path within ``filesystem`` where one is given, for instance with credentials of its own.
    """
    fs, root = (filesystem, path) if filesystem else open_location(path)
    sets = shapefile_sets(fs, root)
    if not sets:
        raise FileNotFoundError(f"no shapefile set at {path}")
    kind = SHAPE_KINDS.get(_shape_type(fs, sets[0]))
    if kind is None:
        raise ValueError(f"unsupported shape type {_shape_type(fs, sets[0])} in {sets[0]}")
    _, _, fields = _dbf_header(fs, sets[0])
    geom_type = {"point": POINTS, "line": LINES, "polygon": POLYGONS}[kind]
    schema = T.StructType([T.StructField(n, _spark_type(t, d)) for n, t, _, d in fields]
                          + [T.StructField("geom", geom_type), T.StructField("crs", T.StringType())])
    counts = [(info.size - 100) // 8 for info in fs.get_file_info([base + ".shx" for base in sets])]
    chunks = [(base, start, min(n, start + RECORDS_PER_TASK)) for base, n in zip(sets, counts) for start in range(0, n, RECORDS_PER_TASK)]
    tasks = spark.createDataFrame(chunks, "base string, first long, stop long").repartition(max(1, len(chunks)))

    def run(batches):
        for b in batches:
            for base, first, stop in zip(*(b.column(c).to_pylist() for c in ("base", "first", "stop"))):
                yield from _read_records(fs, base, first, stop, kind, schema)

    return tasks.mapInArrow(run, schema)


def _read_shapes(fs: FileSystem, base: str, index: np.ndarray) -> list:
    """The shapes at the (offset, length) rows of ``index``: one read where the records follow each other."""
    starts, sizes = index[:, 0] + 8, index[:, 1]
    with fs.open_input_file(base + ".shp") as f:
        if (starts[1:] == starts[:-1] + sizes[:-1] + 8).all():
            block = f.read_at(int(starts[-1] + sizes[-1] - starts[0]), int(starts[0]))
            return [_decode_shape(block[i:i + n]) for i, n in zip((starts - starts[0]).tolist(), sizes.tolist())]
        return [_decode_shape(f.read_at(n, i)) for i, n in zip(starts.tolist(), sizes.tolist())]


def _attribute(cells: np.ndarray, ftype: str, to: pa.DataType) -> pa.Array:
    """One attribute from its (records, width) bytes."""
    raw = pa.Array.from_buffers(pa.binary(cells.shape[1]), len(cells), [None, pa.py_buffer(cells.tobytes())]).cast(pa.binary())
    try:
        text = raw.cast(pa.string())
    except pa.ArrowInvalid:
        text = pa.array([v.decode("utf-8", "replace") for v in raw.to_pylist()])
    text = pc.utf8_rtrim(text, " \0")
    if ftype != "C":
        text = pc.replace_substring_regex(pc.utf8_ltrim_whitespace(text), r"^(\+|\*+$|\?$)", "")
    text = pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)
    if ftype == "L":
        return pc.if_else(pc.is_valid(text), pc.is_in(pc.utf8_upper(text), pa.array(["T", "Y"])), pa.scalar(None, pa.bool_()))
    return text.cast(to)


def _read_records(fs: FileSystem, base: str, first: int, stop: int, kind: str, schema: T.StructType):
    """Arrow batches of the records ``first`` to ``stop`` that are not deleted."""
    header_len, record_len, fields = _dbf_header(fs, base)
    crs = _read_prj(fs, base)
    index = 2 * np.frombuffer(_read(fs, base + ".shx", 8 * (stop - first), 100 + 8 * first), ">i4").reshape(-1, 2).astype(np.int64)
    block = np.cumsum(index[:, 1]) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(index)]
    for i, j in zip(cuts, cuts[1:]):
        records = np.frombuffer(_read(fs, base + ".dbf", record_len * (j - i), header_len + record_len * (first + i)), np.uint8).reshape(-1, record_len)
        kept = records[:, 0] != ord("*")
        ends = np.cumsum([1] + [width for _, _, width, _ in fields])
        arrays = [_attribute(records[kept, a:b], ftype, to_arrow_type(schema[name].dataType)) for (name, ftype, _, _), a, b in zip(fields, ends, ends[1:])]
        shapes = [s for s, keep in zip(_read_shapes(fs, base, index[i:j]), kept) if keep]
        arrays += [_geom_arrow(kind, shapes), pa.array([crs] * len(shapes), pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])
