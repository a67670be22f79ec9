"""Shapefile sets written here byte by byte, read back with every attribute and vertex."""

from __future__ import annotations

import struct

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from gridweave.sources import shapefile

FIELDS = [("NAME", "C", 300, 0), ("LANES", "N", 6, 0), ("SPEED", "F", 12, 3), ("OPEN", "L", 1, 0)]
ROWS = [
    ("Höhenweg", "+4", "1.25e+01", "T", [[(0.0, 0.0), (3.0, 4.0)], [(5.0, 5.0), (6.0, 5.0)]]),
    ("  x" + "y" * 290, "-12", "-0.5", "n", [[(1.5, 2.5), (1.5, 9.0)]]),
    ("deleted", "1", "1", "T", [[(0.0, 0.0), (1.0, 1.0)]]),
    ("", "", "", "?", None),
    ("too wide", "******", "7", "y", [[(7.0, 7.0), (8.0, 8.0), (9.0, 7.0)]]),
]
EXPECTED = [
    ("Höhenweg", 4, 12.5, True, ROWS[0][4]), ("  x" + "y" * 290, -12, -0.5, False, ROWS[1][4]),
    (None, None, None, None, None), ("too wide", None, 7.0, True, ROWS[4][4]),
]


def _shape(paths) -> bytes:
    if paths is None:
        return struct.pack("<i", 0)
    points = [p for path in paths for p in path]
    starts = [sum(map(len, paths[:i])) for i in range(len(paths))]
    return struct.pack(f"<i4dii{len(starts)}i{2 * len(points)}d", 3, 0, 0, 0, 0, len(paths), len(points), *starts, *(v for p in points for v in p))


def _write(folder, name: str, gap: int = 0) -> None:
    """One set of ``ROWS``; with a ``gap``, unused bytes lie between the geometry records."""
    head = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 0) + struct.pack("<2i8d", 1000, 3, *[0.0] * 8)
    shp, shx = head, head
    for i, row in enumerate(ROWS):
        content = _shape(row[4])
        shx += struct.pack(">2i", len(shp) // 2, len(content) // 2)
        shp += struct.pack(">2i", i + 1, len(content) // 2) + content + bytes(gap)
    size = 1 + sum(width for _, _, width, _ in FIELDS)
    dbf = struct.pack("<4BIHH20x", 3, 126, 1, 1, len(ROWS), 33 + 32 * len(FIELDS), size)
    for field, kind, width, decimals in FIELDS:
        dbf += field.encode().ljust(11, b"\0") + kind.encode() + bytes(4) + bytes([width % 256, width // 256 or decimals]) + bytes(14)
    dbf += b"\r"
    for row in ROWS:
        dbf += b"*" if row[0] == "deleted" else b" "
        for (_, kind, width, _), value in zip(FIELDS, row):
            dbf += value.encode().ljust(width) if kind == "C" else value.encode().rjust(width)
    for ending, data in (("shp", shp), ("shx", shx), ("dbf", dbf), ("prj", b"PROJCS[made up]\n")):
        (folder / f"{name}.{ending}").write_bytes(data)


def _rows(df) -> list[tuple]:
    assert df.columns == ["name", "lanes", "speed", "open", "geom", "crs"]
    rows = df.collect()
    assert {r["crs"] for r in rows} == {"PROJCS[made up]"}
    return [(*r[:4], r["geom"] and [[tuple(p) for p in path] for path in r["geom"]]) for r in rows]


@pytest.mark.parametrize("gap", [0, 6])
def test_attributes_and_vertices_come_back(spark, tmp_path, gap):
    _write(tmp_path, "roads", gap)
    assert _rows(shapefile.read_shapefile(spark, str(tmp_path / "roads.shp"))) == EXPECTED


def test_path_uri_and_file_system_give_the_same_rows(spark, tmp_path):
    for name in ("a", "b"):
        _write(tmp_path, name)
    for path in (str(tmp_path), f"file://{tmp_path}", f"file:{tmp_path}"):
        assert sorted(_rows(shapefile.read_shapefile(spark, path)), key=repr) == sorted(2 * EXPECTED, key=repr)
    inside = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    assert len(_rows(shapefile.read_shapefile(spark, tmp_path.name, inside))) == 2 * len(EXPECTED)


def test_small_blocks_and_ranges_give_the_same_rows(spark, tmp_path):
    _write(tmp_path, "roads")
    fs, base = shapefile.open_location(str(tmp_path / "roads"))
    schema = shapefile.read_shapefile(spark, str(tmp_path)).schema
    whole = [row for batch in shapefile._read_records(fs, base, 0, 5, "line", schema) for row in batch.to_pylist()]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shapefile, "BLOCK_BYTES", 150)
        parts = [b for i, j in ((0, 2), (2, 5)) for b in shapefile._read_records(fs, base, i, j, "line", schema)]
    assert len(parts) > 2 and [row for b in parts for row in b.to_pylist()] == whole


def test_a_folder_without_sets_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        shapefile.read_shapefile(spark, str(tmp_path))
