"""Layer and file jobs against plain loops over the same tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from gridweave.plans import files, layers, surrogates


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def ring_area(ring):
    x0, y0 = ring[0]["x"], ring[0]["y"]
    return abs(sum((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0) for a, b in zip(ring, ring[1:] + ring[:1]))) / 2 if len(ring) > 2 else 0.0


def polygon_area(geom):
    return sum(ring_area(part[0]) - sum(map(ring_area, part[1:])) for part in geom if part)


def lambert(p):
    """Spherical Lambert conformal conic, parallels 33 and 45, origin 40 N 97 W."""
    def t(lat):
        return math.tan(math.pi / 4 + math.radians(lat) / 2)
    n = math.log(math.cos(math.radians(33)) / math.cos(math.radians(45))) / math.log(t(45) / t(33))
    f = 6_370_000 * math.cos(math.radians(33)) * t(33) ** n / n
    rho, theta = f / t(p["y"]) ** n, n * math.radians(p["x"] + 97)
    return {"x": rho * math.sin(theta), "y": f / t(40) ** n - rho * math.cos(theta)}


def test_measures(spark, folder):
    want = {}
    for name, key in (("land_cover", "lc_fid"), ("counties", "county_fid"), ("block_groups", "bg_fid")):
        for r in read(spark, folder, name):
            if r["geom"] is not None:
                geom = [[[lambert(p) for p in ring] for ring in part] for part in r["geom"]] if name == "block_groups" else r["geom"]
                want[name, r[key]] = polygon_area(geom)
    for name, key in (("road_links", "link_fid"), ("rail_lines", "rail_fid")):
        for r in read(spark, folder, name):
            if r["geom"] is not None:
                want[name, r[key]] = sum(math.dist((a["x"], a["y"]), (b["x"], b["y"])) for path in r["geom"] for a, b in zip(path, path[1:]))
    found = {(r["layer"], r["feature_id"]): r["measure"] for r in layers.layer_measure(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, measure in want.items():
        assert found[key] == pytest.approx(measure, rel=1e-7, abs=1e-3)


def test_densities_spread_an_attribute_over_the_area(spark, folder):
    given = {r["bg_fid"]: r for r in read(spark, folder, "block_groups")}
    for r in layers.layer_density(spark, folder).collect():
        people = given[r["bg_fid"]]["pop2016"]
        if r["area"] and people is not None and not math.isnan(people):
            assert r["pop2016_dens"] * r["area"] == pytest.approx(people)
        else:
            assert r["pop2016_dens"] is None


def test_only_real_paths_are_kept(spark, folder):
    want = {}
    for r in read(spark, folder, "road_links"):
        paths = [[p for p, before in zip(path, [None, *path]) if p != before] for path in r["geom"] or []]
        if paths := [p for p in paths if len(p) > 1]:
            want[r["link_fid"]] = (len(paths), sum(map(len, paths)))
    assert {r["link_fid"]: (r["n_paths"], r["n_vertices"]) for r in layers.layer_keep_kind(spark, folder).collect()} == want


def test_filters_of_recipes(spark, folder):
    found = defaultdict(set)
    rows = layers.filter_sql(spark, folder).collect()
    for r in rows:
        found[r["domain"], r["code"]].add(r["feature_id"])
    assert len(rows) == sum(map(len, found.values()))
    forest = {r["lc_fid"] for r in read(spark, folder, "land_cover") if r["gridcode"] in (41, 42, 43)}
    mainline = {r["rail_fid"] for r in read(spark, folder, "rail_lines") if r["mtfcc"] == "R1011"}
    roads = {r["link_fid"] for r in read(spark, folder, "road_links") if (r["moves2014"] or "").strip() in ("3", "5")}
    buses = {r["site_fid"] for r in read(spark, folder, "point_sites") if r["layer"] == "bus_terminals" and r["bus_t"]}
    for code, want in ((301, forest), (502, mainline), (402, roads), (605, buses)):
        assert found["USA", code] == want


def test_manifest_counts_the_rows_of_each_file(spark, folder):
    rows, names = Counter(), {}
    for r in sorted(read(spark, folder, "external_surrogate_lines"), key=lambda r: r["line_no"]):
        line = r["line"].removesuffix("\r")
        fields = line.split("\t")
        if m := re.match("#SRGDESC=([^,]*),(.*)", line):
            names.setdefault(r["file_name"], (int(m[1]), m[2].strip()))
        try:
            good = not line.startswith("#") and len(fields) in (5, 8) and [int(fields[i]) for i in (0, 2, 3)] and [float(f) for f in fields[4:5] + fields[6:]]
        except ValueError:
            good = False
        rows[r["file_name"]] += bool(good)
    found = {r["path"]: r for r in files.surrogate_manifest(spark, folder).collect()}
    assert {k: r["n_rows"] for k, r in found.items()} == dict(rows)
    assert {k: (r["code"], r["name"]) for k, r in found.items() if r["code"] is not None} == names


def test_combined_file_holds_all_rows_in_order(spark, folder, tmp_path):
    rows = sorted(files.surrogate_scan(spark, folder).collect(), key=lambda r: (r["domain"], r["code"], r["region_id"], r["col"], r["row"], r["file_name"], r["line_no"]))
    files.export_combined(spark, folder, out_dir=str(tmp_path))
    with open(tmp_path / "ALL_SURROGATES.txt") as f:
        head, *lines = f.read().split("\n")[:-1]
    assert head == "#GRID" and len(lines) == len(rows)
    for line, r in zip(lines, rows):
        code, region, col, row, frac = line.split("\t")[:5]
        assert (int(code), region, int(col), int(row)) == (r["code"], r["region_id"], r["col"], r["row"]) and float(frac) == pytest.approx(r["frac"], abs=1e-10)


def test_block_groups_as_their_own_regions(spark, folder):
    people = defaultdict(float)
    for r in read(spark, folder, "block_groups"):
        n = r["pop2016"]
        if n is not None and not math.isnan(n) and r["geom"] and polygon_area([[[lambert(p) for p in ring] for ring in part] for part in r["geom"]]) > 1e-3:
            people[r["geoid_bg"][:5]] += n
    found = {r["region_id"]: r["denom"] for r in surrogates.polygon_self_weighted(spark, folder).collect()}
    assert found and found.keys() <= people.keys()
    for region, denom in found.items():
        assert denom == pytest.approx(people[region], rel=1e-6)
