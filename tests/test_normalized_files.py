"""Normalized files: every line of every file is there, and each region's fractions over all files add up."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from gridweave.plans import files


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_regions_add_up_over_all_files(spark, data_dir, tmp_path, scale):
    folder = os.path.join(data_dir, scale)
    given = files.surrogate_scan(spark, folder).collect()
    excluded = {r["region_id"].strip() for r in spark.read.parquet(f"{folder}/region_exclusions.parquet").collect()}
    sums = defaultdict(float)
    for r in given:
        sums[r["domain"], r["code"], r["region_id"]] += r["frac"]
    want = []
    for r in given:
        s = sums[r["domain"], r["code"], r["region_id"]]
        scaled = r["region_id"] not in excluded and s != 0 and abs(s - 1) > 0.0005
        want.append((r["file_name"], r["line_no"], r["region_id"], r["frac"] / s if scaled else r["frac"]))
    found = [(r["file_name"], r["line_no"], r["region_id"], r["frac"]) for r in files.normalize_files(spark, folder, out_dir=str(tmp_path)).collect()]
    assert len(found) == len(want)
    for a, b in zip(sorted(found), sorted(want)):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], rel=1e-12)
    assert set(os.listdir(tmp_path)) >= {r["file_name"] for r in given}
