"""A refreshed surrogate against one computed from the changed layer as a whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridweave.plans import refresh, surrogates
from gridweave.sources.tables import Tables

KEY = ("region_id", "col", "row")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_a_run_over_the_changed_layer(spark, data_dir, tmp_path, scale):
    folder, changed = os.path.join(data_dir, scale), str(tmp_path / "tables")
    t = Tables(spark, folder)
    last, unknown = {}, 0
    for r in sorted(spark.read.parquet(f"{folder}/block_group_changes.parquet").collect(), key=lambda r: r["change_no"]):
        if r["action"].strip().lower() in ("upsert", "delete"):
            last[r["bg_fid"]] = r
        else:
            unknown += 1
    old = spark.read.parquet(f"{folder}/block_groups.parquet")
    new = [tuple(r[c] for c in old.columns) for r in last.values() if r["action"].strip().lower() == "upsert"]
    old.where(~F.col("bg_fid").isin(list(last))).unionByName(spark.createDataFrame(new, old.schema)).write.parquet(f"{changed}/block_groups.parquet")
    for name in ("counties", "grid_specs"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{changed}/{name}.parquet")
    want = {tuple(r[k] for k in KEY): r for r in surrogates.polygon_weighted(spark, changed).collect()}
    out = str(tmp_path / "out")
    rows = refresh.surrogate_refresh(spark, folder, out_dir=out).collect()
    found = {tuple(r[k] for k in KEY): r for r in rows}
    assert len(found) == len(rows) and found.keys() == want.keys()
    for key, r in want.items():
        assert (found[key]["numer"], found[key]["denom"]) == pytest.approx((r["numer"], r["denom"]), rel=1e-9)
    assert {r["refreshed"] for r in rows} == {True, False}
    assert spark.read.parquet(f"{out}/after/quarantine").count() == unknown
    before = {tuple(r[k] for k in KEY): r["frac"] for r in surrogates.polygon_weighted(spark, folder).collect()}
    assert all(before[k] == pytest.approx(r["frac"], rel=1e-9) for k, r in found.items() if not r["refreshed"])


def test_the_last_known_change_counts(spark):
    rows = [(1, 7, " UPSERT ", 1.0), (2, 7, "Delete", None), (3, 7, "merge", 3.0), (5, 8, "upsert", 5.0), (4, 8, "delete", None)]
    last, unknown = refresh.last_changes(spark.createDataFrame(rows, "change_no long, bg_fid long, action string, pop2016 double"), "bg_fid")
    assert {(r["bg_fid"], r["action"], r["pop2016"]) for r in last.collect()} == {(7, "delete", None), (8, "upsert", 5.0)}
    assert [r["change_no"] for r in unknown.collect()] == [3]
