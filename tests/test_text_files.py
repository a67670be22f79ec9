"""Text files written by Spark: one file per name, lines in order, existing output refused."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridweave.plans import files
from gridweave.sources import text as X


def _lines(spark, n):
    # Three files with awkward names; rows arrive in a random order.
    ids = spark.range(n).select((F.col("id") % 3).cast("string").alias("k"), F.col("id"))
    return (ids.select(F.concat(F.lit("USA_"), "k", F.lit(" a%b.txt")).alias("file_name"),
                       (F.floor(F.col("id") / 3) + 1).cast("int").alias("line_no"))
            .withColumn("line", F.concat(F.lit("row\t"), F.col("line_no").cast("string")))
            .orderBy(F.rand(11)))


def test_files_keep_line_order(spark):
    out = tempfile.mkdtemp(prefix="gridweave-text-")
    paths = X.write_text_files(_lines(spark, 30001), out)
    assert sorted(os.path.basename(p) for p in paths) == ["USA_0 a%b.txt", "USA_1 a%b.txt", "USA_2 a%b.txt"]
    sizes = []
    for p in paths:
        with open(p) as f:
            got = f.read().splitlines()
        assert got == [f"row\t{i}" for i in range(1, len(got) + 1)]
        sizes.append(len(got))
    assert sum(sizes) == 30001
    assert not [e for e in os.listdir(out) if e.startswith("_staging")]


def test_existing_output_is_refused_unless_overwriting(spark):
    out = tempfile.mkdtemp(prefix="gridweave-text-")
    X.write_text_files(_lines(spark, 30), out)
    with pytest.raises(FileExistsError):
        X.write_text_files(_lines(spark, 30), out)
    X.write_text_files(_lines(spark, 60), out, overwrite=True)
    with open(os.path.join(out, "USA_0 a%b.txt")) as f:
        assert len(f.read().splitlines()) == 20


def test_surrogate_export_file_matches_its_lines(spark, small):
    out = tempfile.mkdtemp(prefix="gridweave-text-")
    lines = files.surrogate_export(spark, small, out_dir=out)
    want = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        want.setdefault(r["file_name"], []).append(r["line"])
    assert want
    for name, rows in want.items():
        with open(os.path.join(out, name)) as f:
            assert f.read().splitlines() == rows
        assert rows[0] == "#GRID"
