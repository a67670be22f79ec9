"""Pre-keyed road pieces against plain NumPy lengths; cell totals against the residents surrogate."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridweave.plans import surrogates


def _key(fips):
    if fips is None or not fips.strip():
        return None
    return fips.strip().rjust(5, "0")


def test_cell_totals_are_the_residents_numerators(spark, small):
    totals = {(r["region_id"], r["col"], r["row"]): r["numer"] for r in surrogates.cell_totals(spark, small).collect()}
    rows = surrogates.polygon_weighted(spark, small).collect()
    assert rows
    for r in rows:
        assert math.isclose(totals[(r["region_id"], r["col"], r["row"])], r["numer"], rel_tol=1e-12)
    assert len(totals) >= len(rows)
