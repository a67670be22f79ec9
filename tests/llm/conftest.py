"""Rows made up for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes documents from (doc_id, text) pairs, with more columns of names that the operators use themselves."""
    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, group string, length int, component string"
        return spark.createDataFrame([(i, t, None, None, None if t is None else len(t), "g", 1, "c") for i, t in rows], schema)

    return make
