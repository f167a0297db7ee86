from __future__ import annotations

import random

import pytest


@pytest.fixture()
def rng():
    return random.Random(5)


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with extra columns
    whose names clash with those that the operators use inside."""
    def make(rows, source="a"):
        rows = [(i, t, "en", source, 0, "x", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                           "id string, count long")
    return make
