"""Fixtures for the corpus operators' tests."""

import pytest


@pytest.fixture
def texts(spark):
    """A function from (id, text) pairs to documents with extra, clashing columns."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, None, "s", "mine", 0.5) for i, t in rows],
            "doc_id long, text string, lang string, source string, component_id string, score double")
    return make
