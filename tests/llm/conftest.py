"""Settings for tests of the text operators."""

from __future__ import annotations

import pytest

from quarry.llm.session import prepare


@pytest.fixture(autouse=True)
def prepared(spark):
    return prepare(spark)


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts made up for a test; ids count from 0."""

    def build(texts, extra="x"):
        rows = [(i, t, extra) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string")

    return build
