"""Small tables of texts that the tests make up."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` pairs; further columns are null."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], COLUMNS)

    return build
