"""Small documents that the tests build."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, id long, n long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with extra columns named like inner ones."""

    def make(rows, source=None):
        return spark.createDataFrame([(i, t, None, source and source(i), 7, None) for i, t in rows], COLUMNS)

    return make
