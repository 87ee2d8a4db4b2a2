"""Each query with reference SQL returns exactly the rows its SQL states, on clean and odd tables."""

from __future__ import annotations

import pytest

from farebox.catalog import jobs
from farebox.plans.sql import reference_sql

from conftest import assert_same_rows, duck, tables_dir

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = tables_dir(folder)
    got = jobs()[name](spark, path)
    assert_same_rows(got, duck(path).sql(SQL[name]))
