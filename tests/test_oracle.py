"""Every batch query equals its DuckDB statement on the archived tables."""

import pytest

from compare import assert_same, duck
from folders import data_dir
from fleetlens.plans import queries as q
from fleetlens.plans.duckdb_sql import oracle_queries

CHECKED = sorted(oracle_queries())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_duckdb(spark, name, sf):
    folder = data_dir(sf)
    expected = duck(folder, oracle_queries()[name])
    assert_same(getattr(q, name)(spark, folder), expected)
