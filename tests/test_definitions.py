"""Check that every query with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from pricetide.definitions import get_sql_definition
from pricetide.reports import discover_queries
from tests.support import assert_matches_definition, get_dataset_path

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]

# These two queries raise on an empty directory because it is not a valid lake.
QUERIES_REQUIRING_LAKE = {"delta_scan", "delta_to_csv"}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_shared_dataset(spark, name):
    assert_matches_definition(spark, QUERIES[name], get_dataset_path("sf0.001"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_data, name):
    assert_matches_definition(spark, QUERIES[name], awkward_data)
