"""Compare each query with its reference SQL, where one exists."""

import pytest

from playledger.plain_sql import has_plain_sql
from playledger.registry import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    assert_matches_sql(QUERIES[name](spark, folder), folder, name)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_sql_accepts_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
