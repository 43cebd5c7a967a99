"""Compare corpus queries with their reference SQL, where a SQL equivalent exists."""

import duckdb
import pytest

from playledger.llm import queries
from playledger.plain_sql import build_plain_sql
from tests.llm.corpora import SCHEMAS
from tests.support import rows

QUERIES_WITH_SQL = [
    "url_verdicts",
    "benchmark_contamination",
    "substring_dedup",
    "near_duplicates",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_data, name):
    result_df = getattr(queries, name)(spark, medium_data)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        expected = connection.sql(build_plain_sql(name))
        assert (result_df.columns, rows(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
