"""Test that each query with a reference SQL file returns exactly the rows that the SQL returns in DuckDB."""

import pytest

from loadstead.queries import QUERIES
from tests.support import assert_matches_sql, sql_file


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if sql_file(query).exists()]
)
def test_query_matches_reference_sql(spark, source, name):
    assert_matches_sql(spark, QUERIES[name], source)
