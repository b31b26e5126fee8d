"""Check that every query with an exact, deterministic result matches its reference SQL in DuckDB."""

import pytest

from aircheck.plans import get_query_registry
from tests.compare import assert_tables_equal, run_sql, sql_for

EXACT_QUERIES = {
    name: query for name, query in get_query_registry().items() if sql_for(query)
}


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql(spark, request, name, data):
    query = EXACT_QUERIES[name]
    data_dir = request.getfixturevalue(data)
    expected = run_sql(sql_for(query), data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, data_dir), expected)
