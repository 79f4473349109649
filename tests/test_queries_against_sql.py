"""Check that every query with reference SQL returns the same rows as that SQL."""

import pytest

from ordersieve.catalog import find_query, query_names
from ordersieve.session import settings
from tests.support import assert_same_rows, run_sql, get_reference_sql

pytestmark = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, get_reference_sql(query), id=query.__name__)
        for query in map(find_query, query_names())
        if get_reference_sql(query)
    ],
)


def test_matches_sql_on_generated_tables(spark, test_data, query, sql):
    data_dir = str(test_data / "sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, odd_dir, large_data_paths, query, sql
):
    expected = run_sql(odd_dir, sql)
    assert expected.num_rows > 0
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_rows(query(spark, odd_dir), expected)
