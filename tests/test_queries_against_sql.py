"""Check every registered query with an exact result against its independent SQL equivalent.

A query on small tables leaves most cores idle, so each package's queries are checked concurrently.
"""

from collections import defaultdict

import pytest

from tests.compare import assert_all_match_sql
from tillroll.registry import discover_queries
from tillroll.sql_files import equivalent_sql

QUERIES_WITHOUT_SQL = [
    query for query in discover_queries().values() if not equivalent_sql(query)
]
QUERIES_WITH_SQL = defaultdict(list)
for exact_query in filter(equivalent_sql, discover_queries().values()):
    QUERIES_WITH_SQL[exact_query.__module__].append(exact_query)


@pytest.fixture(params=QUERIES_WITH_SQL)
def queries(request):
    return QUERIES_WITH_SQL[request.param]


def test_queries_match_sql_on_sample_tables(spark, data_dir, queries):
    assert_all_match_sql(spark, queries, data_dir)


def test_queries_match_sql_on_edge_case_tables(spark, any_size, awkward_dir, queries):
    assert_all_match_sql(spark, queries, awkward_dir)


def test_queries_match_sql_without_ansi_mode_and_adaptive_execution(
    spark, configure, awkward_dir, queries
):
    configure(
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"}
    )
    assert_all_match_sql(spark, queries, awkward_dir)


def test_queries_match_sql_on_empty_tables(spark, empty_dir, queries):
    assert_all_match_sql(spark, queries, empty_dir)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_estimates_are_empty_or_zero_on_empty_tables(spark, empty_dir, query):
    rows = [row.asDict() for row in query(spark, empty_dir).collect()]
    assert all(row["level"] == "total" and row["product_estimate"] == 0 for row in rows)
