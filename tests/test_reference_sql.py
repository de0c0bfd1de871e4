"""Every query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib

import pytest

from filinglake.queries import all_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, dataset, query, sql):
    assert_matches_sql(query(spark, dataset), sql, dataset)
