"""Tests that every query with reference SQL returns the same rows as that SQL."""

import sys

import pytest

from tests.compare import assert_same_rows
from tickerlake.queries.catalog import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, inputs, sql, name):
    expected = sql(inputs, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, inputs), expected)
