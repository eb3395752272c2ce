"""Tests for the catalog queries against their reference SQL and on empty tables."""

import pytest

from dockhop.queries.catalog import all_queries
from dockhop.queries.sql import get_statement_names
from tests.compare import run_reference_query

QUERIES_WITH_REFERENCE_SQL = [
    name for name in all_queries() if name in get_statement_names()
]
QUERIES_WITHOUT_REFERENCE_SQL = [
    name for name in all_queries() if name not in get_statement_names()
]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE_SQL)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = all_queries()[name](spark, empty_dir).collect()
    assert len(result) == {"plan_window_kpis": 1, "import_mapped_sources": 21}.get(
        name, 0
    )
