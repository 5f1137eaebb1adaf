"""Check that corpus queries with a SQL equivalent match DuckDB's results."""

import pytest

from tallywell.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_duckdb_query

SQL_BY_QUERY = {
    queries.warc_bundles: queries_sql.ARCHIVED_PAGES,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_REPEATED_RUNS,
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_tables, query):
    assert_same_rows(
        query(spark, medium_tables),
        run_duckdb_query(medium_tables, SQL_BY_QUERY[query]),
    )
