"""Tests comparing queries with their reference SQL."""

import pytest

from quakehouse import plain_sql
from quakehouse.reports import discover_dataset_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_dataset_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]

# These reports return one row per assertion or run, even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {"gated_run": 15 + 6, "catchup_runs": 10}


@pytest.mark.parametrize(
    "name",
    [
        "quality_summary",
        "check_custom",
        "raw_upsert",
        "depths_sorted",
        "decluster_catalog",
    ],
)
def test_query_matches_sql_on_extreme_values(spark, extreme_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, extreme_dir), plain_sql.statement(name), extreme_dir
    )
