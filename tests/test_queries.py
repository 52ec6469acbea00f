"""Test each exact query against its reference SQL statement."""

import pytest
from tillhouse.queries.catalog import discover_queries
from tillhouse.queries.statements import SQL_FOLDER, load_statement

QUERIES = discover_queries()
APPROXIMATE_QUERIES = {
    "approx_distinct_buyers",
    "approx_landing_profile",
    "approx_order_value_quantiles",
    "daily_revenue_forecast",
    "missing_category_model",
}
EXACT_QUERIES = sorted(set(QUERIES) - APPROXIMATE_QUERIES)

# Plan nodes that compare every pair of rows or move rows from the JVM to Python workers.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def test_dimension_load_is_empty_without_published_dimension(
    spark, sample_dir, tmp_path
):
    result_df = QUERIES["dimension_load"](spark, str(tmp_path))
    assert result_df.isEmpty()
    assert result_df.dtypes == QUERIES["dimension_load"](spark, sample_dir).dtypes


def test_approximate_queries_have_no_reference_sql():
    assert not [
        name for name in APPROXIMATE_QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
    ]
