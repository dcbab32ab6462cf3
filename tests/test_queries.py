"""Tests that compare each built-in query with its reference SQL."""

import inspect
import re
from pathlib import Path

import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql
from tests.running import CLUSTER_LIKE_CONF, QUERIES, start_queries_concurrently

# Approximate queries and models have no exact reference result; test_sketches.py and test_models.py cover them.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_customers",
    "approx_frequent_products",
    "approx_order_value_quantiles",
    "category_from_name",
    "customer_segments",
    "order_anomaly_scores",
    "product_recommendations",
    "repeat_purchase_model",
    "revenue_forecast",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


def assert_matches_reference_sql(name, result, data_dir):
    module_vars = vars(inspect.getmodule(QUERIES[name]))
    if sql_without_timestamp := module_vars.get(f"{name.upper()}_UNSTAMPED_SQL"):
        assert result.column_names[-1] == "ingestion_timestamp"
        assert pa.types.is_timestamp(result["ingestion_timestamp"].type)
        assert result["ingestion_timestamp"].null_count == 0
        assert_matches_sql(
            result.drop_columns("ingestion_timestamp"), sql_without_timestamp, data_dir
        )
    else:
        assert_matches_sql(result, module_vars[f"{name.upper()}_SQL"], data_dir)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_dir):
    yield from start_queries_concurrently(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    spark_conf = CLUSTER_LIKE_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    yield from start_queries_concurrently(request, spark, awkward_dir, spark_conf)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    yield from start_queries_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, small_dir, name):
    assert_matches_reference_sql(name, on_sample_tables(name), small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(
    on_awkward_tables, awkward_dir, name
):
    assert_matches_reference_sql(name, on_awkward_tables(name), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty_tables, empty_dir, name):
    if name in QUERIES_WITHOUT_SQL:
        assert on_empty_tables(name).num_rows == 0
    else:
        assert_matches_reference_sql(name, on_empty_tables(name), empty_dir)


def test_docs_list_every_query_with_its_docstring_summary():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    summaries = {name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()}
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", docs_text, re.MULTILINE))
        == summaries
    )
