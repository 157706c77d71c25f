"""Tests that every deterministic query exactly matches its reference SQL run on DuckDB."""

import pytest

from tests.rough_data import write_datasets
from tests.support import assert_same_rows, run_sql
from txrisk.catalog import QUERIES
from txrisk.specs import load_sql_spec

pytestmark = pytest.mark.slow

QUERIES_WITH_SQL_SPEC = [
    name for name, query in QUERIES.items() if load_sql_spec(query)
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


def assert_matches_sql(spark, name: str, input_dir: str, **options) -> None:
    result = QUERIES[name](spark, input_dir, **options)
    expected = run_sql(load_sql_spec(QUERIES[name]), input_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_on_gateway_data(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_on_dirty_data_with_slicing_salting_and_batching(
    spark, rough_dir, as_if_large, name
):
    supports_batches = "batches" in QUERIES[name].__annotations__
    assert_matches_sql(
        spark, name, rough_dir, **({"batches": 3} if supports_batches else {})
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL_SPEC:
        assert_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
