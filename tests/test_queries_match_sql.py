"""Every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from airwarden.plans.catalog import discover_queries, is_resumable, get_sql_definition
from tests.support import assert_matches_sql, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if get_sql_definition(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_settings(
    spark, awkward_archive, as_if_huge, query
):
    assert run_sql(awkward_archive, get_sql_definition(query)).num_rows > 0
    assert_matches_sql(
        query(spark, awkward_archive), awkward_archive, get_sql_definition(query)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_archive_and_after_resuming_from_checkpoint(
    spark, test_data, tmp_path, query
):
    data_dir = str(test_data / "sf0.001")
    for query_kwargs in [{"work": str(tmp_path)}] * 2 if is_resumable(query) else [{}]:
        assert_matches_sql(
            query(spark, data_dir, **query_kwargs), data_dir, get_sql_definition(query)
        )
