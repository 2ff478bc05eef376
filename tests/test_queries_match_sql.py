"""Test that every query with an exact result returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from lodework.catalogue import discover_queries
from tests.support import assert_same_rows, run_sql, get_reference_sql

# These queries register a view or table under a fixed name, so they must not run on multiple datasets concurrently.
PUBLISHING_QUERIES = (
    "survey_disparity_study",
    "survey_sql_views",
    "gender_median_table",
)

pytestmark = pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if get_reference_sql(query)],
    ids=lambda query: query.__name__,
)


def compare(spark, query, data_dir: str) -> None:
    try:
        assert_same_rows(
            query(spark, data_dir), run_sql(data_dir, get_reference_sql(query))
        )
    except Exception as exc:
        exc.add_note(f"on the tables in {data_dir}")
        raise


def test_query_matches_reference_sql(
    spark, query, data, awkward_data, hollow_data, empty_data
):
    data_dirs = data, awkward_data, hollow_data, empty_data
    with ThreadPoolExecutor(
        1 if query.__name__ in PUBLISHING_QUERIES else len(data_dirs)
    ) as pool:
        list(pool.map(partial(compare, spark, query), data_dirs))
