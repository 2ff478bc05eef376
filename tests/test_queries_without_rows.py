"""Test that model-based and approximate queries handle empty or all-null tables."""

import pytest

from lodework.catalogue import discover_queries
from tests.support import get_reference_sql

QUERIES_REQUIRING_TRAINING = {
    "competition_submission",
    "mlp_class_probabilities",
    "mlp_cross_validation",
    "stream_test_scoring",
}

pytestmark = pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in discover_queries().items()
        if not get_reference_sql(query)
    ],
)


def test_all_null_tables_produce_no_nan(spark, hollow_data, name):
    assert "nan" not in repr(
        [tuple(row) for row in discover_queries()[name](spark, hollow_data).collect()]
    )
