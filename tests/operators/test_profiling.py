import pytest

from lodework.operators.cleaning import (
    deduplicate_with_counts,
    count_duplicates,
    fill_with_mean,
)
from lodework.operators.profiling import histogram
from lodework.sources.readers import create_dataframe
from tests.support import to_sorted_rows


@pytest.mark.parametrize(
    "values, span, counts",
    [
        ([1980, 1990, 1999, 2020], (1980, 2020), [1, 2, 0, 1]),
        ([5, 5], (4.5, 5.5), [0, 0, 2, 0]),
    ],
)
def test_histogram(spark, values, span, counts):
    bins = to_sorted_rows(
        histogram(
            create_dataframe(spark, zip([*values, None]), "value int"), "value", 4
        )
    )
    assert (bins[0][1], bins[-1][2]) == span
    assert [count for *_, count in bins] == counts


def test_fill_with_mean_does_not_round(spark):
    years_df = create_dataframe(spark, [(2000,), (None,), (2001,)], "year int")
    assert to_sorted_rows(fill_with_mean(years_df, ["year"])) == [
        (2000,),
        (2000.5,),
        (2001,),
    ]


def test_deduplication_treats_nulls_as_equal(spark):
    df = create_dataframe(
        spark, [(9, 1, None), (4, 1, None), (5, 2, "x")], "id int, a int, b string"
    )
    assert to_sorted_rows(deduplicate_with_counts(df, "id")) == [
        (4, 1, None, 2),
        (5, 2, "x", 1),
    ]
    assert to_sorted_rows(count_duplicates(df, "id")) == [(3, 1, 2)]
