import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from lodework.operators.sampling import (
    assign_folds,
    sample_rows,
    train_test_split,
    undersample,
)
from tests.support import assert_same_rows

SAMPLERS = {
    "sample": lambda df, seed: sample_rows(df, 20, "id", seed),
    "undersample": lambda df, seed: undersample(df, col("label") == 0, "id", seed),
    "split": lambda df, seed: train_test_split(df, 0.3, "id", seed),
    "folds": lambda df, seed: assign_folds(df, "label", 10, "id", seed),
}


@pytest.mark.parametrize("sampler", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_only_on_seed(spark, many_partitions, sampler):
    df = spark.range(2000).selectExpr("id", "id % 5 AS label")
    assert_same_rows(sampler(df, 1), sampler(df.orderBy(desc("id")).repartition(3), 1))
    assert not sampler(df, 1).exceptAll(sampler(df, 2)).isEmpty()


@pytest.mark.parametrize("bits", [2, 11])
@pytest.mark.parametrize(
    "rows, test_rows", [(0, 0), (1, 1), (10, 3), (11, 4), (50_000, 15_000)]
)
def test_split_sizes_are_exact(spark, monkeypatch, bits, rows, test_rows):
    monkeypatch.setattr("lodework.operators.sampling.HISTOGRAM_BITS", bits)
    split_df = train_test_split(spark.range(rows), 0.3, "id", seed=1)
    assert tuple(
        split_df.selectExpr("count(*)", "count_if(split = 'test')").first()
    ) == (rows, test_rows)


@pytest.mark.parametrize(
    "positives, negatives", [(8, 3), (3, 8), (5, 5), (0, 4), (7_000, 30_000)]
)
def test_undersample_balances_to_minority_class_size(spark, positives, negatives):
    sampled_ids = (
        undersample(
            spark.range(positives + negatives), col("id") < positives, "id", seed=1
        )
        .toPandas()
        .id
    )
    assert (
        (sampled_ids < positives).sum()
        == (sampled_ids >= positives).sum()
        == min(positives, negatives)
    )


@pytest.mark.parametrize("class_sizes", [(23, 17), (1, 2, 3, 995)])
def test_folds_are_balanced_per_class_and_overall(spark, many_partitions, class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(labels)), "id bigint, label int")
    assignments = assign_folds(df, "label", 10, "id", seed=43).toPandas()
    sizes = pd.crosstab(assignments.fold, assignments.label).assign(
        total=lambda counts: counts.sum(axis=1)
    )
    assert list(sizes.index) == list(range(10))
    assert (sizes.max() - sizes.min() <= 1).all()
