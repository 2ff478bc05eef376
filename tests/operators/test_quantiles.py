import numpy as np
import pytest

from lodework.operators.quantiles import box_statistics, summarize_groups
from lodework.sources.readers import create_dataframe

FRACTIONS = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}


@pytest.mark.parametrize("values_per_stretch", [40, 1_000_000])
def test_quantiles_match_numpy(spark, monkeypatch, values_per_stretch):
    monkeypatch.setattr(
        "lodework.operators.quantiles.VALUES_PER_STRETCH", values_per_stretch
    )
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=1000),
        "tied": np.maximum(rng.normal(size=501), 0),
        "one": [4],
        None: [1, 2],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_dataframe(
        spark, [*rows, ("one", None), ("none", None)], "name string, value double"
    )

    summary = {
        row.name: row[1:]
        for row in summarize_groups(df, ["name"], "value", FRACTIONS).collect()
    }

    assert summary.keys() == groups.keys()
    for name, values in groups.items():
        quantiles = np.quantile(values, list(FRACTIONS.values()))
        assert summary[name] == pytest.approx(
            (len(values), np.mean(values), min(values), max(values), *quantiles)
        )


def test_box_statistics(spark):
    df = create_dataframe(
        spark,
        [("a", value) for value in (1.0, 2.0, 3.0, 10.0)],
        "name string, value double",
    )
    stats = box_statistics(df, ["name"], "value", slack=1e-9).first()
    assert (stats.q1, stats.q2, stats.q3) == (1.75, 2.5, 4.75)
    assert (
        stats.low_whisker,
        stats.high_whisker,
        stats.outliers,
        stats.inlier_mean,
    ) == (1, 3, 1, 2)
