"""Tests for the corpus queries that cannot be expressed in SQL."""

import threading
import time

import numpy as np
import pytest
from lodework.operators.sketches import heavy_hitters
from lodework.plans.abstracts import queries, sql
from tests.support import run_sql


def get_expected_vocabulary(data_dir: str) -> dict[str, int]:
    columns = run_sql(data_dir, sql.ABSTRACTS_VOCABULARY).sort_by("word_no").to_pydict()
    return dict(zip(columns["word"], columns["word_count"]))


def get_expected_documents(data_dir: str) -> list[list[str]]:
    return run_sql(data_dir, sql.ABSTRACTS_PREPARE)["tokens"].to_pylist()


def inputs(data_dir: str) -> list[str]:
    return [
        f"{data_dir}/{table}.parquet"
        for table in ("abstracts", "stop_words", "noun_lemmas")
    ]


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(200_000, numPartitions=70).selectExpr(
        "CASE WHEN id < 70000 THEN 'hot' WHEN id % 13 = 0 THEN 'on the limit' "
        "WHEN id % 26 = 1 THEN 'below' ELSE string(id) END AS value"
    )
    estimated_counts = {
        row.value: row.estimated_count
        for row in heavy_hitters(values_df, "value", 0.05, 0.02).collect()
    }
    assert estimated_counts == pytest.approx(
        {"hot": 70_000, "on the limit": 10_000}, abs=4_000
    )
