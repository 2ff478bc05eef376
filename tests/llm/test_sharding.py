import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from lodework.llm import queries
from lodework.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_pandas, to_sorted_rows


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(permutation_counts) == 24 and all(
        420 < count < 580 for count in permutation_counts.values()
    )


def test_shuffle_is_random_and_depends_only_on_seed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lodework.llm.offsets.PARTS_PER_BLOCK", 4)
    records_df = make_documents_df(spark, ["one text in every row"] * 3000)

    def write_and_collect(df, name: str, seed: int) -> list:
        return sorted(
            write_shuffled_shards(
                df, str(tmp_path / name), 7, seed=seed, bucket_bytes=5000
            ).collect()
        )

    rows = write_and_collect(records_df, "first", 1)
    assert (
        rows
        == write_and_collect(records_df.repartition(5), "again", 1)
        != write_and_collect(records_df, "other", 2)
    )
    assert_balanced_and_contiguous(rows, 7)
    correlations = np.corrcoef(
        [(row.doc_id, row.shard, row.slot) for row in rows], rowvar=False
    )
    assert np.abs(correlations[0, 1:]).max() < 0.06
    for file in (tmp_path / "first").glob("shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()


def test_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (1, "twice"),
        (1, "twice"),
        (99, generate_text(100_000, 1)),
    ]
    records_df = add_conflicting_columns(
        make_documents_df_with_ids(spark, rows),
        "shard",
        "slot",
        "bucket",
        "record",
        "count",
    )
    records_df = records_df.withColumn("tags", expr("map('id', array(doc_id))"))
    sharded_df = write_shuffled_shards(
        records_df, str(tmp_path / "shards"), 30, bucket_bytes=100_000
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 30)
    assert to_sorted_rows(sharded_df.drop("shard", "slot")) == to_sorted_rows(
        records_df.drop("shard", "slot")
    )


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert (
        write_shuffled_shards(
            make_documents_df(spark, []), str(tmp_path / "shards"), 3
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(
            make_documents_df(spark, ["a"]), str(tmp_path / "shards"), 3
        )


def test_shuffled_shards_query_round_trips_all_texts(spark, data):
    rows = queries.shuffled_shards(spark, data).collect()
    documents = read_pandas(data, "documents")
    assert_balanced_and_contiguous(rows, 24)
    expected = [
        (len(text.encode()) + 8, zlib.crc32(text.encode())) for text in documents.text
    ]
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == dict(
        zip(documents.doc_id, expected)
    )
