"""Test streaming queries over multiple micro-batches, including restarts and a replayed batch."""

import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lodework.operators.classifier import load_classifier
from lodework.streaming import queries, scoring, sql, survey, vocabulary
from tests.plans.test_contest import predict_nearest_neighbour_labels
from tests.support import assert_same_rows, read_pandas, run_sql


def run_stream_with_restarts(
    table_path: str, input_dir: Path, output_dir: Path, start_stream
) -> None:
    """Split the table's rows randomly into three input files and run the stream after writing each one."""
    table = pq.read_table(table_path)
    input_dir.mkdir()
    for batch_no, row_indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(table)), 3)
    ):
        pq.write_table(table.take(row_indices), input_dir / f"{batch_no}.parquet")
        start_stream().awaitTermination()
        if batch_no == 1:
            # Simulate a crash after the batch is written but before it is committed to the checkpoint.
            commit_files = list(output_dir.glob("*/_checkpoint/commits/*1*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()


@pytest.fixture
def folders(tmp_path) -> tuple[Path, Path]:
    return tmp_path / "arrivals.parquet", tmp_path / "output"


def run_survey_stream(
    spark, data_dir: str, folders: tuple[Path, Path], start_stream, *lookup_tables: str
) -> str:
    input_dir, output_dir = map(str, folders)
    lookup_paths = [f"{data_dir}/{table}.parquet" for table in lookup_tables]
    responses_path = f"{data_dir}/survey_responses.parquet"
    run_stream_with_restarts(
        responses_path,
        *folders,
        partial(start_stream, spark, input_dir, *lookup_paths, output_dir),
    )
    return output_dir


def test_each_response_is_stored_or_quarantined_exactly_once(
    spark, awkward_data, folders
):
    output_dir = run_survey_stream(
        spark, awkward_data, folders, survey.start_pay_ingest, "conversion_rates"
    )
    stored = survey.read_stored_responses(spark, output_dir)
    quarantined = survey.read_stored_responses(spark, output_dir, "no_rate")
    assert_same_rows(stored, run_sql(awkward_data, sql.STREAM_SURVEY_PAY_INGEST))
    ids = stored.union(quarantined).toArrow()["response_id"].to_pylist()
    assert sorted(ids) == sorted(
        set(read_pandas(awkward_data, "survey_responses").response_id)
    )


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_gender_split(spark, awkward_data, folders, monkeypatch, snapshot_every):
    monkeypatch.setattr("lodework.streaming.tables.SNAPSHOT_EVERY", snapshot_every)
    output_dir = run_survey_stream(
        spark, awkward_data, folders, survey.start_gender_split
    )
    assert_same_rows(
        survey.read_current_gender_split(spark, output_dir),
        run_sql(awkward_data, sql.STREAM_GENDER_SPLIT_UPSERT),
    )


def test_running_stream_picks_up_new_files(spark, small_data, tmp_path):
    responses = pq.read_table(f"{small_data}/survey_responses.parquet")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    stream = survey.start_gender_split(
        spark, str(input_dir), str(tmp_path), every="100 milliseconds"
    )
    try:
        for batch_no, batch in enumerate((responses[:300], responses[300:])):
            pq.write_table(batch, tmp_path / "upload")
            (tmp_path / "upload").rename(input_dir / f"{batch_no}.parquet")
            # The first call can return after a directory listing that started before the file existed.
            stream.processAllAvailable()
            stream.processAllAvailable()
    finally:
        stream.stop()
    expected = run_sql(small_data, sql.STREAM_GENDER_SPLIT_UPSERT)
    assert_same_rows(survey.read_current_gender_split(spark, str(tmp_path)), expected)


def test_daily_pay_uses_utc_days_regardless_of_session_time_zone(
    spark, awkward_data, folders, settings
):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    output_dir = run_survey_stream(
        spark, awkward_data, folders, survey.start_daily_pay, "conversion_rates"
    )
    assert_same_rows(
        survey.read_current_daily_pay(spark, output_dir),
        run_sql(awkward_data, sql.STREAM_DAILY_PAY),
    )


def test_vocabulary(spark, small_data, folders, monkeypatch):
    monkeypatch.setattr("lodework.streaming.tables.SNAPSHOT_EVERY", 1)
    input_dir, output_dir = map(str, folders)
    lookup_paths = (
        f"{small_data}/stop_words.parquet",
        f"{small_data}/noun_lemmas.parquet",
    )
    start_stream = partial(
        vocabulary.start_word_counts, spark, input_dir, *lookup_paths, output_dir
    )
    run_stream_with_restarts(f"{small_data}/abstracts.parquet", *folders, start_stream)
    assert_same_rows(
        vocabulary.read_current_vocabulary(spark, output_dir),
        run_sql(small_data, sql.STREAM_VOCABULARY),
    )


def test_scoring_reuses_initial_model_across_restarts(
    spark, small_data, awkward_data, folders
):
    input_dir, output_dir = map(str, folders)
    train_paths = (
        f"{data_dir}/train_samples.parquet"
        for data_dir in (awkward_data, small_data, small_data)
    )
    test_path = f"{awkward_data}/test_samples.parquet"
    run_stream_with_restarts(
        test_path,
        *folders,
        lambda: scoring.start_scoring(spark, next(train_paths), input_dir, output_dir),
    )

    classifier = load_classifier(spark, output_dir)
    assert list(classifier.labels) == [-2, 7, 100]
    batch_predictions = classifier.transform(spark.read.parquet(test_path)).select(
        "sample_id", "prediction"
    )
    assert_same_rows(scoring.read_predictions(spark, output_dir), batch_predictions)


def test_streaming_predictions_agree_with_nearest_neighbour_baseline(spark, data):
    predictions = (
        queries.stream_test_scoring(spark, data)
        .toPandas()
        .set_index("sample_id")
        .prediction
    )
    assert (
        predictions.sort_index() == predict_nearest_neighbour_labels(data).sort_index()
    ).mean() > 0.85


@pytest.mark.parametrize("column", ["response_id", "age", "country", "submitted_at"])
def test_ingest_fails_on_missing_required_column(spark, small_data, folders, column):
    input_dir, output_dir = folders
    input_dir.mkdir()
    responses = pq.read_table(f"{small_data}/survey_responses.parquet")
    pq.write_table(responses.drop_columns("remarks"), input_dir / "enough.parquet")
    pq.write_table(responses.drop_columns(column), input_dir / "lacking.parquet")
    with pytest.raises(
        StreamingQueryException,
        match=f"lacking.parquet lacks the survey_responses column {column}",
    ):
        rates_path = f"{small_data}/conversion_rates.parquet"
        survey.start_pay_ingest(
            spark, str(input_dir), rates_path, str(output_dir)
        ).awaitTermination()


def test_scoring_fails_on_missing_feature_column(spark, small_data, folders):
    input_path, output_dir = map(str, folders)
    pq.write_table(
        pq.read_table(f"{small_data}/test_samples.parquet").drop_columns("f07"),
        input_path,
    )
    with pytest.raises(StreamingQueryException, match="column f07"):
        scoring.start_scoring(
            spark, f"{small_data}/train_samples.parquet", input_path, output_dir
        ).awaitTermination()


def test_ingest_keys_state_by_id_and_hides_uncommitted_batches(
    spark, small_data, tmp_path
):
    input_paths = (
        f"{small_data}/survey_responses.parquet",
        f"{small_data}/conversion_rates.parquet",
    )
    survey.start_pay_ingest(spark, *input_paths, str(tmp_path)).awaitTermination()
    state = spark.read.format("statestore").load(
        str(tmp_path / "responses/_checkpoint")
    )
    assert state.select("key.*").columns == ["response_id"]

    committed_file = next((tmp_path / "responses/outcome=converted").glob("*.parquet"))
    shutil.copy(committed_file, committed_file.with_name("unfinished.parquet"))
    assert_same_rows(
        survey.read_stored_responses(spark, str(tmp_path)),
        run_sql(small_data, sql.STREAM_SURVEY_PAY_INGEST),
    )


def test_upserted_table_hides_uncommitted_batches(spark, small_data, tmp_path):
    survey.start_gender_split(
        spark, f"{small_data}/survey_responses.parquet", str(tmp_path)
    ).awaitTermination()
    partial_batch = survey.read_current_gender_split(spark, str(tmp_path)).limit(3)
    partial_batch.withColumn("total", partial_batch.total + 1).write.parquet(
        str(tmp_path / "gender_split/batch_no=1")
    )
    expected = run_sql(small_data, sql.STREAM_GENDER_SPLIT_UPSERT)
    assert_same_rows(survey.read_current_gender_split(spark, str(tmp_path)), expected)
