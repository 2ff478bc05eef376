from pyspark.sql.functions import inline

import corpus_pipeline
from lodework.sources.readers import create_dataframe
from lodework.workspace import stage_as_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def test_each_stage_drops_only_its_target_rows(spark):
    clean_rows = [
        (i, generate_text(200, i, lang), lang)
        for i, lang in enumerate(["north", "south"] * 10)
    ]
    clean_rows += [
        (20, generate_text(50_000, 20), "north"),
        (21, generate_text(200, 21), None),
        (None, generate_text(200, 22), "north"),
    ]
    low_quality_rows = [
        (100 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(200, 30).upper()])
    ]
    unknown_lang_rows = [(200, generate_text(200, 40, "east"), None)]
    duplicate_rows = [
        clean_rows[0],
        (300, clean_rows[1][1], "south"),
        (301, f"{clean_rows[20][1]} Two more.", "north"),
    ]
    documents_df = create_dataframe(
        spark,
        [*clean_rows, *low_quality_rows, *unknown_lang_rows, *duplicate_rows],
        DOCUMENTS_SCHEMA,
    )
    documents_df = add_conflicting_columns(
        documents_df, "kept", "score", "fingerprint", "row", "start"
    )

    row_counts, input_dtypes = [], documents_df.dtypes
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        documents_df = stage_as_parquet(apply_stage(spark, documents_df, "unused"))
        row_counts.append(documents_df.count())
        assert documents_df.dtypes == input_dtypes
    assert row_counts == [
        len(clean_rows + unknown_lang_rows + duplicate_rows),
        len(clean_rows + duplicate_rows),
        len(clean_rows),
    ]
    assert {row[:3] for row in documents_df.collect()} == set(clean_rows)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, "unused").select(
        inline("pieces")
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == {
        doc_id for doc_id, _, _ in clean_rows
    }


def test_packs_most_documents_without_duplicates(spark, small_data):
    documents_df = spark.read.parquet(f"{small_data}/documents.parquet")
    first_pieces_df = (
        corpus_pipeline.run(spark, small_data)
        .select(inline("pieces"))
        .filter("start = 0")
    )
    texts = [row.text for row in first_pieces_df.join(documents_df, "doc_id").collect()]
    assert len(texts) == len(set(texts)) > documents_df.count() / 2


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
