from lodework.llm.tables import read_corpus_table, repartition_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def test_repartitions_only_when_input_is_a_few_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    make_documents_df(spark, EDGE_CASE_TEXTS).coalesce(1).write.parquet(
        str(tmp_path / "a b%20/documents.parquet")
    )
    documents_df = read_corpus_table(spark, str(tmp_path / "a b%20"), "documents")
    assert repartition_documents(documents_df).rdd.getNumPartitions() == 3
    monkeypatch.setattr("lodework.llm.tables.SMALL_SHARE_BYTES", 10)
    assert repartition_documents(documents_df) is documents_df
