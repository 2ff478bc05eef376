"""Tests that the queries handle empty tables and all-null rows."""

import pytest

from lodework.llm import queries
from lodework.sources.readers import create_dataframe

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
ROW_PRESERVING_QUERIES = [
    queries.url_verdicts,
    queries.document_languages,
    queries.piece_round_trips,
    queries.quality_verdicts,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.packed_pieces,
    queries.shuffled_shards,
    queries.stored_token_ids,
]


@pytest.fixture(scope="module", params=[0, 3], ids=["no rows", "rows of nulls"])
def folder_and_rows(spark, request, tmp_path_factory) -> tuple[str, int]:
    folder = tmp_path_factory.mktemp("tables")
    for table_name, schema in TABLE_SCHEMAS.items():
        null_rows = [[None] * len(schema.split(","))] * request.param
        create_dataframe(spark, null_rows, schema).write.parquet(
            f"{folder}/{table_name}.parquet"
        )
    return str(folder), request.param


@pytest.mark.parametrize(
    "query", ROW_PRESERVING_QUERIES, ids=lambda query: query.__name__
)
def test_query_preserves_row_count(spark, folder_and_rows, query):
    folder, num_rows = folder_and_rows
    assert len(query(spark, folder).collect()) == num_rows
