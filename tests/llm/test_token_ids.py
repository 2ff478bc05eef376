import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from tokenizers import Tokenizer

from lodework.llm.token_ids import TextEncoder
from lodework.llm.workers import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_library(request):
    tokenizer_json = read_tokenizer(request.param)
    return TextEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(database=None, deadline=None, max_examples=500)
@given(
    strategies.lists(
        strategies.text() | strategies.text("aAJ's.,1 \n\x0b\x1c\x00\u0301\u030cΣ"),
        min_size=1,
    )
)
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_encode_matches_reference_tokenizer_on_arbitrary_text(
    encoder_and_library, texts
):
    encoder, reference_tokenizer = encoder_and_library
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    [encoded] = encoder.encode([batch], end_id=7)
    actual = [
        ids.tolist() for ids in np.split(encoded.ids, encoded.lengths.cumsum()[:-1])
    ]
    assert actual == [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
