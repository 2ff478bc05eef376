from itertools import product

import pytest

from lodework.llm import queries
from lodework.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from lodework.sources.readers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_pandas

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(80, i, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 10 + ["south"])
    ]
    return create_dataframe(
        spark,
        [
            *rows,
            (100, "unlabelled", None),
            (None, None, "south"),
            (102, "123", "digits"),
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled)


def predict_languages(spark, texts, dictionaries):
    rows = (
        identify_languages(make_documents_df(spark, texts), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score, row.accepted) for row in rows]


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    labelled, dictionaries
):
    assert list(dictionaries) == ["south", "east", "north"]
    small_dictionaries = train_dictionaries(
        labelled.repartition(5), dictionary_bytes=100
    )
    assert all(
        80 < len(small_dictionaries[lang]) <= 100
        and dictionaries[lang].endswith(small_dictionaries[lang])
        for lang in dictionaries
    )


def test_identifies_short_and_very_long_texts(spark, dictionaries):
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (6, 60_000)]
    predictions = predict_languages(
        spark,
        [generate_text(num_words, 99, lang).upper() for lang, num_words in cases],
        dictionaries,
    )
    assert [(lang, accepted) for lang, _, accepted in predictions] == [
        (lang, True) for lang, _ in cases
    ]


def test_prediction_uses_full_text(spark, dictionaries):
    assert (
        predict_languages(
            spark,
            [generate_text(2000, 1, "north") + generate_text(9000, 2, "east")],
            dictionaries,
        )[0][0]
        == "east"
    )


def test_tie_predicts_first_language_but_is_rejected(spark, dictionaries):
    identical_dictionaries = {"b": dictionaries["north"], "a": dictionaries["north"]}
    assert predict_languages(spark, [generate_text(50, 1)], identical_dictionaries) == [
        ("b", 0, False)
    ]
    assert not predict_languages(spark, ["漢字だけの文章です"], dictionaries)[0][2]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    texts = [*EDGE_CASE_TEXTS, "\u0301"]
    for text, (lang, score, accepted) in zip(
        texts, predict_languages(spark, texts, dictionaries), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in dictionaries and 0 <= score <= 1
        else:
            assert (lang, score, accepted) == ("und", 0, False)


def test_handles_empty_input_and_zero_or_one_language(spark, dictionaries):
    assert train_dictionaries(create_dataframe(spark, [], LABELLED_SCHEMA)) == {}
    assert predict_languages(spark, ["word"], {}) == [("und", 0, False)]
    assert predict_languages(spark, ["word"], {"only": b"a "}) == [("only", 1, True)]
    assert predict_languages(spark, [], dictionaries) == []


def test_filter_preserves_columns_and_evaluates_udf_once(spark, dictionaries):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, [generate_text(50, 1), None]),
        "score",
        "accepted",
        "row",
    )
    filtered_df = drop_unidentified(documents_df, dictionaries)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == documents_df.where("doc_id = 0").collect()


def test_held_out_accuracy(spark, data):
    predictions = (
        queries.document_languages(spark, data)
        .toPandas()
        .merge(read_pandas(data, "documents"))
    )
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.accepted.mean() > 0.97


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_duplicate_ids_are_sampled_independently(spark, doc_id):
    rows = [
        (doc_id, "".join(letters), "north")
        for letters in product("abcdefghij", repeat=3)
    ]
    labelled_df = create_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    assert (
        25
        < len(train_dictionaries(labelled_df, sample_documents=50)["north"].split())
        < 100
    )
