import random

import pytest

from lodework.llm import queries, sql
from lodework.llm.quality_rules import (
    BASE_POLICY,
    POLICIES,
    RULES,
    STANDARD_POLICY,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    drop_low_quality,
    rule_bit,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_pandas, run_sql

CLEAN_TEXT = generate_text(120, 1)
# Each text is constructed to fail exactly one rule, named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 1),
    "repeated_phrases": f"{generate_text(40, 1)} {generate_text(40, 1)}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "xxxxxxxxxx "),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "duplicate_lines": " ".join(CLEAN_TEXT.split()) + "\nMore." * 4,
    "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
    "shouting": CLEAN_TEXT.upper(),
    "abusive": f"Stupid idiot! {CLEAN_TEXT}",
    "unfinished_lines": CLEAN_TEXT.replace(".", ""),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return compute_quality_metrics(
        make_documents_df(
            spark,
            [
                *LOW_QUALITY_TEXTS.values(),
                CLEAN_TEXT,
                f"Idiotic stupidity. {CLEAN_TEXT}",
                "LOUD ###",
                None,
            ],
        )
    )


def test_each_rule_sets_its_own_bit(ledger):
    failure_masks = [row.failures for row in ledger.orderBy("doc_id").collect()]
    assert failure_masks[:-2] == [*map(rule_bit, RULES), 0, 0]
    assert failure_masks[-1] == rule_bit("too_short")


def test_abusive_terms_are_configurable(spark):
    documents_df = make_documents_df(spark, ["Stupid b.h, B.H bah Ésel"])
    assert [
        compute_quality_metrics(documents_df, terms).first().n_insults
        for terms in (["b.h"], ["ésel"], [])
    ] == [2, 1, 0]


def test_published_policy_masks_are_stable():
    assert [(policy.version, policy.mask) for policy in POLICIES] == [
        ("v1", 0b11),
        ("v2", 0xFF),
        ("v3", 0x1FF),
    ]


def test_policies_are_compared_using_precomputed_metrics(ledger):
    assert [row.kept_documents for row in compare_policies(ledger).collect()] == [
        9,
        3,
        2,
    ]
    assert (
        apply_policy(ledger, BASE_POLICY).where("kept AND policy = 'v1'").count() == 9
    )


def test_ablation_matches_toggling_each_rule(ledger):
    metric_rows = ledger.collect()

    def count_kept_words(rules: set[str]) -> int:
        return sum(
            row.n_words
            for row in metric_rows
            if not row.failures & QualityPolicy("trial", tuple(rules)).mask
        )

    ablations = ablate_rules(ledger).collect()
    enabled_rules = set(STANDARD_POLICY.rules)
    assert [ablation.rule for ablation in ablations] == list(RULES)
    for ablation in ablations:
        assert ablation.decided_words == abs(
            count_kept_words(enabled_rules ^ {ablation.rule})
            - count_kept_words(enabled_rules)
        )
        assert ablation.failing_documents == sum(
            bool(row.failures & rule_bit(ablation.rule)) for row in metric_rows
        )


def test_metrics_match_reference_sql(spark, data, tmp_path):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "\n", "#"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    boundary_texts = generate_text(50, 1), " ".join(
        map(str, [*range(15), *range(100, 130), *range(15)])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        generate_text(150_000, 2),
        "again " * 150_000,
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (data, str(tmp_path)):
        expected = run_sql(folder, sql.BASE_QUALITY_MEASUREMENTS)
        assert_same_rows(
            queries.quality_verdicts(spark, folder).select(expected.column_names),
            expected,
        )


def test_filter_decisions_agree_with_labels(spark, data):
    labelled_documents = read_pandas(data, "labels").merge(
        read_pandas(data, "documents")
    )
    results = queries.quality_verdicts(spark, data).toPandas().merge(labelled_documents)
    assert not results[results.base_failed].kept.any()
    assert (
        results[
            (results.quality == 1) & (results.toxic == 0) & ~results.base_failed
        ].kept.mean()
        > 0.99
    )
    assert results[results.quality == 0].kept.mean() < 0.05
    assert results[(results.toxic == 1) & (results.lang == "en")].kept.mean() < 0.05


def test_filter_preserves_columns_in_single_pass_without_udf_or_shuffle(spark):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, [CLEAN_TEXT, None, CLEAN_TEXT]),
        "kept",
        "failures",
        "n_words",
        "row",
    )
    filtered_df = drop_low_quality(documents_df)
    plan = get_physical_plan(filtered_df)
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("sort_array") == 1
    )
    assert filtered_df.collect() == documents_df.where("doc_id != 1").collect()
    assert compute_quality_metrics(documents_df).first().n_words == 120


def test_handles_empty_input(spark):
    metrics_df = compute_quality_metrics(make_documents_df(spark, []))
    assert apply_policy(metrics_df).collect() == []
    assert [row.failing_documents for row in ablate_rules(metrics_df).collect()] == [
        0
    ] * len(RULES)
