import re

import pytest
from hypothesis import given, settings, strategies

from lodework.llm import queries, sql
from lodework.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    TermMatcher,
    TermBlocklist,
    classify_urls,
)
from lodework.sources.readers import create_dataframe
from tests.llm.corpus import get_physical_plan, add_conflicting_columns
from tests.support import assert_same_rows, run_sql

# All URLs in this module are synthetic test data.
TERM_MATCH_CASES = {
    "https://a.test/PORN/1": BLOCK,
    "https://a.test/?q=%78xx": BLOCK,
    "https://xxx69.test": BLOCK,
    "https://casino-bonus.test/": BLOCK,
    "no scheme, cheap pills": BLOCK,
    "https://a.test/" + "long/" * 50_000 + "viagra": BLOCK,
    "https://casino.test/casino/casino": ALLOW,
    "https://free-farm.test/": ALLOW,
    "https://sussex.test/specialist/alphabet": ALLOW,
    "https://a.test/pornéia": ALLOW,
    "": ALLOW,
    None: ALLOW,
}
RULE_MATCH_CASES = {
    "HTTP://WWW.Example.NET/en/xxx?a#b": (
        "www.example.net",
        "/en/xxx",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net?x=/en/": ("example.net", "", None, ALLOW),
    "http://planet/de/": ("planet", "/de/", None, ALLOW),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
    "x://É.example.com/de/://b\n/c#": (
        "É.example.com",
        "/de/://b\n/c",
        "example.com/de/",
        BLOCK,
    ),
    "example.net/de/": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls):
    return create_dataframe(spark, [(url,) for url in urls], "url string")


def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(spark):
    assert (
        dict(
            classify_urls(make_pages_df(spark, TERM_MATCH_CASES))
            .select("url", "verdict")
            .collect()
        )
        == TERM_MATCH_CASES
    )


def test_longest_matching_rule_overrides_term_matches(spark):
    rows = classify_urls(
        make_pages_df(spark, RULE_MATCH_CASES), queries.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == RULE_MATCH_CASES


@pytest.mark.parametrize("order", [1, -1])
def test_first_rule_takes_precedence_on_equal_length(spark, order):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/ab")][::order]
    assert (
        classify_urls(make_pages_df(spark, ["http://a.test/ab"]), rules).first().verdict
        == rules[0].verdict
    )


@settings(database=None)
@given(strategies.text("ab-1é", max_size=20))
def test_term_counts_match_per_term_regex_search(url):
    terms = ("a", "ab", "aba", "b-a")
    counts = TermMatcher(TermBlocklist(terms, {})).count_terms(url)
    assert all(
        counts[term] == len(re.findall(f"(?<![abé])(?={term}(?![abé]))", url))
        for term in terms
    )


def test_handles_duplicates_column_conflicts_empty_blocklist_and_empty_input(spark):
    pages_df = add_conflicting_columns(
        make_pages_df(spark, ["http://xxx.test"] * 2), "Verdict", "hits"
    )
    classified_df = classify_urls(pages_df)
    assert [
        (row.verdict, row.hits, row["odd.name"]) for row in classified_df.collect()
    ] == [(BLOCK, "mine", "mine")] * 2
    assert (
        classify_urls(pages_df, vocabulary=TermBlocklist((), {})).first().verdict
        == ALLOW
    )
    assert classify_urls(make_pages_df(spark, [])).collect() == []


def test_url_verdicts_query_matches_sql_without_reading_html_or_shuffling(spark, data):
    verdicts_df = queries.url_verdicts(spark, data)
    expected = run_sql(data, sql.URL_PARTS_AND_RULES)
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    assert "html" not in get_physical_plan(
        verdicts_df
    ) and "Exchange" not in get_physical_plan(verdicts_df)
