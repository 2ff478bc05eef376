"""URL filtering with a weighted term blocklist and host/path rules that override it."""

import string
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from lodework.llm.columns import bind_once, text_or_empty, with_struct_fields
from lodework.llm.workers import to_python_list

ALLOW, BLOCK = "allow", "block"

# Terms from adult, pharmacy and piracy sites that rarely appear in benign URLs.
STRICT_TERMS = (
    "camgirl",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are benign on their own. Strong signals have weight 1 and common words have weight 0.5.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "ads",
            "bet",
            "bets",
            "betting",
            "casino",
            "escort",
            "jackpot",
            "lottery",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "nude",
            "payday",
            "pills",
            "poker",
            "replica",
            "sex",
            "slots",
            "spam",
            "torrent",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "bonus",
            "buy",
            "cheap",
            "click",
            "farm",
            "free",
            "hot",
            "loans",
            "track",
            "win",
            "x",
        ),
        0.5,
    ),
}

_HITS_SCHEMA = (
    "strict_hits int, soft_terms int, soft_weight double, terms array<string>"
)


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase ``host`` and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Lowercase terms. A URL is blocked by any strict term, or by distinct soft terms that meet both thresholds."""

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` from the longest matching rule, falling back to the term blocklist.

    Also adds ``host``, ``path``, the matching ``rule``, ``strict_hits``, the number of distinct ``soft_terms``, their
    ``soft_weight`` and all matched ``terms``, overwriting existing columns with those names. Terms are matched against
    the full lowercased, percent-decoded URL in a single Aho-Corasick pass. Matches adjacent to a letter are ignored,
    so 'sussex' does not match 'sex'.

    Rows are classified independently, regardless of length or duplicates, with no shuffle. A URL that is null or lacks
    '://' gets an empty host and path; null and empty URLs are allowed. Ties between equally long rules go to the first
    listed. The rules compile to a single expression, which scales to a few hundred rules.
    """

    @arrow_udf(_HITS_SCHEMA)
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(vocabulary)
        return map(matcher.tally, batches)

    def build_result(parsed: Column) -> Column:
        hits = parsed.hits
        rule = _longest_matching_rule(parsed.host, parsed.path, rules)
        meets_soft_thresholds = (hits.soft_terms >= vocabulary.min_soft_terms) & (
            hits.soft_weight >= vocabulary.min_soft_weight
        )
        term_verdict = when(
            (hits.strict_hits > 0) | meets_soft_thresholds, BLOCK
        ).otherwise(ALLOW)
        return struct(
            parsed.host.alias("host"),
            parsed.path.alias("path"),
            rule["name"].alias("rule"),
            coalesce(rule["verdict"], term_verdict).alias("verdict"),
            *(
                hits[name].alias(name)
                for name in ("strict_hits", "soft_terms", "soft_weight", "terms")
            ),
        )

    url = text_or_empty("url")
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = struct(
        lower_host.alias("host"), path.alias("path"), match_terms(url).alias("hits")
    )
    return with_struct_fields(df, bind_once(parsed, build_result))


class TermMatcher:
    """Matches blocklist terms in URLs."""

    def __init__(self, vocabulary: TermBlocklist):
        self._strict = frozenset(vocabulary.strict)
        self._soft = vocabulary.soft
        self._automaton = ahocorasick.Automaton()
        for term in (*self._strict, *self._soft):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def count_terms(self, url: str) -> Counter[str]:
        """Count the occurrences of each term in the URL, ignoring matches adjacent to a letter."""
        padded = f" {unquote(url).lower()} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        return Counter(
            term
            for end, term in matches
            if not padded[end - len(term)].isalpha() and not padded[end + 1].isalpha()
        )

    def tally(self, urls: pa.Array) -> pa.StructArray:
        counts = [self.count_terms(url) for url in to_python_list(urls)]
        weights = [
            [self._soft[term] for term in hits if term in self._soft] for hits in counts
        ]
        columns = {
            "strict_hits": pa.array(
                [
                    sum(hits[term] for term in self._strict & set(hits))
                    for hits in counts
                ],
                "i4",
            ),
            "soft_terms": pa.array(map(len, weights), pa.int32()),
            "soft_weight": pa.array(map(sum, weights), pa.float64()),
            "terms": pa.array(map(sorted, counts), pa.list_(pa.string())),
        }
        return pa.record_batch(columns).to_struct_array()


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
