"""Quality rules kept in a ledger, in SQL functions alone.

Texts are read once, to store their measurements and one failure bit per rule. Which rules reject a document is then
a matter of policy: a mask that can be changed, compared or taken apart without reading a text again.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from lodework.llm.columns import (
    filter_documents,
    bind_once,
    text_or_empty,
    with_struct_fields,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
NGRAM_SIZE = 3

# Common English terms of abuse. A corpus in other languages needs its own list.
TOXIC_TERMS = (
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

# When each rule fails, given the measurements. A rule's place here is its bit in stored ledgers, so add at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda text: text.n_words < 50,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words > 50 * text.n_words,
    "odd_word_length": lambda text: ~text.word_chars.between(
        3 * text.n_words, 12 * text.n_words
    ),
    "many_symbols": lambda text: 100 * text.n_symbols > 10 * text.n_words,
    "duplicate_lines": lambda text: 100 * text.n_dup_lines > 50 * text.n_lines,
    "few_letters": lambda text: 100 * text.n_letters < 60 * text.word_chars,
    "shouting": lambda text: 100 * text.n_capitals > 30 * text.n_letters,
    "abusive": lambda text: text.n_insults >= 2,
    "unfinished_lines": lambda text: 100 * text.n_finished_lines < 12 * text.n_lines,
}


class QualityPolicy(NamedTuple):
    """The rules that reject a document. A published version is never changed, so that old decisions can be redone."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))


BASE_POLICY = QualityPolicy("v1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "duplicate_lines",
        "few_letters",
        "shouting",
        "abusive",
    ),
)
PROSE_ONLY_POLICY = QualityPolicy("v3", (*STANDARD_POLICY.rules, "unfinished_lines"))
POLICIES = (BASE_POLICY, STANDARD_POLICY, PROSE_ONLY_POLICY)


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def compute_quality_metrics(
    documents: DataFrame, insults: Sequence[str] = TOXIC_TERMS
) -> DataFrame:
    """Replace each whole ``text`` by its measurements and ``failures``, the bits of the rules that it fails.

    Words are separated by ASCII white space, and only lines with a word count. ``n_dup_lines`` are those that equal an
    earlier one; ``n_repeat_words`` lie in a run of three words that occurs twice or more. A null or empty text
    measures 0 throughout and is too short. Each row is judged alone, repeated or not, in time n log n of its words.
    Other columns stay, unless the ledger has one of the same name.
    """

    def with_failures(measured: Column) -> Column:
        bits = (
            when(fails(measured), rule_bit(rule)).otherwise(0)
            for rule, fails in RULES.items()
        )
        return measured.withField("failures", sum(bits, lit(0).cast("bigint")))

    measured = bind_once(
        text_or_empty(), lambda text: _compute_text_metrics(text, insults)
    )
    return with_struct_fields(documents, bind_once(measured, with_failures)).drop(
        "text"
    )


def passes(policy: QualityPolicy) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return col("failures").bitwiseAND(policy.mask) == 0


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add whether each document is ``kept``, and the version of the ``policy`` that says so."""
    return ledger.withColumns({"kept": passes(policy), "policy": lit(policy.version)})


def drop_low_quality(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """The documents that the policy keeps, with all their columns as they were."""
    return filter_documents(
        documents,
        lambda texts: apply_policy(compute_quality_metrics(texts), policy),
        "kept",
    )


def compare_policies(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each ``policy``, the ``kept_documents`` and ``kept_words``; zeros for an empty ledger."""
    rows = [
        struct(
            lit(policy.version).alias("policy"),
            *_conditional_totals("kept", passes(policy)),
        )
        for policy in policies
    ]
    return _aggregate_by_failures(ledger, rows)


def ablate_rules(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """What each ``rule`` does: the documents and words that fail it, and those whose fate it alone decides.

    The ``decided`` ones would come back if an ``enforced`` rule were lifted, or go if another one were enforced.
    """

    def effect(rule: str) -> Column:
        failing = col("failures").bitwiseAND(rule_bit(rule)) != 0
        decided = col("failures").bitwiseAND(policy.mask | rule_bit(rule)) == rule_bit(
            rule
        )
        labels = lit(rule).alias("rule"), lit(rule in policy.rules).alias("enforced")
        return struct(
            *labels,
            *_conditional_totals("failing", failing),
            *_conditional_totals("decided", decided),
        )

    return _aggregate_by_failures(ledger, [effect(rule) for rule in RULES])


def _aggregate_by_failures(ledger: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Aggregates over the few distinct combinations of failures, one struct of them per row of the result."""
    combinations = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    return combinations.agg(array(*rows).alias("rows")).select(inline("rows"))


def _conditional_totals(prefix: str, condition: Column) -> list[Column]:
    return [
        zeroifnull(F.sum(when(condition, col(of)))).alias(f"{prefix}_{of}")
        for of in ("documents", "words")
    ]


def _compute_text_metrics(text: Column, insults: Sequence[str]) -> Column:
    def count(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def figures(words: Column, lines: Column, word_chars: Column) -> Column:
        measured = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count(SYMBOL),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_finished_lines": size(F.filter(lines, _has_terminal_punctuation)),
            "n_repeat_words": bind_once(
                _word_ngrams(words), _count_repeated_ngram_words
            ),
            "n_letters": word_chars - count(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count(r"\p{Lu}"),
            "n_insults": _count_terms(text, insults),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in measured.items())
        )

    def with_words(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
        parts = struct(
            lines.alias("lines"), length(concat_ws("", words)).alias("word_chars")
        )
        return bind_once(
            parts, lambda part: figures(words, part.lines, part.word_chars)
        )

    return bind_once(
        array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""),
        with_words,
    )


def _count_terms(text: Column, terms: Sequence[str]) -> Column:
    """The terms that no letter touches, in any case. A look at its initial spares most words the list."""
    if not terms:
        return lit(0)
    initials = re.escape("".join(sorted({term[0] for term in terms})))
    whole = "|".join(map(re.escape, terms))
    case = "i" if whole.isascii() else "iu"
    pattern = rf"\P{{L}}(?{case}:(?=[{initials}])(?:{whole}))(?!\p{{L}})"
    return regexp_count(concat(lit(" "), text), lit(pattern))


def _has_terminal_punctuation(line: Column) -> Column:
    return right(line, lit(8)).rlike(r"""[.!?…。！？]["'”’»)]*\s*\z""")


def _word_ngrams(words: Column) -> Column:
    """Every run of ``PHRASE_WORDS`` words."""

    def phrase(first: Column, place: Column) -> Column:
        return concat(
            first,
            *(
                part
                for step in range(1, NGRAM_SIZE)
                for part in (lit(" "), words[place + step])
            ),
        )

    return transform(
        F.slice(words, 1, greatest(size(words) - NGRAM_SIZE + 1, lit(0))), phrase
    )


def _count_repeated_ngram_words(phrases: Column) -> Column:
    """Sorting brings equal phrases together. Texts in which all phrases differ are spared it."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (entry.phrase == before.phrase) | (entry.phrase == after.phrase)

        starts = F.filter(ordered, has_twin).start
        places = transform(
            starts, lambda start: array(*(start + step for step in range(NGRAM_SIZE)))
        )
        return size(array_distinct(flatten(places)))

    placed = transform(
        phrases,
        lambda phrase, place: struct(phrase.alias("phrase"), place.alias("start")),
    )
    return when(size(array_distinct(phrases)) == size(phrases), 0).otherwise(
        bind_once(sort_array(placed), covered)
    )
