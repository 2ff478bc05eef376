"""DuckDB reference SQL for the exact corpus queries. Each constant is named after the query that it validates."""

from functools import reduce

# ASCII transliterations for characters that stripping accents alone does not handle.
SPELLINGS = {
    **{"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d", "ﬁ": "fi"},
    **{"α": "a", "β": "b", "γ": "g", "μ": "m"},
    **{"±": "+-", "–": "-", "‘": "'", "’": "'", "“": '"', "”": '"'},
}
# Maps regular English plural suffixes to their singular suffixes.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "ies": "y",
    "men": "man",
}


def _replace(text: str, spelling: tuple[str, str]) -> str:
    return f"replace({text}, $${spelling[0]}$$, $${spelling[1]}$$)"


_TRANSLITERATED_TEXT = reduce(
    _replace, SPELLINGS.items(), "lower(coalesce(abstract_text, ''))"
)

ABSTRACTS_NORMALIZE = rf"""
SELECT doc_id, coalesce(array_to_string([
    CASE WHEN unicode(c) < 128 THEN c WHEN unicode(c) BETWEEN 768 AND 879 THEN ''
         WHEN regexp_full_match(strip_accents(c), '[a-z]') THEN strip_accents(c) ELSE ' ' END
    FOR c IN regexp_extract_all({_TRANSLITERATED_TEXT}, '[\x00-\x7f]+|[^\x00-\x7f]')], ''), '') AS plain_text
FROM abstracts
"""

# A word part consists of letters and numbers, which may contain decimal points. Single hyphens join parts into a word.
_WORD_PART_PATTERN = r"(?:[a-z]|[0-9](?:\.?[0-9])*)+"

ABSTRACTS_TOKENIZE = rf"""
SELECT doc_id, regexp_extract_all(plain_text, '{_WORD_PART_PATTERN}(?:-{_WORD_PART_PATTERN})*|[^a-z0-9 \t-\r]+') AS tokens,
       len(tokens)::INT AS token_count
FROM ({ABSTRACTS_NORMALIZE})
"""

_PREPARED_WORDS = f"""
SELECT doc_id, place, coalesce(lemma, token) AS word
FROM (SELECT doc_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM ({ABSTRACTS_TOKENIZE}))
LEFT JOIN (SELECT word_form AS token, first(lemma ORDER BY length(lemma), lemma) AS lemma FROM noun_lemmas GROUP BY 1)
USING (token)
WHERE regexp_matches(token, '[a-z0-9]') AND length(token) > 3 AND token NOT IN (SELECT word FROM stop_words)
"""

ABSTRACTS_PREPARE = f"""
SELECT doc_id, coalesce(list(word ORDER BY place) FILTER (word IS NOT NULL), []) AS tokens,
       count(word)::INT AS token_count
FROM abstracts LEFT JOIN ({_PREPARED_WORDS}) USING (doc_id) GROUP BY doc_id
"""

ABSTRACTS_VOCABULARY = f"""
SELECT word, count(*) AS word_count, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_no
FROM ({_PREPARED_WORDS}) GROUP BY word HAVING count(*) >= 5
"""

ABSTRACTS_MISSING_LEMMAS = f"""
WITH counts AS (SELECT word, count(*) AS n FROM ({_PREPARED_WORDS}) GROUP BY word),
endings(plural, singular) AS (VALUES {", ".join(map(str, PLURAL_ENDINGS.items()))})
SELECT forms.word AS word_form, lemmas.word AS lemma, forms.n AS form_count, lemmas.n AS lemma_count
FROM counts AS lemmas JOIN endings ON ends_with(lemmas.word, singular)
JOIN counts AS forms ON forms.word = left(lemmas.word, length(lemmas.word) - length(singular)) || plural
"""

_VOCABULARY_TOKENS = f"""
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY place)::INT - 1 AS token_no, word
FROM (FROM ({_PREPARED_WORDS}) QUALIFY count(*) OVER (PARTITION BY word) >= 5)
"""

CONTEXT_WINDOWS = f"""
SELECT *, coalesce(list(word) OVER (
    PARTITION BY doc_id ORDER BY token_no ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW), []) AS context
FROM ({_VOCABULARY_TOKENS})
"""

CONTEXT_PAIR_COUNTS = f"""
WITH tokens AS ({_VOCABULARY_TOKENS})
SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b,
       count(*) FILTER (apart <= 2) AS within_2, count(*) FILTER (apart <= 5) AS within_5,
       count(*) FILTER (apart <= 10) AS within_10, count(*) AS within_20
FROM (SELECT *, unnest(range(1, 21)) AS apart FROM tokens) AS a
JOIN tokens AS b ON b.doc_id = a.doc_id AND b.token_no = a.token_no + apart
GROUP BY 1, 2
"""

ITEM_LIST_MINING = f"""
WITH RECURSIVE total AS (SELECT count(*) AS n FROM abstracts),
singles AS MATERIALIZED (
    SELECT word, list(DISTINCT doc_id) AS holders FROM ({_PREPARED_WORDS}) GROUP BY word
    HAVING len(holders) >= 10 AND 20 * len(holders) >= (FROM total)
), grown AS (
    SELECT [word] AS items, holders FROM singles
    UNION ALL SELECT items || [word], list_intersect(grown.holders, singles.holders) AS shared
    FROM grown JOIN singles ON word > items[-1] WHERE len(shared) >= 10 AND 20 * len(shared) >= (FROM total)
), frequent AS MATERIALIZED (
    SELECT items, array_to_string(items, ' | ') AS itemset, len(holders) AS baskets, n FROM grown, total
)
SELECT itemset, '' AS consequent, len(items)::INT AS item_count, baskets, baskets / n AS support,
       NULL::DOUBLE AS confidence, NULL::DOUBLE AS lift
FROM frequent
UNION ALL SELECT whole.itemset, c.itemset, len(whole.items)::INT, whole.baskets, whole.baskets / whole.n,
       whole.baskets / a.baskets, whole.baskets / a.baskets / (c.baskets / whole.n)
FROM frequent AS whole
JOIN frequent AS a ON len(a.items) < len(whole.items) AND list_has_all(whole.items, a.items)
JOIN frequent AS c ON c.items = [item FOR item IN whole.items IF NOT list_contains(a.items, item)]
WHERE whole.baskets * 10 >= 6 * a.baskets AND whole.baskets * whole.n * 10 >= 2 * a.baskets * c.baskets
"""
