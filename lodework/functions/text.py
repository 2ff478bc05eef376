"""Lowercase ASCII folding and tokenisation."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
)

# ASCII replacements for characters that cannot be folded by stripping accents.
TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ﬁ": "fi",
    "α": "a",
    "β": "b",
    "γ": "g",
    "μ": "m",
    "±": "+-",
    "–": "-",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
}

_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
_BASIC_PLANE = range(0x10000)

# Alphanumeric runs, optionally joined by a single hyphen or by a decimal point between digits.
_WORD = r"\p{Alnum}++(?:-\p{Alnum}++|\.(?<=\d\.)\d\p{Alnum}*+)*+"
_SYMBOLS = r"[^\p{Alnum}\s]++"


def _transliterate_char(char: str) -> str | None:
    lower = char.lower()
    if lower in TRANSLITERATIONS:
        return TRANSLITERATIONS[lower]
    base = unicodedata.normalize("NFD", lower).rstrip(_COMBINING_MARKS)
    return base if base.isascii() and base.isalpha() else None


@functools.cache
def _build_transliteration_map() -> dict[str, str]:
    """Map characters to their ASCII replacements. Uppercase letters are included so folding is locale-independent."""
    pairs = ((char, _transliterate_char(char)) for char in map(chr, _BASIC_PLANE))
    return {
        char: replacement
        for char, replacement in pairs
        if replacement not in (None, char)
    }


def fold_to_ascii(text: Column) -> Column:
    """Fold text to lowercase ASCII by stripping accents and applying ``TRANSLITERATIONS``.

    Other non-ASCII characters become spaces, and null becomes an empty string.
    """
    char_map = {
        char: replacement
        for char, replacement in _build_transliteration_map().items()
        if len(replacement) == 1
    }
    folded = translate(
        coalesce(text, lit("")),
        "".join(char_map) + _COMBINING_MARKS,
        "".join(char_map.values()),
    )
    for char, replacement in _build_transliteration_map().items():
        if len(replacement) > 1:
            folded = replace(folded, lit(char), lit(replacement))
    return regexp_replace(folded, r"[^\x00-\x7F]", " ")


def tokenize(folded_text: Column) -> Column:
    """Split ASCII-folded text into words and symbol runs, in order: ``zq-6 (2.5%).`` gives zq-6 ( 2.5 %)."""
    return regexp_extract_all(folded_text, lit(f"{_WORD}|{_SYMBOLS}"), 0)


def word_tokens(folded_text: Column) -> Column:
    """Extract the word tokens from ASCII-folded text, dropping punctuation."""
    return regexp_extract_all(folded_text, lit(_WORD), 0)
