"""Synthetic texts, DataFrame builders and reference implementations for the tests."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lodework.llm.workers import read_tokenizer
from lodework.sources.readers import create_dataframe

SYLLABLES = {
    "north": ("kor", "vik", "sund", "ström", "hal", "berg", "fjo", "tak"),
    "south": ("ma", "lo", "ci", "que", "ña", "pe", "dro", "sí"),
    "east": ("жи", "ва", "но", "ский", "ра", "до", "мир", "ле"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two Words",
    "one two three",
    "  leading,   inner and trailing  ",
    "same text of five words",
    "same text of five words",
    "no\u00a0break\u2003and\u0085next\u2028line\x1cseparators",
    "e\u0301 é İ ß ΟΔΟΣ ǅ J\u030c \u0301alone",
    "漢字かな 🙂👩‍👩‍👧 \U0010ffff \x00 \ufffd ▁marker▁▁",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "it's 3.14, they'LL 1000 ... #*$%&|<>",
    "line\nline\nline\r\n\n \n \nline",
    " " * 100 + "a" * 3000 + "-" * 200,
    "12345 !!!",
]


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    """Generate text from random synthetic words, with one sentence of up to 12 words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*column_names, "odd.name")})


def encode_with_reference_tokenizer(
    tokenizer: str, texts: Sequence[str | None], end_id: int
) -> list[list[int]]:
    encode = Tokenizer.from_buffer(read_tokenizer(tokenizer)).encode
    return [
        [*encode(text or "", add_special_tokens=False).ids, end_id] for text in texts
    ]


def compute_reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
