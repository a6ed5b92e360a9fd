"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "one",
    "Ünï 😀 中文 text here \x00\x1c\x85 it's <|endoftext|> we'll  see\r\n\r\n",
    "x" * 30_001,
    "long text with words, and lines.\n" * 20_000,
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words of two to four syllables, so that repeated words are rare."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns. Each holds its own name as a literal."""
    return df.withColumns(
        {
            name: lit(name)
            for name in (*names, "key", "_key", "_found", "_result", "a.b")
        }
    )


def collect_column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect the values of one column, sorted by the ``order_by`` column."""
    return [
        value
        for _, value in sorted(
            df.select(order_by, name).collect(), key=lambda row: row[0]
        )
    ]
