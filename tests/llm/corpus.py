"""Build small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.tables import SCHEMAS
from tests.frames import make_df

_SYLLABLES = "ka lo mi ren tus val on er sha bi nor tel é um pa".split()
_WORDS = [
    a + b + c for c in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for a in _SYLLABLES
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_WORDS))]

# Column names that the operators use themselves, for testing name collisions.
CLASHING_NAMES = (
    "bucket buckets cell class_id digest hash kept n n_bytes n_tokens node place predicted "
    "probability quality root scan score shard sketch spans speaker topic window x"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS, _WEIGHTS, k=n_words)
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    )


def make_corrupted_text(seed: int) -> str:
    """Generate text that is deliberately corrupted in one of three ways."""
    words = prose(seed).split()
    variants = (
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        f"{words[0]} " * 100,
    )
    return variants[seed % 3]


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    """Replace ``n_changes`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with a sequential ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\x0b\x0c\r", "en", None, 6),
    (4, "one", None, "a", 3),
    (5, prose(1), "de", "b", None),
    (5, prose(1), "de", "b", None),
    (6, prose(1), "en", "a", 1),
    (None, prose(2), "en", "a", 1),
    (-(2**63), "İ ẞ 😀 \x00    日本語 <|endoftext|> ﻿", "xx", "b", 1),
    (2**63 - 1, prose(3, 60_000), "en", "b", 1),
    (7, "z" * 100_000, "en", "b", 1),
]
EDGE_CASE_IDS = [row[0] for row in EDGE_CASE_ROWS]
EDGE_CASE_TEXTS = [row[1] or "" for row in EDGE_CASE_ROWS]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("theirs")))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of edge-case documents.

    Covers nulls in every column, empty and very long texts, duplicate rows and column name
    collisions.
    """
    return with_clashing_columns(make_df(spark, SCHEMAS["documents"], EDGE_CASE_ROWS))


def no_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, SCHEMAS["documents"], [])
