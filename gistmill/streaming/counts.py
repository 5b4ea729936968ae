"""Running counts over a stream.

Each micro-batch is aggregated independently and appended to a stored table in the same commit as
its batch id. Executors therefore hold no state, late data is always counted, and no count expires.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gistmill.operators.articles import nonempty_articles
from gistmill.operators.joins import Lookup
from gistmill.operators.vocabulary import (
    MIN_DF,
    term_statistics,
    vocabulary_from_statistics,
)
from gistmill.operators.word_counts import count_words
from gistmill.sources.store import Store, Table
from gistmill.streaming.sink import build_store_writer


def _make_counts_table(name: str, schema: str, key_col: str) -> Table:
    def sum_counts(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(column).alias(column) for column in df.columns if column != key_col
        ]
        return df.groupBy(key_col).agg(*sum_exprs)

    return Table(name, schema, merge=sum_counts)


WORDS = _make_counts_table("word_totals", "word string, n bigint", "word")
TERMS = _make_counts_table(
    "term_totals", "term string, total bigint, df bigint", "term"
)


def track_words(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain running word counts over the ``line`` column of a stream."""
    return build_store_writer(
        lines,
        folder,
        lambda batch_df, transaction: transaction.add(WORDS, count_words(batch_df)),
    )


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ``(word, n)`` totals written by ``track_words``."""
    return Store(spark, folder).read(WORDS)


def track_vocabulary(articles: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain running term and article counts over a stream of text articles."""
    words_df = nonempty_articles(articles).select("words")
    return build_store_writer(
        words_df,
        folder,
        lambda batch_df, transaction: transaction.add(TERMS, term_statistics(batch_df)),
    )


def read_vocabulary(spark: SparkSession, folder: str, min_df: int = MIN_DF) -> Lookup:
    """Build the vocabulary from the current ``track_vocabulary`` counts, with no size limit."""
    return vocabulary_from_statistics(
        Store(spark, folder).read(TERMS), min_df, max_terms=None
    )
