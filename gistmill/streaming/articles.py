"""Stateless streaming jobs that process each article independently and append the results.

They apply the batch operators to every micro-batch, so streaming and batch output are identical.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gistmill.jobs.ingest import route_lines
from gistmill.jobs.summarize import SummarySettings, build_summaries
from gistmill.operators.articles import nonempty_articles, filter_missing_id
from gistmill.operators.rake import N_PHRASES, key_phrases
from gistmill.operators.stopwords import StopList
from gistmill.operators.tfidf import N_KEYWORDS, with_keywords
from gistmill.operators.vocabulary import load_vocabulary
from gistmill.sources import schemas
from gistmill.sources.store import Table, Transaction
from gistmill.streaming.sink import build_store_writer
from gistmill.validation import require_at_least

SUMMARIES = Table(
    "summaries",
    f"{schemas.SUMMARY_SCHEMA}, shard int",
    partition_by=("shard",),
    format="json",
)
QUARANTINE = Table(
    "set_aside", schemas.TABLE_SCHEMAS["sentence_articles"], format="json"
)
PHRASES = Table(
    "phrases", "line_id bigint, id string, rank int, phrase string, score double"
)
TAGGED = Table("tagged", "line_id bigint, id string, keywords array<string>")


def ingest_arrivals(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Route raw lines to one table per schema or to quarantine; see ``jobs.ingest``."""
    return build_store_writer(lines, folder, route_lines)


def summarize_arrivals(
    articles: DataFrame, folder: str, settings: SummarySettings = SummarySettings()
) -> DataStreamWriter:
    """Append sentence article summaries to ``SUMMARIES`` and quarantine articles without an id."""

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(
            SUMMARIES, build_summaries(batch_df.drop("fetched_at"), settings)
        )
        transaction.add(QUARANTINE, filter_missing_id(batch_df))

    return build_store_writer(articles, folder, append_batch)


def tag_with_phrases(
    articles: DataFrame, stop_list: StopList, folder: str, k: int = N_PHRASES
) -> DataStreamWriter:
    """Append the top ``k`` key phrases of each text article to ``PHRASES``."""
    require_at_least(1, k=k)

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(PHRASES, key_phrases(batch_df, stop_list, k, keep=["id"]))

    content_df = nonempty_articles(articles).select("line_id", "id", "content")
    return build_store_writer(content_df, folder, append_batch)


def tag_with_keywords(
    articles: DataFrame, vocabulary_path: str, folder: str, k: int = N_KEYWORDS
) -> DataStreamWriter:
    """Extract each text article's keywords with a saved vocabulary and append to ``TAGGED``."""
    require_at_least(1, k=k)
    vocabulary = load_vocabulary(articles.sparkSession, vocabulary_path)

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(TAGGED, with_keywords(batch_df, vocabulary, k))

    return build_store_writer(
        nonempty_articles(articles).select("line_id", "id", "words"),
        folder,
        append_batch,
    )
