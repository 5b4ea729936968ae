"""Queries that replay whole tables through the streaming jobs.

Each table is replayed as files in three batches, and the job is stopped and resumed between them.
The result is read from the job's stored output.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gistmill.jobs.ingest import read_ingested
from gistmill.operators.lda import load_model, topic_terms
from gistmill.operators.vocabulary import save_vocabulary
from gistmill.plans.inputs import batch_number, stop_list
from gistmill.plans.keywords import first_shard_vocabulary
from gistmill.plans.topics import FIRST_LATE_SHARD, save_early_model
from gistmill.sources.scratch import scratch_folder
from gistmill.sources.store import Store
from gistmill.sources.tables import scan_table
from gistmill.streaming import articles, counts, daily_terms
from gistmill.streaming.replay import replay
from gistmill.streaming.topics import update_topics


def _run_streaming_job(
    df: DataFrame, job: Callable[..., DataStreamWriter], *job_args: Any
) -> str:
    """Stream ``df`` through ``job(stream, *job_args, output_dir)`` and return the new directory."""
    output_dir = scratch_folder(df.sparkSession, job.__name__)
    replay(df, batch_number(), lambda stream: job(stream, *job_args, output_dir))
    return output_dir


def stream_read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines as a stream, then count lines and distinct ids per shard and status."""
    output_dir = _run_streaming_job(
        scan_table(spark, data_dir, "article_lines"), articles.ingest_arrivals
    )
    return (
        read_ingested(spark, output_dir)
        .groupBy("shard", "status")
        .agg(F.count("*").alias("n_lines"), F.count_distinct("id").alias("n_ids"))
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over the raw text."""
    output_dir = _run_streaming_job(
        scan_table(spark, data_dir, "corpus_lines"), counts.track_words
    )
    return counts.read_word_counts(spark, output_dir)


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary incrementally from the stream, including each term's IDF."""
    output_dir = _run_streaming_job(
        scan_table(spark, data_dir, "keyword_articles"), counts.track_vocabulary
    )
    return counts.read_vocabulary(spark, output_dir).rows


def stream_daily_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's top twenty terms by article count, updated as late articles arrive."""
    df = scan_table(spark, data_dir, "keyword_articles")
    output_dir = _run_streaming_job(
        df, daily_terms.track_daily_terms, stop_list(spark, data_dir)
    )
    return daily_terms.read_daily_terms(spark, output_dir)


def stream_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incoming articles, appending the results to per-shard directories."""
    output_dir = _run_streaming_job(
        scan_table(spark, data_dir, "sentence_articles"), articles.summarize_arrivals
    )
    summaries = Store(spark, output_dir).read(articles.SUMMARIES)
    return summaries.select("line_id", "shard", "id", "title", "sentence_list")


def stream_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten key phrases from each incoming article."""
    df = scan_table(spark, data_dir, "keyword_articles")
    output_dir = _run_streaming_job(
        df, articles.tag_with_phrases, stop_list(spark, data_dir)
    )
    return Store(spark, output_dir).read(articles.PHRASES)


def stream_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords from each incoming article using the first shard's saved vocabulary."""
    vocab_dir = scratch_folder(spark, "vocabulary")
    save_vocabulary(first_shard_vocabulary(spark, data_dir), vocab_dir)
    output_dir = _run_streaming_job(
        scan_table(spark, data_dir, "keyword_articles"),
        articles.tag_with_keywords,
        vocab_dir,
    )
    return Store(spark, output_dir).read(articles.TAGGED)


def stream_lda_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train LDA on the early shards, update it by streaming the rest, and return the top terms.

    ``tokens_before`` and ``tokens_after`` are each topic's token total before and after streaming.
    """
    model_dir = save_early_model(spark, data_dir)
    totals_before = (
        load_model(spark, model_dir).topic_totals().toDF("topic", "tokens_before")
    )
    new_articles = scan_table(spark, data_dir, "keyword_articles").filter(
        F.col("shard") >= FIRST_LATE_SHARD
    )
    replay(
        new_articles, batch_number(), lambda stream: update_topics(stream, model_dir)
    )
    model = load_model(spark, model_dir)
    totals_after = model.topic_totals().toDF("topic", "tokens_after")
    return (
        topic_terms(model, 10).join(totals_before, "topic").join(totals_after, "topic")
    )
