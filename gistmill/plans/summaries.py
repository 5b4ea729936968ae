"""Query plans for sentence scoring, extractive summarization and summary evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.text import split_sentences, tokenize
from gistmill.jobs import incremental
from gistmill.jobs.summarize import read_summaries, summarize_shards
from gistmill.operators import articles, evaluation, summaries
from gistmill.operators.textrank import score_sentences
from gistmill.plans import inputs
from gistmill.sources.scratch import scratch_folder
from gistmill.sources.tables import read_table, scan_table


def _read_scored_articles(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return score_sentences(inputs.sentence_articles(spark, data_dir, *extra_cols))


def textrank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TextRank score of every sentence."""
    return summaries.sentence_scores(_read_scored_articles(spark, data_dir))


def top_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sentences per article, including ties."""
    return summaries.top_sentences(_read_scored_articles(spark, data_dir))


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and top sentence of each article with an id, including ties."""
    top_df = summaries.top_sentences(_read_scored_articles(spark, data_dir), k=1)
    joined_df = articles.attach_titles(
        top_df, scan_table(spark, data_dir, "sentence_articles")
    )
    return joined_df.select("line_id", "id", "title", "pos", "tokens")


def kth_distinct_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest and tenth-highest distinct sentence scores per article."""
    return summaries.kth_distinct_score(_read_scored_articles(spark, data_dir))


def sentences_above_kth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentences scoring above their article's tenth-highest distinct score, with titles."""
    return summaries.sentences_above_kth(
        _read_scored_articles(spark, data_dir, "title"), keep=["title"]
    )


def summarize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sentence articles as JSON Lines shards, run the summary job and read its output."""
    input_dir = inputs.export_json_shards(spark, data_dir, "sentence_articles")
    output_dir = scratch_folder(spark, "summaries")
    summarize_shards(spark, input_dir, output_dir)
    summaries_df = read_summaries(spark, output_dir)
    return summaries_df.select("line_id", "shard", "id", "title", "sentence_list")


def upsert_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches, replay the second, and return the latest summary for each id."""
    state_dir = scratch_folder(spark, "current_summaries")
    first, second, third = inputs.split_into_batches(
        spark, data_dir, "sentence_articles"
    )
    for batch_df in (first, second, third, second):
        incremental.upsert_summaries(batch_df, state_dir)
    return incremental.read_current_summaries(spark, state_dir)


def summarize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original text of each document's top ten sentences, including ties."""
    documents_df = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("line_id"), split_sentences("text").alias("wording")
    )
    tokenized_df = documents_df.withColumn(
        "sentence_list", F.transform("wording", tokenize)
    )
    top_df = summaries.top_sentences(
        score_sentences(tokenized_df), source="wording", name="sentence"
    )
    return top_df.select(F.col("line_id").alias("doc_id"), "pos", "sentence", "score")


def summary_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summaries of at most 100 tokens."""
    return summaries.summarize_within_budget(
        _read_scored_articles(spark, data_dir, "title")
    )


def summary_title_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the title-word recall of summaries with lead-sentence and full-text baselines."""
    return evaluation.summary_title_recall(
        _read_scored_articles(spark, data_dir, "shard", "title")
    )


def title_sentence_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence that best matches each title and whether it is in the summary."""
    return evaluation.title_sentence_match(
        _read_scored_articles(spark, data_dir, "title")
    )


def summary_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the summary compression ratio, ties and iteration counts per shard."""
    report_df = evaluation.summary_run_report(
        _read_scored_articles(spark, data_dir, "shard")
    )
    return report_df.withColumnRenamed("n_over_size", "n_over_ten")
