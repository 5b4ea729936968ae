"""Queries that combine keywords, key phrases and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.jobs import analyze, stories
from gistmill.jobs import keywords as job
from gistmill.operators import digest, evaluation
from gistmill.operators.rake import key_phrases
from gistmill.plans import inputs
from gistmill.plans.keywords import corpus_keywords
from gistmill.sources.scratch import scratch_folder
from gistmill.sources.tables import read_table, scan_table


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write TF-IDF and RAKE keywords to one table. The TF-IDF rerun overwrites only its rows."""
    input_dir = inputs.export_json_shards(spark, data_dir, "keyword_articles")
    stop_list_path = inputs.export_stop_list(spark, data_dir)
    output_dir = scratch_folder(spark, "keywords")
    for method in ("tfidf", "rake", "tfidf"):
        job.extract_keywords(spark, method, input_dir, output_dir, stop_list_path)
    return job.read_keywords(spark, output_dir).drop("id")


def keyword_title_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each method's keywords appear in the title, per shard."""
    articles = inputs.read_text_articles(spark, data_dir)
    tfidf_terms = corpus_keywords(spark, data_dir).select(
        F.lit("tfidf"), "line_id", "term"
    )
    rake_phrases = key_phrases(articles, inputs.stop_list(spark, data_dir))
    all_keywords = tfidf_terms.union(
        rake_phrases.select(F.lit("rake"), "line_id", "phrase")
    )
    return evaluation.keyword_title_hits(
        all_keywords.toDF("method", "line_id", "keyword"), articles
    )


def article_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per ID with its current title, keywords, key phrases and summary."""
    return digest.article_digest(
        read_table(spark, data_dir, "keyword_articles"),
        scan_table(spark, data_dir, "sentence_articles"),
        inputs.stop_list(spark, data_dir),
    )


def ingest_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines as shard files and extract keywords or a summary for each valid line."""
    input_dir = inputs.export_text_shards(spark, data_dir, "article_lines")
    output_dir = scratch_folder(spark, "analysis")
    stop_list_path = inputs.export_stop_list(spark, data_dir)
    analyze.ingest_and_analyze(spark, input_dir, output_dir, stop_list_path)
    return analyze.read_results(spark, output_dir).drop("line_id")


def summarize_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the IDs that share five keywords into stories, each with keywords and a summary."""
    output_dir = scratch_folder(spark, "stories")
    text_articles = read_table(spark, data_dir, "keyword_articles")
    stories.summarize_stories(
        text_articles, scan_table(spark, data_dir, "sentence_articles"), output_dir
    )
    return stories.read_stories(spark, output_dir)
