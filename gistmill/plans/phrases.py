"""RAKE key phrase extraction: the individual stages and the end-to-end job."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.jobs.keywords import find_key_phrases
from gistmill.operators import rake
from gistmill.plans.inputs import (
    export_json_shards,
    export_stop_list,
    stop_list,
    read_text_articles,
)


def rake_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into candidate phrases at punctuation and stop words."""
    return rake.candidate_phrases(
        read_text_articles(spark, data_dir), stop_list(spark, data_dir)
    )


def rake_phrase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word of each candidate phrase, with the phrase length."""
    return rake.phrase_words(rake_candidates(spark, data_dir))


def rake_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, degree and score of each article's words."""
    return rake.word_scores(
        read_text_articles(spark, data_dir), stop_list(spark, data_dir)
    )


def rake_phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's distinct phrases."""
    return rake.phrase_scores(
        read_text_articles(spark, data_dir), stop_list(spark, data_dir)
    )


def rake_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key phrase job on JSON Lines shards and a stop list file, ranking all phrases."""
    input_dir = export_json_shards(spark, data_dir, "keyword_articles")
    return find_key_phrases(spark, input_dir, export_stop_list(spark, data_dir)).drop(
        "id"
    )


def corpus_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a glossary of the phrases ranked as key phrases in at least two articles."""
    return rake.phrase_glossary(
        read_text_articles(spark, data_dir), stop_list(spark, data_dir)
    )
