"""Ingest raw shards and compute keywords and key phrases, or a summary, for each article."""

import posixpath
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.jobs.ingest import TEXT_ARTICLES, ingest_shards, scan_articles
from gistmill.jobs.keywords import METHODS, extract_keywords, read_keywords
from gistmill.jobs.summarize import read_summaries, summarize_shards
from gistmill.operators.ranking import collect_in_order
from gistmill.sources import files

COLUMNS = (
    "line_id",
    "shard",
    "status",
    "id",
    "title",
    "keywords",
    "phrases",
    "sentence_list",
)


def _annotate_text_articles(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    def collect_keywords(method: str) -> Column:
        method_keyword = F.when(F.col("method") == method, F.col("keyword"))
        return F.array_compact(collect_in_order(method_keyword)).alias(method)

    keyword_lists = keywords.groupBy("line_id").agg(*map(collect_keywords, METHODS))
    return articles.join(keyword_lists.hint("merge"), "line_id", "left").withColumns(
        {
            "status": F.lit("text"),
            "keywords": F.coalesce("tfidf", F.array()),
            "phrases": F.coalesce("rake", F.array()),
        }
    )


def ingest_and_analyze(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stop_list_path: str | None = None,
    shards: Collection[int] | None = None,
) -> None:
    """Ingest raw shards with mixed schemas and malformed lines, then analyze the valid articles.

    ``output_dir`` must not exist yet. It receives ``articles`` (valid articles and quarantined
    lines, usable as input to any job), the ``keywords`` and ``summaries`` job outputs, and the
    combined ``results``.
    """
    files.require_absent(spark, output_dir)
    subdirs = "articles", "keywords", "summaries", "results"
    articles_dir, keywords_dir, summaries_dir, results_dir = (
        posixpath.join(output_dir, name) for name in subdirs
    )
    ingest_shards(spark, input_dir, articles_dir, shards)
    for method in METHODS:
        extract_keywords(spark, method, articles_dir, keywords_dir, stop_list_path)
    summarize_shards(spark, articles_dir, summaries_dir)

    text_articles = scan_articles(spark, articles_dir, TEXT_ARTICLES)
    annotated = _annotate_text_articles(
        text_articles, read_keywords(spark, keywords_dir)
    )
    summaries = read_summaries(spark, summaries_dir).withColumn(
        "status", F.lit("sentences")
    )
    annotated.unionByName(summaries, allowMissingColumns=True).select(
        *COLUMNS
    ).write.parquet(results_dir)


def read_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the results, with one row per valid input line.

    Text articles have keywords and phrases; sentence articles have a summary.
    """
    return spark.read.parquet(posixpath.join(output_dir, "results"))
