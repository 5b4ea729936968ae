"""Story job: cluster articles by shared keywords and summarize each cluster."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from gistmill.jobs.summarize import build_summaries
from gistmill.operators.articles import has_content, latest_versions, nonempty_articles
from gistmill.operators.stories import MIN_SHARED, describe_stories, find_stories
from gistmill.operators.vocabulary import fit_vocabulary
from gistmill.sources import files

_VERSION_COLUMNS = ("line_id", "id", "fetched_at")


def summarize_stories(
    text_articles: DataFrame,
    sentence_articles: DataFrame,
    output_dir: str,
    min_shared: int = MIN_SHARED,
) -> None:
    """Write the ``members`` (article-to-story mapping) and ``stories`` Parquet tables.

    Term weights are computed over all versions, but only the latest version of each id in each
    input is clustered and summarized. Articles without an id are excluded.
    """
    spark = text_articles.sparkSession
    files.require_absent(spark, output_dir)
    vocabulary = fit_vocabulary(nonempty_articles(text_articles))
    versions = text_articles.select(
        *_VERSION_COLUMNS, "words", has_content().alias("has_body")
    )
    stories = find_stories(
        latest_versions(versions).filter("has_body"), vocabulary, min_shared
    )
    stories.write.parquet(posixpath.join(output_dir, "members"))

    members = read_members(spark, output_dir)
    latest = latest_versions(
        sentence_articles.select(*_VERSION_COLUMNS, "content")
    ).drop("fetched_at")
    summaries = build_summaries(latest.join(members.hint("merge"), "id", "left_semi"))
    describe_stories(members, summaries).write.parquet(
        posixpath.join(output_dir, "stories")
    )


def read_members(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``(id, story_id, keywords)`` for every article assigned to a story."""
    return spark.read.parquet(posixpath.join(output_dir, "members"))


def read_stories(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``(story_id, n_ids, keywords, sentence_list)`` for every story."""
    return spark.read.parquet(posixpath.join(output_dir, "stories"))
