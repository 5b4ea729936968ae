"""Data quality checks to run on an input batch before processing it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gistmill.functions.arrays import compact, compact_sentences, token_count
from gistmill.operators.articles import filter_with_id


def validate_shards(articles: DataFrame) -> DataFrame:
    """Count missing ids, titles and content, and duplicate ids per shard. Accepts either format."""
    is_array = isinstance(articles.schema["content"].dataType, ArrayType)
    content_size = F.array_size("content") if is_array else F.octet_length("content")
    counts_by_id = articles.groupBy("shard", "id").agg(
        F.count("*").alias("n"),
        F.count_if(F.coalesce("title", F.lit("")) == "").alias("no_title"),
        F.count_if(F.coalesce(content_size, F.lit(0)) == 0).alias("no_content"),
    )
    has_id = F.col("id").isNotNull()
    return (
        counts_by_id.groupBy("shard")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(has_id, 0).otherwise(F.col("n"))).alias("n_no_id"),
            F.sum("no_title").alias("n_no_title"),
            F.sum("no_content").alias("n_no_content"),
            F.sum(F.when(has_id, F.col("n") - 1).otherwise(0)).alias("n_surplus"),
        )
        .withColumn("key_ok", (F.col("n_no_id") == 0) & (F.col("n_surplus") == 0))
    )


def reconcile_shapes(
    text_articles: DataFrame, sentence_articles: DataFrame
) -> DataFrame:
    """Report whether each id exists in both formats and its latest token sequences match.

    Rows are reduced to a SHA-256 digest of their tokens, so no text is shuffled.
    """

    def aggregate_by_id(articles: DataFrame, tokens: Column, prefix: str) -> DataFrame:
        digest = F.unhex(F.sha2(F.to_json(tokens), 256)).alias("digest")
        latest = F.max(F.struct("fetched_at", "line_id", "digest"))
        digests = filter_with_id(articles).select("id", "fetched_at", "line_id", digest)
        return digests.groupBy("id").agg(
            F.count("*").alias(f"{prefix}_rows"),
            latest["digest"].alias(f"{prefix}_digest"),
        )

    text_digests = aggregate_by_id(text_articles, compact("words"), "keyword")
    sentence_digests = aggregate_by_id(
        sentence_articles, F.flatten(compact_sentences("content")), "sentence"
    )
    status = (
        F.when(F.col("sentence_digest").isNull(), "keyword_only")
        .when(F.col("keyword_digest").isNull(), "sentence_only")
        .when(F.col("keyword_digest") == F.col("sentence_digest"), "same")
        .otherwise("different")
    )
    joined = text_digests.join(sentence_digests, "id", "full").fillna(
        0, ["keyword_rows", "sentence_rows"]
    )
    return joined.select("id", "keyword_rows", "sentence_rows", status.alias("status"))


def length_percentiles(
    articles: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute article and sentence length percentiles: ``(measure, percentile, n, estimate)``.

    Lengths that sum to N have fewer than sqrt(2N) + 1 distinct values, so their histogram is as
    compact and mergeable as a quantile sketch, with no rank error.
    """
    measures = F.create_map(
        *(F.lit("sentences_per_article"), F.array(F.size("sentence_list"))),
        *(F.lit("tokens_per_article"), F.array(token_count("sentence_list"))),
        *(F.lit("tokens_per_sentence"), F.transform("sentence_list", F.size)),
    )
    histogram = (
        articles.select(F.explode(measures).alias("measure", "lengths"))
        .select("measure", F.explode("lengths").alias("length"))
        .groupBy("measure", "length")
        .count()
    )
    measure_window = Window.partitionBy("measure")
    return (
        histogram.withColumn("n", F.sum("count").over(measure_window))
        .withColumn("n_up_to", F.sum("count").over(measure_window.orderBy("length")))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(100 * F.col("n_up_to") >= F.col("percentile") * F.col("n"))
        .groupBy("measure", "percentile", "n")
        .agg(F.min("length").cast("long").alias("estimate"))
    )
