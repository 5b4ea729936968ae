"""Sentence graph sparsity statistics for tuning the link threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.operators.long_articles import merge_duplicate_sentences, node_links
from gistmill.operators.sentence_graph import sentence_links
from gistmill.operators.small_graphs import split_by_size


def _counted_links(articles: DataFrame, threshold: float) -> DataFrame:
    """Return the links of both regular and long articles, in the ``node_links`` schema."""
    regular_df, long_df, n_tasks = split_by_size(articles)
    links = sentence_links(regular_df, threshold, strip_size=None, n_tasks=n_tasks)
    links = links.withColumns({"n_src": F.lit(1), "n_dst": F.lit(1)})
    if long_df is not None:
        links = links.unionByName(
            node_links(*merge_duplicate_sentences(long_df, threshold), threshold)
        )
    return links


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def threshold_sweep(articles: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Return ``(threshold_pct, n_links, n_isolated, n_linked_articles)`` for each threshold.

    Thresholds are given in hundredths. Links are computed once, at the lowest threshold, and
    aggregated for all thresholds in one pass: per sentence, then per article, then overall.
    """
    threshold_pcts = sorted(set(threshold_pcts))
    n_copies = F.max(F.col("n_src") + (F.col("src") == F.col("dst")).cast("int"))
    node_aggs = [n_copies.alias("copies")]
    article_aggs = []
    overall_aggs = []
    for pct in threshold_pcts:
        degree_col = f"degree_{pct}"
        endpoints_col = f"ends_{pct}"
        linked_col = f"linked_{pct}"
        node_aggs.append(
            _sum_or_zero(F.when(F.col("weight") > pct / 100, F.col("n_dst"))).alias(
                degree_col
            )
        )
        article_aggs += [
            _sum_or_zero(F.col("copies") * F.col(degree_col)).alias(endpoints_col),
            _sum_or_zero(F.when(F.col(degree_col) > 0, F.col("copies"))).alias(
                linked_col
            ),
        ]
        overall_aggs.append(
            F.struct(
                F.lit(pct).alias("threshold_pct"),
                F.shiftright(_sum_or_zero(endpoints_col), 1).alias("n_links"),
                (_sum_or_zero("n_sentences") - _sum_or_zero(linked_col)).alias(
                    "n_isolated"
                ),
                F.count_if(F.col(linked_col) > 0).alias("n_linked_articles"),
            )
        )

    links = _counted_links(articles, threshold_pcts[0] / 100)
    link_counts = (
        links.groupBy("line_id", "src")
        .agg(*node_aggs)
        .groupBy("line_id")
        .agg(*article_aggs)
    )
    sentence_counts = articles.select(F.size("sentence_list").alias("n_sentences"))
    all_counts = link_counts.unionByName(sentence_counts, allowMissingColumns=True)
    return all_counts.agg(F.array(*overall_aggs).alias("rows")).select(F.inline("rows"))
