"""Row-local algorithms for sentence graphs that are small enough for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind, token_count
from gistmill.functions.graphs import RandomWalk, component_labels, random_walk_scores
from gistmill.operators.articles import repartition_by_article
from gistmill.session import partitions_for_load
from gistmill.sources.scratch import materialize_with_aggregates

# Per-article limits on the edges a task collects and the token matches it aggregates.
MAX_TASK_EDGES = 2**21
MAX_TASK_MATCHES = 2**26
# Target load per task, measured as tokens plus sentence pairs.
TASK_LOAD = 2**21


def split_by_size(articles: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Split articles by whether they are guaranteed to stay within both per-task limits.

    Returns the small articles, the large ones (``None`` if there are none), and the number of tasks
    the small ones need. Articles are read, measured and materialized in a single pass, so upstream
    parsing and tokenization run only once.
    """

    def estimate_load(sentences: Column) -> Column:
        n = F.size(sentences).cast("long")

        def compute_load(n_tokens: Column) -> Column:
            is_large = (n * (n - 1) > MAX_TASK_EDGES) | (
                n * n_tokens > MAX_TASK_MATCHES
            )
            return F.when(is_large, -1).otherwise(
                n_tokens + F.shiftright(n * (n - 1), 1)
            )

        return bind(token_count(sentences), compute_load)

    article_load = F.coalesce(bind(F.col("sentence_list"), estimate_load), F.lit(0))
    is_large = F.col("_load") < 0
    aggregates = F.count_if(is_large), F.coalesce(
        F.sum(F.greatest("_load", F.lit(0))), F.lit(0)
    )
    materialized, (n_large, total_load) = materialize_with_aggregates(
        articles.withColumn("_load", article_load), *aggregates
    )
    small, large = (
        materialized.filter(is_large == flag).drop("_load") for flag in (False, True)
    )
    n_tasks = partitions_for_load(articles.sparkSession, total_load, TASK_LOAD)
    return small, large if n_large else None, n_tasks


def select_sentences(articles: DataFrame) -> DataFrame:
    """Select the sentences in a form that lets Spark reuse one shuffle throughout a query plan."""
    return articles.select("line_id", "sentence_list").filter(
        F.col("line_id").isNotNull()
    )


def _with_edges(
    articles: DataFrame, edges: DataFrame, n_tasks: int | None
) -> DataFrame:
    edge = F.struct(*edges.drop("line_id").columns)
    edge_lists = edges.groupBy("line_id").agg(F.collect_list(edge).alias("edges"))
    joined = repartition_by_article(select_sentences(articles), n_tasks).join(
        edge_lists.hint("merge"), "line_id", "left"
    )
    attributes = articles.drop("sentence_list")
    if attributes.columns == ["line_id"]:
        return joined
    return joined.join(
        repartition_by_article(attributes, n_tasks).hint("merge"), "line_id"
    )


def with_scores(
    articles: DataFrame, transitions: DataFrame, walk: RandomWalk, n_tasks: int
) -> DataFrame:
    """Add random walk ``scores`` and ``rounds`` from ``(line_id, src, dst, p)`` transitions."""
    result = random_walk_scores(F.size("sentence_list"), "edges", walk)
    graphs = _with_edges(articles, transitions, n_tasks)
    # The inline generator prevents downstream filters from re-evaluating the walk.
    return graphs.select(*articles.columns, F.inline(F.array(result)))


def with_labels(
    articles: DataFrame, links: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Add connected component ``labels`` from ``(line_id, src, dst)`` links.

    Each sentence is labeled with the first sentence in its component.
    """
    labels = component_labels(F.size("sentence_list"), "edges").alias("labels")
    return _with_edges(articles, links, n_tasks).select(*articles.columns, labels)
