"""TextRank centrality of sentences and words within each article (Mihalcea and Tarau, 2004).

The graphs are built with Spark aggregations. A regular article's graph is then collected into the
article's row and iterated locally. Long articles get the same results through a separate code
path; see ``long_articles``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind
from gistmill.functions.graphs import RandomWalk, random_walk_scores
from gistmill.operators import long_articles
from gistmill.operators.articles import repartition_by_article
from gistmill.operators.ranking import top_k_per_group, rounded
from gistmill.operators.sentence_graph import (
    LINK_THRESHOLD,
    symmetrize_links,
    linked_pairs,
    sentence_links,
    transition_probabilities,
)
from gistmill.operators.small_graphs import (
    select_sentences,
    split_by_size,
    with_labels,
    with_scores,
)
from gistmill.operators.stopwords import StopList
from gistmill.validation import require_above

TOLERANCE = 0.001
# Weight of the score term that doesn't come from neighbouring nodes (1 - damping factor).
SELF_LOOP_WEIGHT = 0.15


def score_sentences(
    articles: DataFrame, threshold: float = LINK_THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``scores`` (one per ``sentence_list`` entry) and ``rounds`` (iterations to converge).

    Unlike in PageRank, a sentence retains 15% of its own score instead of receiving a constant, so
    an isolated sentence's score decays towards 0. Convergence is checked per article.
    """
    require_above(0, tolerance=tolerance)
    walk = RandomWalk(keep=SELF_LOOP_WEIGHT, tolerance=tolerance)
    regular_df, long_df, n_tasks = split_by_size(articles)
    links = sentence_links(
        select_sentences(regular_df), threshold, strip_size=None, n_tasks=n_tasks
    )
    scored = with_scores(regular_df, transition_probabilities(links), walk, n_tasks)
    if long_df is not None:
        scored = scored.unionByName(long_articles.with_scores(long_df, threshold, walk))
    return scored


def sentence_components(
    articles: DataFrame, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Return each sentence's connected component: ``(line_id, pos, component, n_sentences)``.

    The component ID is the position of its first sentence.
    """
    regular_df, long_df, n_tasks = split_by_size(select_sentences(articles))
    links = linked_pairs(regular_df, threshold, strip_size=None, n_tasks=n_tasks)
    labelled = with_labels(regular_df, links.drop("weight", "blocked"), n_tasks).drop(
        "sentence_list"
    )
    if long_df is not None:
        labelled = labelled.unionByName(long_articles.labels(long_df, threshold))
    component_size = F.count("*").over(Window.partitionBy("line_id", "component"))
    return (
        labelled.select(
            "line_id", F.posexplode_outer("labels").alias("pos", "component")
        )
        .filter(F.col("pos").isNotNull())
        .withColumn("n_sentences", component_size.cast("int"))
    )


def _build_cooccurrence_edges(articles: DataFrame, stop_list: StopList) -> DataFrame:
    """Return distinct edges, in both directions, between adjacent lower-cased content words."""
    prepared, is_stop_word = stop_list.among_tokens(
        articles, F.flatten("sentence_list")
    )

    def content_word_or_null(token: Column) -> Column:
        return F.when((token != "") & ~is_stop_word(token), token)

    def pair_adjacent_words(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.arrays_zip(words.alias("src"), next_words.alias("dst"))

    sentences = repartition_by_article(prepared).withColumn(
        "tokens", F.explode_outer("sentence_list")
    )
    words = F.transform(F.transform("tokens", F.lower), content_word_or_null)
    pairs = sentences.select(
        "line_id", F.inline(bind(words, pair_adjacent_words)).alias("src", "dst")
    )
    return symmetrize_links(pairs.filter(F.col("src") != F.col("dst"))).distinct()


def extract_textrank_keywords(
    articles: DataFrame, stop_list: StopList, k: int = 10, tolerance: float = TOLERANCE
) -> DataFrame:
    """Each article's ``k`` most central words: ``(line_id, rank, word, score)``.

    Words are linked to their neighbours within a sentence and scored by PageRank. An article has at
    most two links per token, so its graph is no larger than the row it came from.
    """
    require_above(0, tolerance=tolerance)
    article_window = Window.partitionBy("line_id")
    src_window = article_window.orderBy("src").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    # Edges are symmetric, so ranking by src and by dst assigns each word the same node index.
    edge = F.struct(
        (F.dense_rank().over(article_window.orderBy("src")) - 1).alias("src"),
        (F.dense_rank().over(article_window.orderBy("dst")) - 1).alias("dst"),
        (1 / F.count("*").over(src_window)).alias("p"),
    )
    graphs = (
        _build_cooccurrence_edges(articles, stop_list)
        .withColumn("edge", edge)
        .groupBy("line_id")
        .agg(
            F.sort_array(F.collect_set("src")).alias("word"),
            F.collect_list("edge").alias("edges"),
        )
    )
    result = random_walk_scores(
        F.size("word"),
        "edges",
        RandomWalk(restart=SELF_LOOP_WEIGHT, tolerance=tolerance),
    )
    scored = graphs.withColumn("score", result["scores"])
    words = scored.select("line_id", F.inline(F.arrays_zip("word", "score")))
    ranked = top_k_per_group(words, ["line_id"], [rounded("score").desc(), "word"], k)
    return ranked.select("line_id", "rank", "word", "score")
