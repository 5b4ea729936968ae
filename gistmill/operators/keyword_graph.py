"""Corpus-level indexing, co-occurrence and ranking of the keywords from ``tfidf.top_keywords``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import ordered_pairs
from gistmill.functions.graphs import RandomWalk
from gistmill.operators.joins import Lookup
from gistmill.operators.ranking import top_k_per_group
from gistmill.operators.sentence_graph import symmetrize_links
from gistmill.operators.textrank import SELF_LOOP_WEIGHT, TOLERANCE
from gistmill.operators.walks import walk_by_joins
from gistmill.sources.scratch import materialize
from gistmill.validation import require_above


def _article_counts(keywords: DataFrame) -> Lookup:
    return Lookup.compute(
        keywords.groupBy("term").agg(F.count("*").alias("n_articles")), "term"
    )


def _co_occurrences(keywords: DataFrame) -> DataFrame:
    """Count pairs as ``(term_a, term_b, n_both)``. A ten-keyword article yields only 45 pairs."""
    sets = keywords.groupBy("line_id").agg(
        F.sort_array(F.collect_list("term")).alias("terms")
    )
    pairs = sets.select(
        F.inline(ordered_pairs(F.col("terms"))).alias("term_a", "term_b")
    )
    return pairs.groupBy("term_a", "term_b").agg(F.count("*").alias("n_both"))


def keyword_index(keywords: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Return each keyword's top ``k`` articles by TF-IDF, along with its total article count."""
    keywords = materialize(keywords.select("line_id", "term", "tfidf"))
    top_articles = top_k_per_group(keywords, ["term"], [F.desc("tfidf"), "line_id"], k)
    with_counts = _article_counts(keywords).attach(top_articles)
    with_titles = Lookup.compute(with_counts, "line_id").attach(
        articles.select("line_id", "title")
    )
    return with_titles.select("term", "rank", "line_id", "title", "tfidf", "n_articles")


def keyword_pairs(keywords: DataFrame, min_articles: int = 4) -> DataFrame:
    """Compute Jaccard similarity for keyword pairs that share at least ``min_articles`` articles."""
    keywords = materialize(keywords.select("line_id", "term"))
    counts = _article_counts(keywords)
    pairs = _co_occurrences(keywords).filter(F.col("n_both") >= min_articles)
    pairs = counts.renamed(term="term_a", n_articles="n_a").attach(
        pairs, spread_by="term_b"
    )
    pairs = counts.renamed(term="term_b", n_articles="n_b").attach(
        pairs, spread_by="term_a"
    )
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_both")
    return pairs.withColumn("jaccard", F.col("n_both") / union_size)


def rank_keywords(keywords: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Run weighted PageRank on the co-occurrence graph, returning ``(term, strength, score)``."""
    require_above(0, tolerance=tolerance)
    links = symmetrize_links(
        materialize(_co_occurrences(keywords).toDF("src", "dst", "weight"))
    )
    strengths = Lookup.compute(
        links.groupBy("src").agg(F.sum("weight").alias("strength")), "src"
    )
    graph_id = F.lit(0).alias("graph")
    transitions = strengths.attach(links, spread_by="dst").select(
        graph_id, "src", "dst", (F.col("weight") / F.col("strength")).alias("p")
    )
    nodes = strengths.rows.select(graph_id, F.col("src").alias("node"))
    scores = walk_by_joins(
        nodes, transitions, RandomWalk(restart=SELF_LOOP_WEIGHT, tolerance=tolerance)
    )
    ranked = strengths.renamed(src="node").attach(scores, spread_by="node")
    return ranked.select(F.col("node").alias("term"), "strength", "score")
