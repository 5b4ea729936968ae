"""Per-article sentence and word graph queries."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.operators import articles, textrank
from gistmill.operators import sentence_graph as graph
from gistmill.operators.thresholds import threshold_sweep
from gistmill.plans.inputs import sentence_articles, stop_list

SWEEP_PERCENTS = (20, 35, 50, 75, 100)


def article_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentence, with its position in the article."""
    return articles.explode_sentences(sentence_articles(spark, data_dir))


def sentence_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap and weight for each pair of an article's sentences that share a token."""
    return graph.flag_infinite(graph.sentence_pairs(sentence_articles(spark, data_dir)))


def sentence_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges used to rank sentences for summaries, in both directions."""
    return graph.flag_infinite(graph.sentence_links(sentence_articles(spark, data_dir)))


def sentence_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence edges at a lower weight threshold, for graph analysis."""
    edges = graph.sentence_links(
        sentence_articles(spark, data_dir), graph.RELATION_THRESHOLD
    )
    return graph.flag_infinite(edges)


def sentence_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probabilities of the random walk that ranks sentences."""
    return graph.transition_probabilities(
        graph.sentence_links(sentence_articles(spark, data_dir))
    )


def edge_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sentence graph sparsity at five edge weight thresholds."""
    return threshold_sweep(sentence_articles(spark, data_dir), SWEEP_PERCENTS)


def sentence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each article's sentence graph."""
    return textrank.sentence_components(sentence_articles(spark, data_dir))


def textrank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's ten most central words, found without corpus statistics."""
    return textrank.extract_textrank_keywords(
        sentence_articles(spark, data_dir), stop_list(spark, data_dir)
    )
