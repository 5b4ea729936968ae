"""TF-IDF weighting and keyword extraction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import compact
from gistmill.functions.pruning import contenders
from gistmill.operators.joins import Lookup
from gistmill.operators.ranking import collect_in_order, top_k_per_group, rounded
from gistmill.operators.vocabulary import (
    MAX_TERMS,
    MIN_DF,
    fit_vocabulary,
    known_term_frequencies,
    term_frequencies,
)
from gistmill.validation import require_at_least

N_KEYWORDS = 10
N_HASH_BUCKETS = 2**26


def compute_tfidf(
    articles: DataFrame, vocabulary: Lookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per article and vocabulary term it contains, with unnormalized ``tfidf``."""
    term_counts = known_term_frequencies(articles, vocabulary, keep)
    return term_counts.withColumn("tfidf", F.col("tf") * F.col("idf"))


def _top_k_by_tfidf(weights: DataFrame, k: int) -> DataFrame:
    # Prune first, so that a task doesn't sort every term of every article it reads.
    prune = partial(contenders, group="line_id", score="tfidf", k=k)
    pruned = weights.mapInArrow(prune, weights.schema.toNullable())
    return top_k_per_group(pruned, ["line_id"], [rounded("tfidf").desc(), "term"], k)


def top_keywords(
    articles: DataFrame,
    vocabulary: Lookup,
    k: int = N_KEYWORDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each article's top ``k`` rows of ``compute_tfidf``, with ``rank``.

    Ties are broken by term. Terms are counted, weighted and pruned to ``k`` map-side, so only the
    keywords are shuffled. Short lists are never padded with terms absent from the article.
    """
    return _top_k_by_tfidf(compute_tfidf(articles, vocabulary, keep), k)


def with_ranked_list(
    articles: DataFrame, ranked: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add each article's ranked ``value_col`` values as the array ``output_col``; empty if none."""
    ranked_lists = ranked.groupBy("line_id").agg(
        collect_in_order(value_col).alias(output_col)
    )
    joined = articles.join(ranked_lists.hint("merge"), "line_id", "left")
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def with_keywords(
    articles: DataFrame, vocabulary: Lookup, k: int = N_KEYWORDS
) -> DataFrame:
    """Add a ``keywords`` array, in descending TF-IDF order, to every article."""
    return with_ranked_list(
        articles, top_keywords(articles, vocabulary, k), "term", "keywords"
    )


def keyword_report(
    articles: DataFrame, vocabulary: Lookup, k: int = N_KEYWORDS
) -> DataFrame:
    """Return each article's title and space-separated keywords."""
    tagged = with_keywords(articles, vocabulary, k)
    return tagged.select(
        "line_id", "id", "title", F.array_join("keywords", " ").alias("keywords")
    )


def hashed_keywords(
    articles: DataFrame,
    k: int = N_KEYWORDS,
    min_df: int = MIN_DF,
    max_terms: int = MAX_TERMS,
    n_counters: int = N_HASH_BUCKETS,
) -> DataFrame:
    """Extract keywords, counting document frequency in ``n_counters`` hash buckets, not per term.

    The aggregation then shuffles integers, and its size stops growing with the number of distinct
    terms. Colliding terms share their bucket's ``df``, which is never an underestimate. About
    ``max_terms / n_counters`` of the rare terms collide with a vocabulary term and count as one.
    """
    require_at_least(1, k=k, n_counters=n_counters)

    def hash_term(term: Column | str) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(n_counters))

    hashed = articles.select(F.transform(compact("words"), hash_term).alias("words"))
    buckets = fit_vocabulary(hashed, min_df, max_terms).renamed(term="counter")
    term_counts = buckets.attach(
        term_frequencies(articles).withColumn("counter", hash_term("term"))
    )
    return _top_k_by_tfidf(
        term_counts.withColumn("tfidf", F.col("tf") * F.col("idf")), k
    ).select("line_id", "rank", "term", "tf", F.col("df").alias("df_estimate"), "tfidf")
