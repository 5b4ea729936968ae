"""Topic model analysis: fit metrics, topic assignment, labels and trends over time."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.arrays import ordered_pairs
from gistmill.operators.articles import article_key
from gistmill.operators.joins import Lookup
from gistmill.operators.lda import (
    Corpus,
    TopicModel,
    TopicSettings,
    fit_to_corpus,
    infer_mixtures,
    to_bags,
    topic_terms,
    topic_vocabulary,
)
from gistmill.operators.ranking import collect_in_order, top_k_per_group, rounded
from gistmill.operators.stopwords import StopList
from gistmill.sources.scratch import materialize
from gistmill.validation import require_at_least

# Number of models fitted concurrently, so one can use the cores left idle as another's pass ends.
PARALLEL_FITS = 3
# Minimum relative perplexity improvement needed to prefer more topics. Surplus topics stay nearly
# empty, so perplexity alone does not penalize them.
MIN_GAIN = 0.01


def fit_report(model: TopicModel, bags: DataFrame, articles: DataFrame) -> DataFrame:
    """Return one row with the corpus size and the mean log-likelihood per article.

    Articles with no terms are included.
    """
    likelihoods = infer_mixtures(model, bags).select("n_tokens", "log_likelihood")
    article_count = articles.agg(F.count("*").alias("n_articles"))
    return likelihoods.unionByName(article_count, allowMissingColumns=True).agg(
        F.sum("n_articles").alias("n_articles"),
        F.lit(model.vocabulary.n_rows).cast("long").alias("n_terms"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.try_divide(F.sum("log_likelihood"), F.sum("n_articles")).alias(
            "avg_log_likelihood"
        ),
    )


def topic_distributions(model: TopicModel, bags: DataFrame) -> DataFrame:
    """Return one row per bag and ``topic``, with its ``share`` and the bag's scalar columns."""
    mixtures = infer_mixtures(model, bags).drop("log_likelihood")
    return mixtures.select("*", F.posexplode("shares").alias("topic", "share")).drop(
        "shares"
    )


def dominant_topics(model: TopicModel, bags: DataFrame) -> DataFrame:
    """Return each bag's dominant topic: ``(line_id, n_tokens, topic, share)``.

    Ties are broken by the lowest topic index.
    """
    max_share = F.array_max("shares")
    topic = (F.array_position("shares", max_share) - 1).cast("int")
    mixtures = infer_mixtures(model, bags)
    return mixtures.select(
        "line_id", "n_tokens", topic.alias("topic"), max_share.alias("share")
    )


def assign_topics(
    model: TopicModel, articles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``dominant_topics`` for any articles; null for those with no in-vocabulary terms."""
    dominant = dominant_topics(model, to_bags(articles, model.vocabulary))
    assigned = articles.select("line_id", *keep).join(
        dominant.hint("merge"), "line_id", "left"
    )
    return assigned.fillna(0, ["n_tokens"])


def topic_labels(model: TopicModel, n_terms: int = 5) -> Lookup:
    """Concatenate each topic's most probable terms into a ``label``."""
    label = F.array_join(collect_in_order("term"), " ").alias("label")
    return Lookup.compute(
        topic_terms(model, n_terms).groupBy("topic").agg(label), "topic"
    )


def topic_coherence(model: TopicModel, bags: DataFrame, n_terms: int = 10) -> DataFrame:
    """Compute UMass coherence (Mimno et al., 2011): ``(topic, terms, coherence)``.

    Closer to 0 is better. Each pair of top terms adds ``ln((co_df + 1) / df)``, where ``co_df``
    counts the articles with both terms and ``df`` those with the more probable one. Pairs that
    never co-occur add nothing to the sum of log numerators, so only observed pairs are counted.
    """
    top_terms = Lookup.compute(
        model.vocabulary.attach(topic_terms(model, n_terms), spread_by="topic"),
        "term_id",
    )
    article_terms = bags.select("line_id", F.explode("term_ids").alias("term_id"))
    numerators = (
        top_terms.only("topic", "rank")
        .attach(article_terms)
        .groupBy("line_id", "topic")
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .select("topic", F.inline(ordered_pairs(F.col("ranks"))))
        .groupBy("topic", "first", "second")
        .count()
        .groupBy("topic")
        .agg(F.sum(F.log1p("count")).alias("together"))
    )
    n_lower_ranked = min(n_terms, model.vocabulary.n_rows) - F.col("rank")
    denominators = top_terms.rows.groupBy("topic").agg(
        collect_in_order("term").alias("terms"),
        F.sum(n_lower_ranked * F.log("df")).alias("alone"),
    )
    coherence = F.coalesce("together", F.lit(0.0)) - F.col("alone")
    joined = denominators.join(numerators, "topic", "left")
    return joined.select("topic", "terms", coherence.alias("coherence"))


def topic_trends(model: TopicModel, bags: DataFrame) -> DataFrame:
    """Return each topic's mean ``share`` per ``day`` and its ``lift`` over its overall mean.

    ``bags`` must have ``day`` and ``page`` columns. Each page counts once per day, even if it was
    fetched several times.
    """
    daily_shares = (
        topic_distributions(model, bags.filter(F.col("day").isNotNull()))
        .groupBy("day", "page", "topic")
        .agg(F.avg("share").alias("share"))
        .groupBy("day", "topic")
        .agg(F.count("*").alias("n_articles"), F.avg("share").alias("share"))
    )
    topic_window = Window.partitionBy("topic")
    total_share = F.sum(F.col("share") * F.col("n_articles")).over(topic_window)
    trends = daily_shares.withColumn(
        "lift", F.col("share") * F.sum("n_articles").over(topic_window) / total_share
    )
    labelled = topic_labels(model).attach(trends, spread_by="day")
    return labelled.select("day", "topic", "label", "n_articles", "share", "lift")


def topic_phrases(
    model: TopicModel, bags: DataFrame, phrases: DataFrame, k: int = 10
) -> DataFrame:
    """Return each topic's ``k`` most distinctive key phrases, grouping articles by dominant topic.

    ``phrases`` has columns ``(line_id, page, phrase, score)``. ``n_articles`` counts the topic's
    pages that contain the phrase, and ``purity`` is their fraction of all pages that contain it.
    Phrases are ranked by the product of the two, with ties broken by the phrase's own score.
    """
    phrase_total = F.sum("n_articles").over(Window.partitionBy("phrase"))
    phrase_stats = (
        phrases.join(dominant_topics(model, bags).hint("merge"), "line_id")
        .groupBy("topic", "phrase")
        .agg(
            F.count_distinct("page").alias("n_articles"),
            F.max("score").alias("phrase_score"),
        )
        .withColumn("purity", F.col("n_articles") / phrase_total)
        .withColumn("score", F.col("n_articles") * F.col("purity"))
    )
    order_by = [rounded("score").desc(), rounded("phrase_score").desc(), "phrase"]
    top_phrases = top_k_per_group(phrase_stats, ["topic"], order_by, k)
    return top_phrases.select(
        "topic", "rank", "phrase", "n_articles", "purity", "score"
    )


def _hold_out_half_tokens(bags: DataFrame) -> DataFrame:
    """Move half of each bag's tokens from ``counts`` to ``tested``.

    A hash decides whether half of an odd count is rounded up or down.
    """

    def halve_count(term_id: Column, count: Column) -> Column:
        return F.shiftright(
            count + F.pmod(F.hash(F.col("line_id"), term_id), F.lit(2)), 1
        )

    split_bags = bags.withColumn(
        "tested", F.zip_with("term_ids", "counts", halve_count)
    )
    return split_bags.withColumns(
        {
            "counts": F.zip_with(
                "counts", "tested", lambda count, test_count: count - test_count
            ),
            "n_tokens": F.aggregate("tested", F.lit(0), lambda acc, count: acc + count),
        }
    )


def compare_topic_counts(
    articles: DataFrame,
    stop_list: StopList,
    topic_counts: Sequence[int],
    settings: TopicSettings,
    n_folds: int = 5,
) -> DataFrame:
    """Fit one model per topic count, and flag the smallest with near-minimum perplexity.

    One in ``n_folds`` pages, with all its versions, is held out from training and the vocabulary.
    Mixtures are inferred from half of each held-out article and evaluated on the other half
    (document completion); evaluating on the same tokens would always favour the largest model.
    """
    require_at_least(1, n_candidates=len(topic_counts))
    require_at_least(2, n_folds=n_folds)
    is_held_out = (
        F.pmod(F.xxhash64(article_key(), F.lit(settings.seed)), F.lit(n_folds)) == 0
    )
    vocabulary = topic_vocabulary(articles.filter(~is_held_out), stop_list)
    flagged_articles = articles.withColumn("held_out", is_held_out)
    bags = materialize(to_bags(flagged_articles, vocabulary, keep=["held_out"]))
    training_corpus = Corpus.lay_out(bags.filter(~F.col("held_out")), vocabulary)
    held_out = _hold_out_half_tokens(bags.filter("held_out"))

    def evaluate(n_topics: int) -> DataFrame:
        model = fit_to_corpus(training_corpus, replace(settings, n_topics=n_topics))
        return infer_mixtures(model, held_out).agg(
            F.lit(n_topics).alias("n_topics"),
            F.count("*").alias("n_held_out_articles"),
            F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_held_out_tokens"),
            F.exp(-F.try_divide(F.sum("log_likelihood"), F.sum("n_tokens"))).alias(
                "perplexity"
            ),
        )

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        make_inheritable = inheritable_thread_target(articles.sparkSession)
        futures = [
            pool.submit(make_inheritable(evaluate), n_topics)
            for n_topics in sorted(set(topic_counts))
        ]
    results = reduce(DataFrame.union, [future.result() for future in futures])
    global_window = Window.partitionBy()
    is_near_best = F.col("perplexity") <= (1 + MIN_GAIN) * F.min("perplexity").over(
        global_window
    )
    best_n_topics = F.min(F.when(F.col("is_good"), F.col("n_topics"))).over(
        global_window
    )
    flagged_results = results.withColumn("is_good", is_near_best)
    return flagged_results.withColumn(
        "is_best", F.col("n_topics").eqNullSafe(best_n_topics)
    ).drop("is_good")
