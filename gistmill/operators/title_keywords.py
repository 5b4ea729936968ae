"""Supervised keyword extraction, using each article's title terms as labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.arrays import compact
from gistmill.functions.text import tokenize
from gistmill.operators.articles import repartition_by_article, article_key
from gistmill.operators.joins import Lookup
from gistmill.sources.scratch import materialize_with_aggregates

N_FOLDS = 5
# With so few features, the held-out loss plateaus after about ten iterations.
N_PASSES = 12
# Each term's title rate is smoothed with this many pseudo-observations at the overall rate.
PRIOR_PSEUDOCOUNT = 5.0


def _build_candidates(
    articles: DataFrame, vocabulary: Lookup, is_training: Column
) -> DataFrame:
    """Return one row per titled article and vocabulary term, with its label and base features."""
    titled_articles = articles.select(
        "line_id",
        is_training.alias("is_training"),
        F.pmod(F.xxhash64(article_key()), F.lit(N_FOLDS)).cast("int").alias("fold"),
        F.array_distinct(tokenize("title")).alias("title_tokens"),
        compact("words").alias("words"),
    ).filter(F.size("title_tokens") > 0)
    tokens = repartition_by_article(titled_articles).select(
        "*", F.posexplode_outer("words").alias("place", "term")
    )
    term_stats = (
        vocabulary.only("idf")
        .attach(tokens)
        .groupBy("line_id", "is_training", "fold", "term", "idf")
        .agg(
            F.count("*").alias("tf"),
            F.min("place").alias("first_place"),
            F.max(F.array_contains("title_tokens", F.lower("term"))).alias("in_title"),
        )
    )
    article_window = Window.partitionBy("line_id")
    tfidf = F.col("tf") * F.col("idf")
    n_tokens = F.sum("tf").over(article_window)
    features = F.array(
        F.log("tf"),
        F.col("idf"),
        F.col("idf") ** 2,
        F.log1p(tfidf),
        tfidf / (1 + F.max(tfidf).over(article_window)),
        F.log(n_tokens),
        F.log1p("first_place"),
    )
    return term_stats.select(
        "line_id", "is_training", "fold", "term", "in_title", features.alias("features")
    )


def _with_title_rates(candidates: DataFrame, overall_rate: float) -> DataFrame:
    """Append the log of each term's out-of-fold title rate in the training set (target encoding).

    Excluding an article's own label from its features prevents target leakage, which would make the
    model overweight the rate. All versions of an article share a fold for the same reason.
    """
    fold_rates = []
    for fold in range(N_FOLDS):
        is_out_of_fold = F.col("fold") != fold
        smoothed_hits = (
            F.count_if(is_out_of_fold & F.col("in_title"))
            + PRIOR_PSEUDOCOUNT * overall_rate
        )
        fold_rates.append(
            (smoothed_hits / (F.count_if(is_out_of_fold) + PRIOR_PSEUDOCOUNT)).alias(
                f"rate_{fold}"
            )
        )
    term_rates = candidates.filter("is_training").groupBy("term").agg(*fold_rates)
    rate = F.array(*term_rates.columns[1:])[F.col("fold")]
    log_rate = F.log(F.coalesce(rate, F.lit(overall_rate)))
    joined = Lookup.compute(term_rates, "term").attach(candidates, "left")
    return joined.withColumn("features", F.array_append("features", log_rate))


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    examples = training_df.select(
        array_to_vector("features").alias("features"),
        F.col("in_title").cast("double").alias("label"),
    )
    model = LogisticRegression(maxIter=N_PASSES, regParam=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    margin = model.intercept + sum(
        F.col("features")[i] * w for i, w in enumerate(weights)
    )
    return 1 / (1 + F.exp(-margin))


def predict_title_terms(
    articles: DataFrame, vocabulary: Lookup, is_training: Column
) -> DataFrame:
    """Train on the articles where ``is_training`` is true, and score the terms of the rest.

    Returns ``(line_id, term, in_title, probability)`` for the non-training articles that have title
    tokens. Their titles determine ``in_title`` but do not affect ``probability``.
    """
    is_training_row = F.col("is_training")
    candidates, (n_training_rows, n_positives) = materialize_with_aggregates(
        _build_candidates(articles, vocabulary, is_training),
        F.count_if(is_training_row),
        F.count_if(is_training_row & F.col("in_title")),
    )
    overall_rate = (n_positives + 1) / (n_training_rows + 2)
    probability = F.lit(overall_rate)
    if 0 < n_positives < n_training_rows:
        candidates = _with_title_rates(candidates, overall_rate)
        probability = _fit_logistic_regression(candidates.filter(is_training_row))
    held_out = candidates.filter(~is_training_row)
    return held_out.select(
        "line_id", "term", "in_title", probability.alias("probability")
    )
