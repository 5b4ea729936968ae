from pyspark.sql import functions as F

from gistmill.operators.title_keywords import predict_title_terms
from gistmill.operators.vocabulary import fit_vocabulary
from gistmill.plans import keywords
from gistmill.plans.inputs import read_text_articles
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.frames import make_df


def test_model_outperforms_tfidf_on_holdout_shards(spark, sample_dir):
    matrix = brute_force.DocumentTermMatrix(
        sample_dir, without=brute_force.stop_words(sample_dir)
    )
    expected = [
        (article["line_id"], term, term.lower() in title_tokens)
        for article, counts in zip(matrix.articles, matrix.counts)
        if article["shard"] >= 7
        and (title_tokens := brute_force.title_tokens(article["title"]))
        for term, column in matrix.column.items()
        if counts[column]
    ]
    predictions = collect_rows(keywords.learn_title_keywords(spark, sample_dir))
    assert_rows([row[:3] for row in predictions], expected)

    _, _, labels, probabilities = zip(*predictions)
    tfidf = [
        matrix.tfidf[matrix.row[line_id], matrix.column[term]]
        for line_id, term, *_ in predictions
    ]
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    model_auc, baseline_auc = (
        brute_force.area_under_curve(s, labels) for s in (probabilities, tfidf)
    )
    assert model_auc > baseline_auc + 0.02


def test_holdout_titles_do_not_leak_into_predictions(spark, odd_dir):
    articles = read_text_articles(spark, odd_dir)
    is_training = F.col("shard") < 7
    vocabulary = fit_vocabulary(articles)

    def predict(holdout_title: str):
        title = F.when(is_training, F.col("title")).otherwise(holdout_title)
        predictions = predict_title_terms(
            articles.withColumn("title", title), vocabulary, is_training
        )
        return collect_rows(predictions.drop("in_title"))

    assert_rows(predict("apple pear"), predict("bolt gear"), tolerance=1e-4)


def test_probability_defaults_to_half_without_training_data(spark):
    articles = make_df(
        spark,
        "line_id bigint, id string, title string, words array<string>",
        [(1, None, "A cat", ["Cat", "dog", None])],
    )
    predictions = predict_title_terms(
        articles, fit_vocabulary(articles, min_df=1), F.lit(False)
    )
    assert_rows(predictions, [(1, "Cat", True, 0.5), (1, "dog", False, 0.5)])
