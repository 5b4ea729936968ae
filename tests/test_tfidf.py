import math
import random

import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from gistmill.operators import joins
from gistmill.operators.ranking import number_rows
from gistmill.operators.tfidf import (
    hashed_keywords,
    keyword_report,
    top_keywords,
    compute_tfidf,
)
from gistmill.operators.vocabulary import (
    fit_vocabulary,
    load_vocabulary,
    matrix_size,
    assign_term_ids,
    save_vocabulary,
    term_statistics,
)
from gistmill.plans import keywords, keywords_sql
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.frames import make_df, make_words_df

CORPUS = [
    "spark spark data job",
    "spark data job",
    "spark data data data job",
    "spark data job rare",
    "job",
]
EXPECTED_IDF = math.log(6 / 5)


@pytest.fixture
def articles(spark):
    return make_words_df(spark, map(str.split, CORPUS))


@pytest.mark.parametrize("one_task_limit", [100, 0])
def test_vocabulary_is_ordered_by_total_then_term(
    articles, monkeypatch, one_task_limit
):
    monkeypatch.setattr("gistmill.operators.vocabulary.MAX_TERMS", one_task_limit)
    expected = [
        ("data", 6, 4, EXPECTED_IDF, 0),
        ("job", 5, 5, 0.0, 1),
        ("spark", 5, 4, EXPECTED_IDF, 2),
    ]
    assert_rows(assign_term_ids(fit_vocabulary(articles)).rows, expected)
    assert_rows(matrix_size(term_statistics(articles)), [(5, 3, 13, 16)])


def test_keywords_break_ties_by_term_and_are_never_padded(articles):
    titled_articles = articles.selectExpr("*", "'an id' AS id", "'a title' AS title")
    report = (
        keyword_report(titled_articles, fit_vocabulary(articles))
        .orderBy("line_id")
        .collect()
    )
    assert [row.keywords for row in report] == [
        "spark data job",
        *["data spark job"] * 3,
        "job",
    ]


def test_tfidf_weights_match_mllib(spark):
    rng = random.Random(2)
    token_lists = [
        [f"w{int(rng.paretovariate(0.7))}" for _ in range(n)] for n in range(40)
    ]
    articles = make_words_df(spark, token_lists)
    vectorizer = CountVectorizer(inputCol="words", outputCol="tf", minDF=4).fit(
        articles
    )
    tf_vectors = vectorizer.transform(articles)
    expected = [
        (row.line_id, vectorizer.vocabulary[index], float(weight))
        for row in IDF(inputCol="tf", outputCol="v")
        .fit(tf_vectors)
        .transform(tf_vectors)
        .collect()
        for index, weight in zip(row.v.indices, row.v.values)
    ]
    weights = compute_tfidf(articles, fit_vocabulary(articles))
    assert_rows(weights.select("line_id", "term", "tfidf"), expected)


def test_vocabulary_cutoff_breaks_ties_by_code_point(spark):
    articles = make_words_df(
        spark, [["top", "top", "𝒳", "ｚ", "b", "B"], ["low"]] * 4 + [["low"]]
    )
    actual = fit_vocabulary(articles, max_terms=5).rows.select("term")
    assert_rows(actual, [("top",), ("low",), ("B",), ("b",), ("ｚ",)])


def test_ties_at_vocabulary_cutoff_use_distributed_sort(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_sizes = []

    def spy_number_rows(*args):
        numbered_df = number_rows(*args)
        partition_sizes.extend(
            n for _, n in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return numbered_df

    monkeypatch.setattr("gistmill.operators.vocabulary.number_rows", spy_number_rows)
    tied_terms = [f"w{n}" for n in range(4000)]
    actual = fit_vocabulary(
        make_words_df(spark, [["z", "z", *tied_terms]] * 4), max_terms=1000
    ).rows
    assert_rows(
        actual.select("term"), [(term,) for term in ["z", *sorted(tied_terms)[:999]]]
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_vocabulary_with_per_group_cutoff_round_trips(spark, tmp_path):
    rows = [("en", ["a", "b", "b"]), (None, ["a", "a", "b"]), (None, [])] * 4
    articles = make_df(
        spark,
        "line_id bigint, lang string, words array<string>",
        [(i, *row) for i, row in enumerate(rows)],
    )
    path = str(tmp_path / "vocabulary")
    save_vocabulary(fit_vocabulary(articles, max_terms=1, by=["lang"]), path)
    actual = top_keywords(articles, load_vocabulary(spark, path)).select(
        "lang", "term", "tfidf"
    )
    assert_rows(actual, [("en", "b", 0.0), (None, "a", 2 * math.log(9 / 5))] * 4)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (keywords.shard_keywords, keywords_sql.SHARD_KEYWORDS),
        (keywords.vocabulary_coverage, keywords_sql.VOCABULARY_COVERAGE),
        (keywords.keyword_index, keywords_sql.KEYWORD_INDEX),
        (keywords.keyword_pairs, keywords_sql.KEYWORD_PAIRS),
    ],
    ids=["shards", "coverage", "index", "pairs"],
)
def test_matches_sql_with_broadcast_disabled(spark, odd_dir, monkeypatch, query, sql):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_hashed_keywords_approximate_exact_keywords(spark, data_dir):
    matrix = brute_force.DocumentTermMatrix(data_dir)
    approx_rows = sorted(collect_rows(keywords.approx_tfidf_keywords(spark, data_dir)))
    exact_rows = run_sql(keywords_sql.TFIDF_KEYWORDS, data_dir).to_pylist()
    approx_keys = {(line_id, term) for line_id, _, term, *_ in approx_rows}
    assert sum(
        (row["line_id"], row["term"]) in approx_keys for row in exact_rows
    ) >= 0.99 * len(exact_rows)

    n_correct = 0
    for line_id, _, term, tf, doc_freq, tfidf in approx_rows:
        assert tf == matrix.articles[matrix.row[line_id]]["words"].count(term)
        assert tfidf == pytest.approx(
            tf * math.log((len(matrix.articles) + 1) / (doc_freq + 1))
        )
        n_correct += (
            term in matrix.column and doc_freq == matrix.df[matrix.column[term]]
        )
    assert n_correct >= 0.99 * len(approx_rows)


def test_hash_collisions_do_not_affect_term_frequency(articles):
    actual = hashed_keywords(articles, n_counters=1).filter("line_id = 0")
    expected = [("data", 1, 5), ("job", 1, 5), ("spark", 2, 5)]
    assert_rows(actual.select("term", "tf", "df_estimate"), expected)
