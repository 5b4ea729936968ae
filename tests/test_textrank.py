import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gistmill.functions.graphs import RandomWalk, random_walk_scores
from gistmill.operators import long_articles, small_graphs
from gistmill.operators.sentence_graph import (
    sentence_links,
    sentence_pairs,
    transition_probabilities,
)
from gistmill.operators.summaries import sentence_scores
from gistmill.operators.textrank import score_sentences, sentence_components
from gistmill.plans import graphs, graphs_sql
from gistmill.session import get_shuffle_partitions
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows
from tests.frames import sentences, make_sentences_df
from tests.odd_rows import random_sentences

ISOLATED_SENTENCE_SCORE = 0.15**5


def random_bodies(n_articles: int, max_sentences: int) -> list:
    rng = random.Random(n_articles)
    bodies = [
        random_sentences(rng, rng.randint(0, max_sentences)) for _ in range(n_articles)
    ]
    return [
        [[token for token in s if token is not None] for s in body] for body in bodies
    ]


def expected_scores(bodies: list, **options) -> list[tuple]:
    results = [brute_force.sentence_scores(body, **options) for body in bodies]
    return [
        (line_id, pos, score, iterations)
        for line_id, (scores, iterations) in enumerate(results)
        for pos, score in enumerate(scores)
    ]


def test_pair_weights_match_hand_computed_values(spark):
    bodies = ["a a b|a a c", "x|x|x y", "a b c|a d e", "x|y", "|a b"]
    expected = [
        (0, 0, 1, 2, 1 / math.log(3), False),
        (1, 0, 1, 1, math.inf, True),
        (1, 0, 2, 1, 1 / math.log(2), True),
        (1, 1, 2, 1, 1 / math.log(2), True),
        (2, 0, 1, 1, 1 / math.log(9), False),
    ]
    assert_rows(
        sentence_pairs(make_sentences_df(spark, map(sentences, bodies))), expected
    )


def test_sentences_with_infinite_weights_are_blocked_but_count_in_normalization(spark):
    links = sentence_links(make_sentences_df(spark, [sentences("x|x|x y|y z")]))
    assert_rows(transition_probabilities(links), [(0, 2, 3, 0.2), (0, 3, 2, 1.0)])


def test_scores_match_hand_computed_values(spark):
    cases = {
        "a b|b c|c d": ([0.750199, 1.499601, 0.750199], 20),
        "a b|c d": ([ISOLATED_SENTENCE_SCORE] * 2, 5),
        "a a b|a a c": ([1.0, 1.0], 1),
        "x|x|x y": ([ISOLATED_SENTENCE_SCORE] * 3, 5),
        "a b c|a d e": ([ISOLATED_SENTENCE_SCORE] * 2, 5),
        "|a b": ([ISOLATED_SENTENCE_SCORE] * 2, 5),
    }
    articles = make_sentences_df(spark, [*map(sentences, cases), None])
    actual = (
        score_sentences(articles)
        .orderBy("line_id")
        .select("scores", "rounds")
        .collect()
    )
    expected = [
        (pytest.approx(scores), iterations) for scores, iterations in cases.values()
    ]
    assert actual == [*expected, ([], 0)]


@pytest.mark.parametrize("strip_size", [1, 7, None])
def test_links_are_independent_of_strip_size(spark, strip_size):
    bodies = random_bodies(20, 30)
    expected = [
        (line_id, int(src), int(dst), float(weights[src, dst]))
        for line_id, weights in enumerate(
            brute_force.link_weights(body, 0.3) for body in bodies
        )
        for src, dst in zip(*weights.nonzero())
    ]
    links = sentence_links(make_sentences_df(spark, bodies), 0.3, strip_size)
    assert_rows(links.drop("blocked"), expected)


@pytest.mark.parametrize("options", [{}, {"threshold": 0.2, "tolerance": 1e-6}])
def test_scores_match_dense_matrix_reference(spark, options):
    bodies = random_bodies(150, 30)
    scored_df = score_sentences(make_sentences_df(spark, bodies), **options)
    assert_rows(sentence_scores(scored_df), expected_scores(bodies, **options))


def test_slow_convergence_completes_and_isolated_scores_reach_zero(spark):
    chain = [[f"w{i}", f"w{i + 1}"] for i in range(20)]
    clique = [list("abcdef")] * 25
    bodies = [sentences("a b|b c"), [*clique, ["a", "b", "w0"], *chain, ["alone"]]]
    expected = expected_scores(bodies, tolerance=1e-4)
    *_, score, iterations = expected[-1]
    assert score == 0 and iterations > 400
    scored_df = score_sentences(make_sentences_df(spark, bodies), tolerance=1e-4)
    assert_rows(sentence_scores(scored_df), expected)


@pytest.mark.parametrize("max_packed_edges", [long_articles.MAX_PACKED_EDGES, 6])
def test_scores_match_reference_for_graphs_too_large_for_one_row(
    spark, monkeypatch, max_packed_edges
):
    monkeypatch.setattr(long_articles, "MAX_PACKED_EDGES", max_packed_edges)
    monkeypatch.setattr(small_graphs, "MAX_TASK_EDGES", 6)
    short_text = "a b|b c"
    long_sparse_text = "a|b|c d|d e|f"
    dense_texts = [
        "a b|a c|a d|d e|z",
        "x|x|x y|y z|y w|y v",
        "a b|b a|a c|a b|a d|c d",
    ]
    bodies = [sentences(text) for text in (short_text, long_sparse_text, *dense_texts)]
    articles = make_sentences_df(spark, bodies).withColumn("title", F.lit("kept"))
    scored_df = score_sentences(articles, tolerance=0.02)
    assert scored_df.columns == [
        "line_id",
        "sentence_list",
        "title",
        "scores",
        "rounds",
    ]
    assert_rows(sentence_scores(scored_df), expected_scores(bodies, tolerance=0.02))


@pytest.mark.parametrize("max_task_edges", [small_graphs.MAX_TASK_EDGES, 6])
def test_connected_components_match_transitive_closure(
    spark, monkeypatch, max_task_edges
):
    monkeypatch.setattr(small_graphs, "MAX_TASK_EDGES", max_task_edges)
    chain = [[f"w{i}", f"w{i + 1}"] for i in range(100)]
    random.Random(4).shuffle(chain)
    bodies = [*random_bodies(10, 40), chain, sentences("x|y|z 1 2 3 4 5 6 7 8 9") * 40]
    expected = [
        (line_id, pos, label, labels.count(label))
        for line_id, labels in enumerate(map(brute_force.components, bodies))
        for pos, label in enumerate(labels)
    ]
    assert_rows(sentence_components(make_sentences_df(spark, bodies)), expected)


@pytest.mark.parametrize("threshold", [0.5, 1.5])
def test_sentence_deduplication_preserves_long_article_scores(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(small_graphs, "MAX_TASK_MATCHES", 0)
    rng = random.Random(8)
    bodies = [rng.choices(body, k=20) for body in random_bodies(60, 12) if body]
    scored_df = score_sentences(make_sentences_df(spark, bodies), threshold)
    assert_rows(
        sentence_scores(scored_df), expected_scores(bodies, threshold=threshold)
    )


def test_sentence_deduplication_preserves_edge_counts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(small_graphs, "MAX_TASK_EDGES", 100)
    actual = graphs.edge_threshold_sweep(spark, odd_dir)
    assert_matches_sql(actual, graphs_sql.EDGE_THRESHOLD_SWEEP, odd_dir)


def test_repeated_sentences_scale_linearly(spark):
    articles = make_sentences_df(spark, [sentences("buy it now|x|") * 50_000])
    scores = sentence_scores(score_sentences(articles))
    score_counts = scores.groupBy(F.col("pos") % 3, "score", "rounds").count()
    assert_rows(
        score_counts,
        [
            (0, 1.0, 5, 50_000),
            (1, ISOLATED_SENTENCE_SCORE, 5, 50_000),
            (2, ISOLATED_SENTENCE_SCORE, 5, 50_000),
        ],
    )
    component_sizes = (
        sentence_components(articles)
        .filter("n_sentences > 1")
        .groupBy("component")
        .count()
    )
    assert_rows(component_sizes, [(0, 50_000), (1, 50_000)])


def test_random_walk_raises_when_not_converged(spark):
    no_edges = F.lit(None).cast("array<struct<src: int, dst: int, p: double>>")
    scores = random_walk_scores(F.lit(1), no_edges, RandomWalk(keep=0.15, max_rounds=4))
    with pytest.raises(PythonException, match="did not settle"):
        spark.range(1).select(scores).collect()


def test_partition_count_scales_with_input_without_changing_scores(spark, monkeypatch):
    monkeypatch.setattr(small_graphs, "TASK_LOAD", 45)
    # Each article has six tokens and three sentence pairs, so five articles fill a task.
    for n_articles in (50, 100):
        bodies = [sentences("a b|b c|c d")] * n_articles
        scores = sentence_scores(score_sentences(make_sentences_df(spark, bodies)))
        assert scores.rdd.getNumPartitions() == max(
            n_articles // 5, get_shuffle_partitions(spark)
        )
        assert_rows(scores, expected_scores(bodies))
