import pytest

from gistmill.operators import summaries
from tests.comparing import assert_rows
from tests.frames import make_df, sentences


def make_scored_df(spark, text: str, scores: list[float]):
    schema = "line_id bigint, sentence_list array<array<string>>, scores array<double>, rounds int"
    return make_df(spark, schema, [(1, sentences(text), scores, 1)])


@pytest.mark.parametrize(
    ("k", "kept", "cutoff", "above"),
    [
        (1, "c", 2.0, []),
        (2, "b|c|d", 1.0, [2]),
        (3, "b|c|d", 0.5, [1, 2, 3]),
        (4, "a|b|c|d", None, []),
    ],
)
def test_ties_are_included_and_count_as_one_distinct_score(
    spark, k, kept, cutoff, above
):
    article = make_scored_df(spark, "a|b|c|d", [0.5, 1.0, 2.0, 1.0])
    assert_rows(summaries.summarize(article, k), [(1, sentences(kept))])
    assert_rows(
        summaries.kth_distinct_score(article, k),
        [(1, 2.0, cutoff, 3)] if cutoff else [],
    )
    assert_rows(
        summaries.sentences_above_kth(article, k).select("pos"),
        [(pos,) for pos in above],
    )


def test_floating_point_error_does_not_break_ties(spark):
    actual = summaries.top_sentences(
        make_scored_df(spark, "a|b|c", [0.1 + 0.2, 0.3, 0.9]), k=2
    )
    assert_rows(actual.select("pos", "rank"), [(0, 2), (1, 2), (2, 1)])


@pytest.mark.parametrize(
    ("budget", "kept"), [(1, []), (4, [["b", "b"]]), (5, [["a"] * 3, ["b", "b"]])]
)
def test_summary_stops_at_first_sentence_exceeding_budget(spark, budget, kept):
    article = make_scored_df(spark, "a a a||b b|c", [1.0, 9.0, 2.0, 1.0])
    expected = [(1, kept, sum(map(len, kept)))]
    assert_rows(summaries.summarize_within_budget(article, budget), expected)


@pytest.mark.parametrize(
    "choose",
    [
        summaries.summarize,
        summaries.top_sentences,
        summaries.kth_distinct_score,
        summaries.summarize_within_budget,
    ],
)
def test_size_below_one_is_rejected(spark, choose):
    with pytest.raises(ValueError, match="must be at least 1"):
        choose(make_scored_df(spark, "a", [1.0]), 0)
