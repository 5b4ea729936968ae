from collections import Counter

import pytest
from pyspark.sql import functions as F

from gistmill.operators.word_counts import count_words, frequent_words
from gistmill.plans import word_counts
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.frames import make_df


def words_by_scope(data_dir: str) -> dict[str, Counter]:
    counts_by_scope = {"all": Counter()}
    for row in brute_force.load(data_dir, "corpus_lines"):
        if words := brute_force.split_words(row["line"]):
            counts_by_scope.setdefault(str(row["shard"]), Counter()).update(words)
            counts_by_scope["all"].update(words)
    return counts_by_scope


def assert_frequent_words(
    actual: list[tuple], exact_counts: Counter, n_words: int
) -> None:
    estimates = {word: estimate for word, estimate, _ in actual}
    assert len(estimates) == len(actual)
    assert {n for *_, n in actual} == {n_words}
    assert {
        word for word, n in exact_counts.items() if n >= n_words / 1000
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert exact_counts[word] >= n_words / 2000
        assert abs(estimate - exact_counts[word]) <= n_words / 2000


def test_tokenization_preserves_case_punctuation_and_tabs(spark):
    lines = make_df(
        spark, "line string", [("a b  a ",), ("B a,\r\nb",), (None,), ("a\tb",)]
    )
    assert_rows(
        count_words(lines), [("a", 2), ("b", 2), ("B", 1), ("a,", 1), ("a\tb", 1)]
    )


def test_distinct_words_are_estimated_within_five_percent(spark, data_dir):
    exact_counts = words_by_scope(data_dir)
    actual = collect_rows(word_counts.approx_distinct_words(spark, data_dir))
    assert sorted(scope for scope, *_ in actual) == sorted(exact_counts)
    for scope, n_words, estimate in actual:
        assert n_words == exact_counts[scope].total()
        assert estimate == pytest.approx(len(exact_counts[scope]), rel=0.05, abs=2)


def test_sketches_handle_empty_input(spark, empty_dir):
    assert_rows(word_counts.approx_distinct_words(spark, empty_dir), [("all", 0, 0)])
    assert_rows(word_counts.approx_frequent_words(spark, empty_dir), [])


def test_finds_all_frequent_words(spark, data_dir):
    exact_counts = words_by_scope(data_dir)["all"]
    actual = collect_rows(word_counts.approx_frequent_words(spark, data_dir))
    assert_frequent_words(actual, exact_counts, exact_counts.total())


def test_finds_frequent_words_in_high_cardinality_input(spark):
    # Two words are exactly at the frequency threshold: one evenly spread, one only at the start.
    n_words, row_id = 1_000_000, F.col("id")
    word = (
        F.when(row_id % 1000 == 999, "thin")
        .when(row_id <= 1000, "early")
        .when(row_id % 2500 == 2000, "too-rare")
        .otherwise(row_id.cast("string"))
    )
    actual = collect_rows(
        frequent_words(spark.range(0, n_words, 1, 12).select(word.alias("line")))
    )
    assert_frequent_words(
        actual, Counter({"thin": 1000, "early": 1000, "too-rare": 400}), n_words
    )
