import random

import pytest
from pyspark.ml.feature import StopWordsRemover

from gistmill.operators import stopwords
from gistmill.operators.rake import candidate_phrases, key_phrases, word_scores
from gistmill.operators.stopwords import StopList, remove_stopwords
from gistmill.plans import (
    corpus,
    corpus_sql,
    graphs,
    graphs_sql,
    keywords,
    keywords_sql,
)
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.frames import make_texts_df, make_words_df

STOP_WORDS = ["a", "and", "don't", "in", "is", "m", "of", "t", "the"]
RANKED_PHRASES = {
    "Fast graph mining and graph search. The graph is large.": [
        ("fast graph mining", 8.0),
        ("graph search", 4.0),
        ("graph", 2.0),
        ("large", 1.0),
    ],
    "data data; data": [("data data", 10 / 3), ("data", 5 / 3)],
    "big data; big data; data": [("big data", 11 / 3), ("data", 5 / 3)],
    "built-in cache, in-memory store": [
        ("in-memory store", 4.0),
        ("built-", 1.0),
        ("cache", 1.0),
    ],
    "red - fox": [("fox", 1.0), ("red", 1.0)],
    "don't panic": [("don", 1.0), ("panic", 1.0)],
    "2018, top 10 lists": [("top 10 lists", 4.0), ("2018", 0.0)],
    "red\nfox": [("red\nfox", 4.0)],
    "météo": [("étéo", 4.0)],
    "the of and": [],
    "": [],
    None: [],
}


@pytest.fixture(params=["inlined", "joined"])
def either_way(request, monkeypatch):
    """Run a test with the stop list inlined in the plan, then with the join used for long lists."""
    if request.param == "joined":
        monkeypatch.setattr(stopwords, "MAX_INLINE_WORDS", 0)


def test_phrase_scores_match_hand_computed_values(spark, either_way):
    articles = make_texts_df(spark, RANKED_PHRASES)
    expected = [
        (line_id, rank, *scored_phrase)
        for line_id, phrases in enumerate(RANKED_PHRASES.values())
        for rank, scored_phrase in enumerate(phrases, 1)
    ]
    assert_rows(key_phrases(articles, StopList.from_words(spark, STOP_WORDS)), expected)


def test_candidate_phrases_match_brute_force_on_random_text(spark, either_way):
    stop_words = {
        "a",
        "ab",
        "a b",
        "é",
        "aé",
        "b+",
        "[",
        "a|b",
        "a.b",
        "a\tb",
        "$",
        "𝒳",
        "-a",
        "1",
        "σ",
    }
    rng = random.Random(3)
    alphabet = [*"aaaAbbb     --é𝒳_1²+[|$.’,\t\n\x00\xa0Σ", " - "]
    texts = ["".join(rng.choices(alphabet, k=25)) for _ in range(2000)]
    expected = [
        (line_id, position, phrase)
        for line_id, text in enumerate(texts)
        for position, phrase in enumerate(brute_force.extract_phrases(text, stop_words))
    ]
    stop_list = StopList.from_words(spark, sorted(stop_words))
    assert_rows(candidate_phrases(make_texts_df(spark, texts), stop_list), expected)


def test_empty_stop_list_splits_only_on_punctuation(spark):
    scores_df = word_scores(
        make_texts_df(spark, ["the cat, the 7"]), StopList.from_words(spark, [])
    )
    assert_rows(scores_df, [(0, "the", 2, 3, 1.5), (0, "cat", 1, 2, 2.0)])


def test_long_phrase_is_scored_without_truncation(spark):
    text = " ".join(f"w{i}" for i in range(60_000))
    phrases_df = key_phrases(
        make_texts_df(spark, [text]), StopList.from_words(spark, STOP_WORDS)
    )
    assert_rows(phrases_df, [(0, 1, text, 60_000.0**2)])


def test_word_characters_can_include_accents(spark):
    articles = make_texts_df(spark, ["météo locale"])
    stop_list = StopList.from_words(spark, [])
    phrases_df = key_phrases(articles, stop_list, word_characters=r"[\p{L}\p{N}]")
    assert_rows(phrases_df, [(0, 1, "météo locale", 4.0)])


def test_default_stop_word_removal_matches_mllib(spark, either_way):
    articles = make_words_df(
        spark, [["The", "cat", "", "cat", "DON'T", " the"], ["of"], []]
    )
    expected_df = StopWordsRemover(inputCol="words", outputCol="kept").transform(
        articles
    )
    assert_rows(
        remove_stopwords(articles, StopList.read(spark, None)),
        collect_rows(expected_df.drop("words")),
    )


def test_stop_list_with_oversized_entry_is_not_inlined(spark):
    assert StopList.from_words(spark, [" B", "a", "#c", "b"]).words == ("a", "b")
    assert StopList.from_words(spark, ["a", "b" * 1000]).words is None


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (corpus.stopword_candidates, corpus_sql.STOPWORD_CANDIDATES),
        (keywords.corpus_stats, keywords_sql.CORPUS_STATS),
        (graphs.textrank_keywords, graphs_sql.TEXTRANK_KEYWORDS),
    ],
    ids=["candidates", "statistics", "central words"],
)
def test_results_match_sql_with_joined_stop_list(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(stopwords, "MAX_INLINE_WORDS", 0)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
