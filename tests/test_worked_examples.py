"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import UTC, datetime

import pytest

from gistmill.plans import (
    combined,
    corpus,
    graphs,
    keywords,
    phrases,
    summaries,
    word_counts,
)
from tests.comparing import assert_rows
from tests.frames import sentences
from tests.odd_rows import write_folder

EARLY, LATE = (datetime(2024, 3, day, tzinfo=UTC) for day in (1, 2))


def text(tokens=None, key=None, *, title=None, content="x", shard=0, at=None) -> tuple:
    return (
        shard,
        at,
        key,
        title,
        content,
        tokens.split() if isinstance(tokens, str) else tokens,
    )


def body(content=None, key=None, *, title=None, shard=0, at=None) -> tuple:
    return (
        shard,
        at,
        key,
        title,
        sentences(content) if isinstance(content, str) else content,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows. Articles are numbered from 0."""

    def run_query(query, keyword_rows=(), sentence_rows=(), stop_words=(), **tables):
        input_dir = write_folder(
            tmp_path,
            keyword_articles=[
                (line_id, *row) for line_id, row in enumerate(keyword_rows)
            ],
            sentence_articles=[
                (line_id, *row) for line_id, row in enumerate(sentence_rows)
            ],
            stop_words=[(word,) for word in stop_words],
            **tables,
        )
        return query(spark, input_dir)

    return run_query


def star_scores(*weights: float) -> list[float]:
    """Return PageRank scores for a star graph with these normalized edge weights, centre first."""
    scores = [1.0] * (1 + len(weights))
    while True:
        previous = scores
        scores = [
            0.15 + 0.85 * x
            for x in (sum(scores[1:]), *(w * scores[0] for w in weights))
        ]
        if max(abs(new - old) for new, old in zip(scores, previous)) <= 0.001:
            return scores


def test_validation_treats_empty_id_and_blank_content_as_present(run):
    keyword_rows = [
        text(key="", title="", content=" "),
        text(key="", title="T", content=""),
        text(),
    ]
    sentence_rows = [
        body([[]], "a", title="T", shard=1),
        body([], "A", shard=1),
        body(None, "a", shard=2),
    ]
    expected = [
        ("keyword_articles", 0, 3, 1, 2, 1, 1, False),
        ("sentence_articles", 1, 2, 0, 1, 1, 0, True),
        ("sentence_articles", 2, 1, 0, 1, 1, 0, True),
    ]
    assert_rows(run(corpus.validate_shards, keyword_rows, sentence_rows), expected)


def test_reconciliation_compares_latest_records(run):
    keyword_rows = [
        text("a b", "1", at=EARLY),
        text("undated", "1"),
        text("a b", "2"),
        text("b a", "2"),
    ]
    keyword_rows += [text(None, "3"), text("a", "4"), text("a")]
    sentence_rows = [body([["a", None], None, ["b"]], "1"), body("a b", "2")]
    sentence_rows += [body([[]], "3"), body("a", "5")]
    expected = [
        ("1", 2, 1, "same"),
        ("2", 2, 1, "different"),
        ("3", 1, 1, "same"),
        ("4", 1, 0, "keyword_only"),
        ("5", 0, 1, "sentence_only"),
    ]
    assert_rows(
        run(corpus.reconcile_article_shapes, keyword_rows, sentence_rows), expected
    )


def test_percentiles_include_empty_articles_and_sentences_but_exclude_null_tokens(run):
    sentence_rows = (
        [body()] * 60 + [body([["a", None], None, []])] * 35 + [body("a b c d e")] * 5
    )
    estimates = {
        ("sentences_per_article", 100): (0, 3, 3),
        ("tokens_per_article", 100): (0, 1, 5),
        ("tokens_per_sentence", 110): (0, 1, 5),
    }
    expected = [
        (measure, percentile, count, estimate)
        for (measure, count), values in estimates.items()
        for percentile, estimate in zip((50, 90, 99), values)
    ]
    assert_rows(
        run(corpus.approx_length_quantiles, sentence_rows=sentence_rows), expected
    )


def test_stopword_candidates_include_words_at_exactly_25_percent_document_frequency(
    run,
):
    keyword_rows = [
        text(["So", "so", "", "The", None, "once"]),
        text(["SO", "", "the", None]),
    ]
    keyword_rows += [text()] * 6 + [text("once", content="")]
    result_df = run(corpus.stopword_candidates, keyword_rows, stop_words=["THE"])
    assert_rows(result_df, [("so", 2, 3, 0.25), ("", 2, 2, 0.25)])


def test_coverage_uses_first_shard_vocabulary(run):
    keyword_rows = [text("a b")] * 3 + [
        text("a a"),
        text(["a", "A", "b", "b", None], shard=1),
    ]
    keyword_rows += [text(shard=2), text("a", content=None, shard=3)]
    expected = [(0, 4, 8, 5, 1, 5 / 8), (1, 1, 4, 1, 2, 1 / 4), (2, 1, 0, 0, 0, None)]
    assert_rows(run(keywords.vocabulary_coverage, keyword_rows), expected)


def test_keyword_index_lists_top_ten_by_weight_then_line_id_and_counts_all_matches(run):
    keyword_rows = [text("a")] * 11 + [text("a a", title="Twice"), text()]
    idf = math.log(14 / 13)
    expected = [("a", 1, 11, "Twice", 2 * idf, 12)]
    expected += [("a", line_id + 2, line_id, None, idf, 12) for line_id in range(9)]
    assert_rows(run(keywords.keyword_index, keyword_rows), expected)


def test_keyword_pairs_require_four_articles_and_are_ordered_by_code_point(run):
    keyword_rows = [text("a Z")] * 4 + [text("a c")] * 3 + [text("c"), text("Z")]
    assert_rows(run(keywords.keyword_pairs, keyword_rows), [("Z", "a", 4, 5, 7, 4 / 8)])


def test_keyword_rank_propagates_scores_by_edge_weight(run):
    keyword_rows = [text("hub a")] * 4 + [text("hub b")] * 12 + [text("alone")] * 4
    expected = zip(("hub", "a", "b"), (16, 4, 12), star_scores(1 / 4, 3 / 4))
    assert_rows(run(keywords.corpus_keyword_rank, keyword_rows), expected)


def test_phrase_counts_as_candidate_at_any_rank_but_as_key_phrase_only_in_top_ten(run):
    # "red fox" scores 4 in the first article and 3.5 in the second, where "fox" also occurs alone.
    # In the third it scores 4 but ranks below ten tied phrases that sort first.
    tied_phrases = ", ".join(f"a{n} b{n}" for n in range(10))
    contents = [
        "Red fox and RED FOX",
        "red fox, fox",
        f"red fox, {tied_phrases}",
        "red  fox",
    ]
    result_df = run(
        phrases.corpus_key_phrases,
        [text(content=c) for c in contents],
        stop_words=["and"],
    )
    assert_rows(result_df, [("red fox", 2, 3, 2 / 3, 11.5 / 3)])


def test_textrank_deduplicates_edges_between_adjacent_words(run):
    sentence_rows = [body("b Hub a|hub b|x the y|z z"), body()]
    centre_score, leaf_score, _ = star_scores(1 / 2, 1 / 2)
    expected = [
        (0, 1, "hub", centre_score),
        (0, 2, "a", leaf_score),
        (0, 3, "b", leaf_score),
    ]
    assert_rows(
        run(graphs.textrank_keywords, sentence_rows=sentence_rows, stop_words=["the"]),
        expected,
    )


def test_increasing_thresholds_prune_edges_one_at_a_time(run):
    # The sentence pairs have edge weights of 0.31, 0.46, 0.72, 0.91 and infinity.
    pairs = ["a b c d e|a f g h i", "a b c|a d e", "a b|a c", "a a b|a a c", "x|x|"]
    expected = [
        (20, 5, 1, 5),
        (35, 4, 3, 4),
        (50, 3, 5, 3),
        (75, 2, 7, 2),
        (100, 1, 9, 1),
    ]
    assert_rows(
        run(graphs.edge_threshold_sweep, sentence_rows=[*map(body, pairs), body()]),
        expected,
    )


def test_keyword_matches_when_it_has_tokens_and_all_appear_in_title(run):
    titles = ["Fox, red!", "Red", "?!", None]
    keyword_rows = [
        text("red-fox red ?", title=title, content="red fox, hen") for title in titles
    ]
    expected = [(0, "tfidf", 2, 6, 3, 2, 3 / 6), (0, "rake", 2, 4, 1, 1, 1 / 4)]
    assert_rows(run(combined.keyword_title_hits, keyword_rows), expected)


def test_digest_returns_latest_records_with_idf_from_all_versions(run):
    keyword_rows = [text("a b b", "1", title="New", content="hen, red fox", at=LATE)]
    keyword_rows += [text("a b", "1", title="Old", at=EARLY)] * 2 + [
        text("a b"),
        text("a", "2"),
    ]
    keyword_rows += [text("a", "2", content="")]
    sentence_rows = [
        body("new", "1", at=EARLY),
        body("undated", "1"),
        body("other", "3"),
    ]
    expected = [
        ("1", "New", ["b", "a"], ["red fox", "hen"], [["new"]]),
        ("2", None, [], [], None),
    ]
    assert_rows(run(combined.article_digest, keyword_rows, sentence_rows), expected)


# The first sentence is the only isolated vertex, so it scores below the other ten.
ISOLATED_FIRST_SENTENCE_TEXT = "Red red lone|" + "|".join(
    f"fox w{n}" for n in range(10)
)


def test_recall_compares_summary_to_lead_baseline_with_same_sentence_count(run):
    sentence_rows = [
        body(ISOLATED_FIRST_SENTENCE_TEXT, title="Red RED lone fox, hen"),
        body([None], title="Fox"),
    ]
    sentence_rows += [body([], title="Fox"), body("fox", title="?")]
    expected = [
        (0, "summary", 2, 1 / 8, 10.0),
        (0, "lead", 2, 3 / 8, 10.5),
        (0, "full", 2, 3 / 8, 11.5),
    ]
    assert_rows(
        run(summaries.summary_title_recall, sentence_rows=sentence_rows), expected
    )


def test_title_match_counts_repeated_tokens_and_breaks_ties_by_earliest_sentence(run):
    sentence_rows = [
        body(ISOLATED_FIRST_SENTENCE_TEXT, title=title)
        for title in ("Red red red fox", "Fox", "hen", None)
    ]
    expected = [(0, 0, 2, 11, False), (1, 1, 1, 1, True)]
    assert_rows(
        run(summaries.title_sentence_match, sentence_rows=sentence_rows), expected
    )


def test_run_report_counts_ties_and_articles_without_sentences(run):
    sentence_rows = [
        body(ISOLATED_FIRST_SENTENCE_TEXT),
        body("|".join("abcdefghijk")),
        body(shard=1),
    ]
    expected = [(0, 2, 22, 21, 1, 5, 31 / 34), (1, 1, 0, 0, 0, 0, None)]
    assert_rows(
        run(summaries.summary_run_report, sentence_rows=sentence_rows), expected
    )


def test_stories_are_connected_components_of_articles_sharing_five_keywords(run):
    tokens_by_key = {
        "9": "a b c d e",
        "10": "a b c d e f g",
        "11": "c d e f g",
        "four": "a b c d",
    }
    keyword_rows = [
        text("a b c d e", "moved"),
        text("f", "moved"),
        *[text("a b c d e f g")] * 4,
    ]
    keyword_rows += [text(tokens, key) for key, tokens in tokens_by_key.items()]
    sentence_rows = [
        body("x|a a a||a b", "9"),
        body("g|x", "11"),
        body("a b c", "four"),
    ]
    expected = [("10", 3, list("cdeabfg"), sentences("a b|g|a a a|x"))]
    assert_rows(run(combined.summarize_stories, keyword_rows, sentence_rows), expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (word_counts.word_count, [("\ufeffa", 2, "(\ufeffa,2)")]),
        (word_counts.merge_word_counts, [("\ufeffa", 2, 1)]),
        (corpus.read_stopwords, [("\ufeffthe",)]),
        (corpus.infer_shard_schemas, []),
    ],
)
def test_preserves_leading_bom_character_on_first_line(run, query, expected):
    tables = {
        "corpus_lines": [(1, "\ufeffa")] * 2,
        "article_lines": [(0, 0, '\ufeff{"id":1}')],
    }
    assert_rows(run(query, stop_words=["\ufeffthe"], **tables), expected)
