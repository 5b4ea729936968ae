import itertools
import math
import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from gistmill.operators import topics
from gistmill.operators.stopwords import StopList, remove_stopwords
from gistmill.plans import streams
from tests import brute_force
from tests.comparing import assert_rows
from tests.frames import make_words_df

THEMES = [["apple", "pear", "plum"], ["bolt", "gear", "nut"]]


@pytest.fixture(scope="module")
def stop_list(spark):
    return StopList.from_words(spark, ["the"])


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic corpus with two topics: fruit (even rows) and hardware (odd rows).

    The last two articles contain no vocabulary terms.
    """
    rng = random.Random(7)
    token_lists = [["The", *rng.choices(THEMES[i % 2], k=20)] for i in range(40)]
    return make_words_df(spark, [*token_lists, ["The", "rare"], []]).withColumn(
        "id", F.lit(None)
    )


@pytest.fixture(scope="module")
def matrix(sample_dir):
    return brute_force.DocumentTermMatrix(
        sample_dir, without=brute_force.stop_words(sample_dir)
    )


def terms_by_topic(rows: list[tuple]) -> dict[int, list[str]]:
    topic_terms = defaultdict(list)
    for topic, _, term, *_ in sorted(rows):
        topic_terms[topic].append(term)
    return topic_terms


def similarity_gain(matrix, topic_by_line_id: dict[int, int]) -> float:
    """Return the ratio of mean within-topic cosine similarity to the mean over all article pairs."""
    cosines = brute_force.cosine_similarities(
        matrix.counts[[matrix.row[line_id] for line_id in topic_by_line_id]]
    )
    labels = np.array(list(topic_by_line_id.values()))
    off_diagonal = ~np.eye(len(topic_by_line_id), dtype=bool)
    return (
        cosines[off_diagonal & (labels[:, None] == labels)].mean()
        / cosines[off_diagonal].mean()
    )


def page_key(article: dict):
    return article["line_id"] if article["id"] is None else article["id"]


def test_streaming_lda_trains_on_each_token_exactly_once(spark, odd_dir):
    stopwords = brute_force.stop_words(odd_dir)
    matrix = brute_force.DocumentTermMatrix(
        odd_dir, stopwords, fit_on=lambda article: article["shard"] < 4
    )
    in_initial_fit = [article["shard"] < 4 for article in matrix.articles]
    top_terms = streams.stream_lda_update(spark, odd_dir).filter("rank = 1")
    expected = [(20, matrix.counts[in_initial_fit].sum(), matrix.counts.sum())]
    totals = top_terms.agg(F.count("*"), F.sum("tokens_before"), F.sum("tokens_after"))
    assert_rows(totals, expected, tolerance=1e-5)
