from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from gistmill.operators.vocabulary import fit_vocabulary
from gistmill.plans import keywords
from tests import brute_force
from tests.comparing import collect_rows
from tests.frames import make_words_df


def test_approx_related_articles_have_high_recall_and_no_false_positives(
    spark, data_dir
):
    matrix = brute_force.DocumentTermMatrix(data_dir)
    cosines = brute_force.cosine_similarities(matrix.tfidf)
    page_keys = np.array(
        [repr(a["line_id"] if a["id"] is None else a["id"]) for a in matrix.articles]
    )
    is_related = (cosines >= 0.5) & (page_keys[:, None] != page_keys)

    actual = collect_rows(keywords.approx_related_articles(spark, data_dir))
    for line_id, related_id, cosine in actual:
        pair = matrix.row[line_id], matrix.row[related_id]
        assert is_related[pair] and cosine == pytest.approx(cosines[pair], rel=1e-9)
    assert len({row[:2] for row in actual}) == len(actual)
    assert max(Counter(line_id for line_id, *_ in actual).values()) <= 5
    assert len(actual) >= 0.9 * np.minimum(is_related.sum(axis=1), 5).sum()


def make_four_article_stories(spark, n_articles: int, get_tags):
    """Build articles in groups of four that share 60 low-weight terms.

    ``get_tags(i)`` supplies the high-weight terms for article ``i``.
    """
    bodies = [
        [f"s{i // 4}-{n}" for n in range(60)] + get_tags(i) for i in range(n_articles)
    ]
    bodies += [[]] * 3 * n_articles
    return make_words_df(spark, bodies).withColumn("id", F.lit(None).cast("string"))


def make_templated_pages(spark):
    """Build templated pages and a uniformly weighted vocabulary.

    Each page has one true match, but shares a rare, low-weight term with many other pages.
    """
    template = [f"a{n}" for n in range(40)]
    bodies = [
        template
        + [f"b{i // 2}-{n}" for n in range(12)]
        + [f"c{i}-{n}" for n in range(47)]
        for i in range(600)
    ]
    articles = make_words_df(
        spark, [[*body, f"d{i % 15}"] for i, body in enumerate(bodies)]
    )
    articles = articles.withColumn("id", F.lit(None).cast("string"))
    vocabulary = fit_vocabulary(articles, min_df=1)
    uniform_weights = vocabulary.rows.withColumns(
        {"idf": F.lit(1.0), "total": F.lit(1)}
    )
    return articles, replace(vocabulary, rows=uniform_weights)
