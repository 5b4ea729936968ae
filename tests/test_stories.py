import itertools
import random

import pytest

from gistmill.operators import stories
from tests.comparing import assert_rows, executed_plan
from tests.frames import make_df

SETS = [sorted(random.Random(i).sample(range(14), 6)) for i in range(60)]


@pytest.fixture(scope="module")
def sets(spark):
    return make_df(spark, "line_id bigint, terms array<int>", enumerate(SETS))


@pytest.mark.parametrize(
    "min_shared, task_subsets", [(1, 30), (4, 250), (4, stories.TASK_SUBSETS)]
)
def test_articles_link_to_first_article_with_same_term_subset(
    sets, monkeypatch, min_shared, task_subsets
):
    monkeypatch.setattr(stories, "TASK_SUBSETS", task_subsets)
    root_by_subset = {}
    links = {
        (node, root_by_subset.setdefault(subset, node))
        for node, terms in enumerate(SETS)
        for subset in itertools.combinations(terms, min_shared)
    }
    actual = stories._link_by_term_subsets(sets, min_shared, 6).distinct()
    assert_rows(actual, [(node, root) for node, root in links if node != root])


def test_subsets_are_exploded_after_last_shuffle(sets):
    plan = executed_plan(stories._link_by_term_subsets(sets, 4, 6))
    after_last_shuffle = plan.split("- Exchange ")[0]
    assert "Generate explode(" in after_last_shuffle and "Window " in after_last_shuffle
