import itertools
import random

import pytest

from gistmill.operators import components
from tests.comparing import assert_rows
from tests.frames import make_df


@pytest.mark.parametrize("edges_per_task", [components.EDGES_PER_TASK, 100])
def test_labels_path_and_star_components_with_min_node_id(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    nodes = random.Random(2).sample(range(-200, 200), 400)
    path, star = nodes[:200], nodes[200:]
    edges = [*itertools.pairwise(path), *((star[0], node) for node in star * 2)]
    result = components.connected_components(
        make_df(spark, components.EDGE_SCHEMA, edges)
    )
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in sorted(component)[1:]
    ]
    assert_rows(result.rows, expected)


def test_empty_graph_has_no_components(spark):
    assert (
        components.connected_components(
            make_df(spark, components.EDGE_SCHEMA, [])
        ).n_rows
        == 0
    )
