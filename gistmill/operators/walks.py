"""Random walks over graphs of any size, using one join and one aggregation per iteration."""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.graphs import MIN_SCORE, RandomWalk
from gistmill.operators.joins import Lookup, estimated_size_bytes
from gistmill.session import get_shuffle_partitions
from gistmill.sources.scratch import cached, materialize, materialize_with_aggregates

# Iterations between checkpoints. Each node's score is recorded after every iteration, so a graph
# that converges mid-batch still gets the scores of exactly that iteration.
ITERATIONS_PER_BATCH = 4
# Every iteration relaunches all tasks, so a small graph gets no more partitions than cores.
MIN_TASK_EDGES = 2**20

_SCORE_COLUMNS = [f"score_{step}" for step in range(ITERATIONS_PER_BATCH + 1)]
_NODE_KEY = ["graph", "node"]


def _build_adjacency(
    nodes: DataFrame, transitions: DataFrame, walk: RandomWalk
) -> DataFrame:
    """List each node's ``targets``, including a self-loop, with the share of its score each gets.

    A high-degree node is a single row whose length is bounded by its graph's node count, so the
    joins have no hot keys.
    """
    self_loops = nodes.select(
        *_NODE_KEY, F.col("node").alias("dst"), F.lit(walk.keep).alias("share")
    )
    edges = self_loops.union(
        transitions.select("graph", "src", "dst", walk.damping * F.col("p"))
    )
    return edges.groupBy(*_NODE_KEY).agg(
        F.collect_list(F.struct("dst", "share")).alias("targets")
    )


def _run_iteration_batch(
    state: DataFrame, adjacency: DataFrame, walk: RandomWalk, width: int
) -> DataFrame:
    """Run ``ITERATIONS_PER_BATCH`` iterations and return the scores before and after each one."""
    is_self_loop = F.col("node") == F.col("dst")
    for step in range(1, ITERATIONS_PER_BATCH + 1):
        previous_scores = [
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in _SCORE_COLUMNS[:step]
        ]
        new_score = walk.restart + F.sum(
            F.col("share") * F.col(_SCORE_COLUMNS[step - 1])
        )
        state = (
            adjacency.join(
                state.repartition(width, *_NODE_KEY).hint("shuffle_hash"), _NODE_KEY
            )
            .select(*state.columns, F.inline_outer("targets"))
            .groupBy("graph", "dst")
            .agg(*previous_scores, new_score.alias(_SCORE_COLUMNS[step]))
            .withColumnRenamed("dst", "node")
        )
    return materialize(state)


def _first_converged_step(tolerance: float) -> Column:
    """Aggregate a graph's scores into the first step where all deltas are within ``tolerance``."""
    max_deltas = (
        F.max(F.abs(F.col(new) - F.col(old)))
        for old, new in itertools.pairwise(_SCORE_COLUMNS)
    )
    return F.coalesce(
        *[F.when(delta <= tolerance, step) for step, delta in enumerate(max_deltas, 1)]
    )


def _iterate_until_converged(
    adjacency: DataFrame, walk: RandomWalk, width: int
) -> DataFrame:
    """Iterate in batches, removing each graph from the active set once it has converged."""
    state = adjacency.select(*_NODE_KEY, F.lit(1.0).alias(_SCORE_COLUMNS[0]))
    results = []
    converged_step = F.col("stop")
    converged_score = F.array(*_SCORE_COLUMNS)[converged_step]
    final_score = F.when(converged_score < MIN_SCORE, 0.0).otherwise(converged_score)
    for batch_start in range(0, walk.max_rounds, ITERATIONS_PER_BATCH):
        history = _run_iteration_batch(state, adjacency, walk, width)
        convergence = history.groupBy("graph").agg(
            _first_converged_step(walk.tolerance).alias("stop")
        )
        convergence, (n_converged, n_graphs, n_bytes) = materialize_with_aggregates(
            convergence,
            F.count(converged_step),
            F.count("*"),
            estimated_size_bytes(convergence),
        )
        if n_converged or not n_graphs:
            converged_graphs = Lookup(
                convergence.filter(converged_step.isNotNull()),
                ("graph",),
                n_converged,
                n_bytes,
            )
            converged_nodes = converged_graphs.attach(history, spread_by="node")
            results.append(
                converged_nodes.select(
                    *_NODE_KEY, final_score, batch_start + converged_step
                )
            )
            # An inner join here would square Spark's size estimate each time, stalling the planner.
            history = converged_graphs.attach(history, "left_anti", spread_by="node")
        if n_converged == n_graphs:
            return reduce(DataFrame.union, results).toDF(*_NODE_KEY, "score", "rounds")
        state = history.select(
            *_NODE_KEY, F.col(_SCORE_COLUMNS[-1]).alias(_SCORE_COLUMNS[0])
        )
    raise RuntimeError(f"scores did not settle within {walk.max_rounds} iterations")


def walk_by_joins(
    nodes: DataFrame, transitions: DataFrame, walk: RandomWalk
) -> DataFrame:
    """Run ``walk`` on ``(graph, node)`` and ``(graph, src, dst, p)`` rows.

    Returns ``(graph, node, score, rounds)``. The edges are partitioned and cached once, and only
    scores are shuffled. No graph is ever collected into a single task or onto the driver.
    """
    spark = nodes.sparkSession
    adjacency_lists = _build_adjacency(nodes, transitions, walk)
    adjacency_lists, (n_edges,) = materialize_with_aggregates(
        adjacency_lists, F.sum(F.size("targets"))
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism, (n_edges or 0) // MIN_TASK_EDGES
    )
    n_partitions = min(get_shuffle_partitions(spark), target_partitions)
    with cached(adjacency_lists.repartition(n_partitions, *_NODE_KEY)) as adjacency:
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        adjacency.count()
        return _iterate_until_converged(adjacency, walk, n_partitions)
