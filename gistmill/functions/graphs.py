"""Fixed-point iterations over graphs that fit in one task.

An article can need over a thousand iterations, so one shuffle per iteration is too expensive. These
Arrow functions combine all graphs in a batch into a disjoint union and iterate on it in NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Smaller scores are flushed to zero: they lose precision as they decay into the denormal range.
MIN_SCORE = 1e-300

_TRANSITION_DTYPE = np.dtype([("src", "<i4"), ("dst", "<i4"), ("p", "<f8")])


@dataclass(frozen=True)
class RandomWalk:
    """The update rule ``s'(i) = restart + keep * s(i) + damping * sum(s(j) * p(j, i))``.

    Scores start at 1. A graph converges at the first update that changes no score by more than
    ``tolerance``. Failing to converge within ``max_rounds`` iterations raises an error.
    """

    keep: float = 0.0
    restart: float = 0.0
    damping: float = 0.85
    tolerance: float = 0.001
    max_rounds: int = 10_000_000

    def update(self, scores: np.ndarray, inflow: np.ndarray) -> np.ndarray:
        """Compute the next scores, given each node's sum of ``s(j) * p(j, i)``."""
        return self.restart + self.keep * scores + self.damping * inflow


def _disjoint_union(n_nodes: pa.Array, edges: pa.Array) -> tuple[np.ndarray, ...]:
    """Combine graphs into one, returning the node offsets and each edge's source and target."""
    offsets = np.concatenate([[0], np.cumsum(n_nodes.to_numpy())])
    graph_ids = np.repeat(
        np.arange(len(edges)), edges.value_lengths().fill_null(0).to_numpy()
    )
    flat_edges = edges.flatten()
    src, dst = (
        flat_edges.field(name).to_numpy() + offsets[graph_ids]
        for name in ("src", "dst")
    )
    return offsets, src, dst


def _run_walk_batch(walk: RandomWalk, n_nodes: pa.Array, edges: pa.Array) -> pa.Array:
    offsets, src, dst = _disjoint_union(n_nodes, edges)
    p = edges.flatten().field("p").to_numpy()
    final_scores = np.zeros(offsets[-1])
    n_iterations = np.zeros(len(n_nodes), np.int32)

    graph_ids = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[graph_ids]
    nodes = np.arange(len(final_scores))
    scores = final_scores + 1
    step = 0
    while len(graph_ids):
        starts = np.cumsum(sizes) - sizes
        active = np.ones(len(graph_ids), bool)
        # Defer removing converged graphs until they account for at least half of the nodes.
        while 2 * sizes[active].sum() > len(nodes):
            if step == walk.max_rounds:
                raise RuntimeError(f"scores did not settle within {step} iterations")
            inflow = np.bincount(dst, scores[src] * p, len(nodes))
            prev_scores = scores
            scores = walk.update(scores, inflow)
            step += 1
            converged = (
                np.maximum.reduceat(np.abs(scores - prev_scores), starts)
                <= walk.tolerance
            )
            if (newly_converged := converged & active).any():
                mask = np.repeat(newly_converged, sizes)
                final_scores[nodes[mask]], n_iterations[graph_ids[newly_converged]] = (
                    scores[mask],
                    step,
                )
                active &= ~newly_converged
        node_mask = np.repeat(active, sizes)
        new_index = np.cumsum(node_mask) - 1
        edge_mask = node_mask[src]
        src = new_index[src[edge_mask]]
        dst = new_index[dst[edge_mask]]
        p = p[edge_mask]
        graph_ids = graph_ids[active]
        sizes = sizes[active]
        nodes = nodes[node_mask]
        scores = scores[node_mask]

    final_scores[final_scores < MIN_SCORE] = 0.0
    graph_scores = pa.ListArray.from_arrays(offsets.astype(np.int32), final_scores)
    return pa.StructArray.from_arrays(
        [graph_scores, pa.array(n_iterations)], ["scores", "rounds"]
    )


def pack_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's ``(line_id, src, dst, p)`` rows into one binary ``strip`` per graph."""
    for batch in filter(len, batches):
        batch = batch.sort_by("line_id")
        transitions = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _TRANSITION_DTYPE.names],
            _TRANSITION_DTYPE,
        )
        graph_ids, starts = np.unique(batch["line_id"].to_numpy(), return_index=True)
        blocks = [block.tobytes() for block in np.split(transitions, starts[1:])]
        yield pa.record_batch({"line_id": graph_ids, "strip": blocks})


def run_walk_on_blocks(
    walk: RandomWalk, metadata: pa.Table, packed_edges: pa.Table
) -> pa.Table:
    """Run a random walk on one graph, using zero-copy views of its edge blocks to save memory."""
    blocks = [
        np.frombuffer(block.as_buffer(), _TRANSITION_DTYPE)
        for block in packed_edges["strip"]
    ]
    scores = np.ones(metadata["n_nodes"][0].as_py())
    for step in range(1, walk.max_rounds + 1):
        inflow = np.zeros(len(scores))
        for block in blocks:
            np.add.at(
                inflow,
                block["dst"].astype(np.intp),
                scores.take(block["src"]) * block["p"],
            )
        prev_scores = scores
        scores = walk.update(scores, inflow)
        if np.abs(scores - prev_scores).max() <= walk.tolerance:
            scores[scores < MIN_SCORE] = 0.0
            n_iterations = pa.array([step], pa.int32())
            return pa.table(
                {
                    "line_id": metadata["line_id"],
                    "scores": [scores],
                    "rounds": n_iterations,
                }
            )
    raise RuntimeError(f"scores did not settle within {walk.max_rounds} iterations")


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x N endpoint array to edges from each node to its component's smallest node."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[_find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def contract(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a task's ``(node, root)`` edges into star graphs, buffering about ``max_edges``."""
    buffer, n_buffered = [], 0
    for batch in batches:
        if n_buffered >= max_edges:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        n_buffered += len(batch)
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _label_components(n_nodes: pa.Array, edges: pa.Array) -> pa.Array:
    offsets, src, dst = _disjoint_union(n_nodes, edges)
    labels = _find_component_roots(offsets[-1], src, dst) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), labels.astype(np.int32))


def random_walk_scores(
    n_nodes: Column, edges: Column | str, walk: RandomWalk
) -> Column:
    """Return ``(scores, rounds)`` for a walk over a nullable array of ``(src, dst, p)`` edges."""

    def run_walk(sizes: pa.Array, edge_lists: pa.Array) -> pa.Array:
        return _run_walk_batch(walk, sizes, edge_lists)

    return F.arrow_udf(run_walk, "struct<scores: array<double>, rounds: int>")(
        n_nodes, edges
    )


def component_labels(n_nodes: Column, edges: Column | str) -> Column:
    """Label each node with its connected component's smallest node, given ``(src, dst)`` edges."""
    return F.arrow_udf(_label_components, "array<int>")(n_nodes, edges)
