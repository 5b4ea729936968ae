"""Exact scores and connected components for articles whose sentence graph may not fit in one task.

Duplicate sentences are merged into one node, so an article that repeats a line a million times has
no more links than one that has it twice. The remaining pairs are compared in blocks across the
cluster, and the random walk iterates over their links as packed arrays. Graphs that are too large
even for that stay distributed and are processed with joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.arrays import elements_at
from gistmill.functions.graphs import (
    RandomWalk,
    component_labels,
    pack_strips,
    run_walk_on_blocks,
)
from gistmill.operators import small_graphs
from gistmill.operators.articles import explode_sentences, repartition_by_article
from gistmill.operators.joins import Lookup
from gistmill.operators.ranking import collect_in_order
from gistmill.operators.sentence_graph import (
    linked_pairs,
    pair_weight,
    sentence_links,
    transition_probabilities,
)
from gistmill.operators.walks import walk_by_joins
from gistmill.sources.scratch import materialize

# Maximum transitions per task, at 16 bytes each. Above this, a join per iteration is just as fast.
MAX_PACKED_EDGES = 2**24


def _duplicate_pair_weight() -> Column:
    length = F.size("tokens")
    return F.when(length > 0, pair_weight(length, length, length))


def merge_duplicate_sentences(
    articles: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Assign node ids to sentences, merging duplicates whose link weight exceeds ``threshold``.

    Returns the nodes as ``(line_id, node, first, tokens, copies)``, and the merged articles. In
    those, ``sentence_list`` has one entry per node, ``firsts`` holds each node's first position,
    and ``node_of`` maps each original sentence to its node.
    """
    tokens_window = Window.partitionBy("line_id", F.sort_array("tokens"))
    first_pos = F.when(
        _duplicate_pair_weight() > threshold, F.min("pos").over(tokens_window)
    )
    sentences = materialize(
        explode_sentences(repartition_by_article(articles))
        .withColumn("first", F.coalesce(first_pos, "pos"))
        .withColumn(
            "node",
            F.dense_rank().over(Window.partitionBy("line_id").orderBy("first")) - 1,
        )
    )
    nodes = sentences.groupBy("line_id", "node", "first").agg(
        F.any_value("tokens").alias("tokens"), F.count("*").alias("copies")
    )
    merged = nodes.groupBy("line_id").agg(
        collect_in_order("tokens", "node").alias("sentence_list"),
        collect_in_order("first", "node").alias("firsts"),
    )
    node_ids = sentences.groupBy("line_id").agg(
        collect_in_order("node", "pos").alias("node_of")
    )
    return nodes, materialize(merged.join(node_ids.hint("merge"), "line_id"))


def node_links(nodes: DataFrame, merged: DataFrame, threshold: float) -> DataFrame:
    """Return the ``sentence_links`` between the nodes from ``merge_duplicate_sentences``.

    Adds ``n_src`` and ``n_dst``: each sentence of ``src`` has ``n_dst`` neighbours in ``dst``, and
    vice versa. A node with duplicates gets a self-loop.
    """
    self_loop_columns = {
        "weight": _duplicate_pair_weight(),
        "blocks": F.size("tokens") == 1,
    }
    duplicates = nodes.filter(F.col("copies") > 1).withColumns(self_loop_columns)
    duplicates = Lookup.compute(duplicates.drop("first", "tokens"), "line_id", "node")
    links = sentence_links(merged, threshold)
    is_blocked = F.col("blocked") | F.coalesce("blocks", F.lit(False))
    for end, other_end in (("src", "dst"), ("dst", "src")):
        counts = duplicates.only("copies", "blocks").renamed(
            node=end, copies=f"n_{end}"
        )
        links = counts.attach(links, "left", spread_by=other_end).fillna(
            1, [f"n_{end}"]
        )
        links = links.withColumn("blocked", is_blocked).drop("blocks")
    n_others = F.col("copies") - 1
    self_loops = duplicates.rows.select(
        "line_id", "node", "node", "weight", "blocks", n_others, n_others
    )
    return links.union(self_loops)


def _run_walk_in_memory(
    articles: DataFrame, transitions: DataFrame, walk: RandomWalk
) -> DataFrame:
    """Pack transitions into blocks in parallel, then run each article's walk in a single task.

    Returns ``(line_id, scores, rounds)``.
    """
    blocks = transitions.mapInArrow(
        pack_strips, "line_id bigint, strip binary"
    ).groupBy("line_id")
    sizes = articles.select(
        "line_id", F.size("sentence_list").alias("n_nodes")
    ).groupBy("line_id")
    return sizes.cogroup(blocks).applyInArrow(
        lambda size, article_blocks: run_walk_on_blocks(walk, size, article_blocks),
        "line_id bigint, scores array<double>, rounds int",
    )


def _run_walk_distributed(
    articles: DataFrame, transitions: DataFrame, walk: RandomWalk
) -> DataFrame:
    """Run the walk with distributed joins, returning ``(line_id, scores, rounds)``."""
    nodes = explode_sentences(articles).withColumnsRenamed(
        {"line_id": "graph", "pos": "node"}
    )
    return (
        walk_by_joins(nodes, transitions.withColumnRenamed("line_id", "graph"), walk)
        .groupBy(F.col("graph").alias("line_id"))
        .agg(
            collect_in_order("score", "node").alias("scores"),
            F.max("rounds").alias("rounds"),
        )
    )


def _run_walk(
    articles: DataFrame, transitions: DataFrame, walk: RandomWalk
) -> DataFrame:
    """Add ``scores`` and ``rounds``, running in memory where the materialized transitions fit."""
    sizes = transitions.groupBy("line_id").count()
    oversized = Lookup.compute(
        sizes.filter(F.col("count") > MAX_PACKED_EDGES), "line_id"
    )

    def filter_graphs(how: str) -> tuple[DataFrame, DataFrame]:
        return oversized.attach(articles, how), oversized.attach(
            transitions, how, spread_by="src"
        )

    results = _run_walk_in_memory(*filter_graphs("left_anti"), walk)
    if oversized.n_rows:
        results = results.union(
            _run_walk_distributed(*filter_graphs("left_semi"), walk)
        )
    return articles.join(results.hint("merge"), "line_id")


def with_scores(articles: DataFrame, threshold: float, walk: RandomWalk) -> DataFrame:
    """Add each article's sentence ``scores`` and its iteration count, ``rounds``."""
    nodes, merged = merge_duplicate_sentences(articles, threshold)
    transitions = transition_probabilities(
        node_links(nodes, merged, threshold), F.col("n_src"), F.col("n_dst")
    )
    scored = _run_walk(merged, materialize(transitions), walk)
    results = scored.select(
        "line_id", elements_at("scores", "node_of").alias("scores"), "rounds"
    )
    return articles.join(results.hint("merge"), "line_id")


def _sparsify_links(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Reduce each article's links until they fit in one task, preserving connected components.

    An article's links are hashed into buckets. Each bucket is replaced by one link per sentence, to
    the first sentence of its component within that bucket. Every pass at least halves the links.
    """
    lengths = articles.select("line_id", F.size("sentence_list").alias("n"))
    bucket_size = F.greatest(F.lit(small_graphs.MAX_TASK_EDGES), 4 * F.col("n"))
    while True:
        links = materialize(links)
        sizes = links.groupBy("line_id").count().join(lengths.hint("merge"), "line_id")
        sizes = sizes.select(
            "line_id", "n", F.ceil(F.col("count") / bucket_size).alias("n_piles")
        )
        dense = Lookup.compute(sizes.filter(F.col("n_piles") > 1), "line_id")
        if dense.n_rows == 0:
            return links
        stars = (
            dense.attach(links, spread_by="src")
            .groupBy("line_id", "n", F.pmod(F.xxhash64("src", "dst"), F.col("n_piles")))
            .agg(F.collect_list(F.struct("src", "dst")).alias("edges"))
            .select("line_id", component_labels(F.col("n"), "edges").alias("labels"))
            .select("line_id", F.posexplode_outer("labels").alias("dst", "src"))
            .filter(F.col("src") < F.col("dst"))
        )
        links = dense.attach(links, "left_anti", spread_by="src").unionByName(
            stars.distinct()
        )


def labels(articles: DataFrame, threshold: float) -> DataFrame:
    """Return ``(line_id, labels)``, labelling each sentence with its component's first position."""
    _, merged = merge_duplicate_sentences(articles, threshold)
    links = _sparsify_links(
        merged, linked_pairs(merged, threshold).drop("weight", "blocked")
    )
    sentence_labels = elements_at("firsts", elements_at("labels", "node_of")).alias(
        "labels"
    )
    return small_graphs.with_labels(merged, links).select("line_id", sentence_labels)
