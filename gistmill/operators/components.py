"""Distributed connected components for graphs of any size with long integer node ids."""

import itertools
import math
import posixpath
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.graphs import contract
from gistmill.operators.joins import Lookup
from gistmill.sources import files
from gistmill.sources.scratch import materialize_with_aggregates, get_checkpoint_dir

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 2**19


def connected_components(edges: DataFrame) -> Lookup:
    """Given ``(node, root)`` edges, map each node to its component's smallest node, as ``root``.

    The roots themselves are omitted from the lookup. In each iteration, every task contracts a
    bounded subset of the edges into stars. Path halving then points every node at its grandparent
    and connects the parents of any node that has several. Edges are partitioned by their larger
    endpoint, so the centre of a large star does not cause partition skew.
    """
    to_stars = partial(contract, max_edges=EDGES_PER_TASK)
    pending = edges.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    pending, (n_edges,) = materialize_with_aggregates(pending, F.count("*"))
    spark = edges.sparkSession
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        for iteration in itertools.count():
            n_tasks = math.ceil(n_edges / EDGES_PER_TASK)
            stars = Lookup.compute(
                _repartition_edges(pending, n_tasks).mapInArrow(to_stars, EDGE_SCHEMA),
                "node",
            )
            if n_tasks <= 1:
                return stars
            # Write to Parquet because a checkpoint would retain Spark's size estimate, which the
            # joins cube in every iteration.
            path = posixpath.join(temp_dir, str(iteration))
            _compress_paths(stars.rows).distinct().write.parquet(path)
            pending = spark.read.schema(f"{EDGE_SCHEMA}, moved boolean").parquet(path)
            n_edges, n_moved = pending.agg(F.count("*"), F.count_if("moved")).first()
            if n_moved == 0:
                return Lookup.compute(pending.drop("moved"), "node")


def _repartition_edges(edges: DataFrame, n_tasks: int) -> DataFrame:
    return edges.repartition(n_tasks, "node") if n_tasks > 1 else edges.repartition(1)


def _compress_paths(stars: DataFrame) -> DataFrame:
    parents = Lookup.compute(
        stars.groupBy("node").agg(F.min("root").alias("parent")), "node"
    )
    is_parent = F.col("root") == F.col("parent")
    reparented = parents.attach(stars, spread_by="root").select(
        F.when(is_parent, F.col("node")).otherwise(F.col("root")).alias("node"),
        F.col("parent").alias("root"),
        (~is_parent).alias("moved"),
    )
    with_grandparents = parents.renamed(node="root").attach(
        reparented, "left", spread_by="node"
    )
    return with_grandparents.select(
        "node",
        F.coalesce("parent", "root").alias("root"),
        (F.col("moved") | F.col("parent").isNotNull()).alias("moved"),
    )
