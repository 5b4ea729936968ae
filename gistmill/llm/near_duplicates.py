"""Cluster near-duplicate documents using DartMinHash signatures and exact verification.

1. Identical texts are deduplicated, and each distinct text is hashed to one LSH bucket per band.
2. Texts that share buckets form *neighbourhoods*. Only these candidates' texts are ever shuffled.
3. Each neighbourhood is split into blocks of bounded size. A task verifies the candidates in one
   block, together with the first text of each of its buckets, and returns a spanning forest. This
   resolves small neighbourhoods and connects very large groups of near duplicates in linear time.
4. If a bucket still spans several classes and blocks, tasks compare those blocks pairwise, so no
   bucket is capped and no edge is lost. A pair is skipped if its texts are already in the same
   class, or if the shingles unique to their classes keep their similarity below the threshold.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.llm import duplicate_tiles as tiles
from gistmill.llm.columns import document_id, apply_text_udf, text_or_empty
from gistmill.llm.kernels import linking
from gistmill.llm.kernels.batches import bind_settings
from gistmill.operators.components import EDGE_SCHEMA, connected_components
from gistmill.operators.joins import Lookup, unique_column_name
from gistmill.session import get_shuffle_partitions
from gistmill.sources.scratch import materialize, materialize_with_aggregates
from gistmill.validation import require_above, require_at_least


@dataclass(frozen=True)
class DuplicateSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are linked if the count-weighted Jaccard similarity of their shingles is at least
    ``threshold``. Shingles are n-grams of ``shingle_words`` lower-cased words; a shorter text is a
    single shingle. ``block_bytes`` limits the text size per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    block_bytes: int = 2**22

    def __post_init__(self) -> None:
        require_above(0, threshold=self.threshold, block_bytes=self.block_bytes)
        require_at_least(
            1,
            shingle_words=self.shingle_words,
            n_bands=self.n_bands,
            band_size=self.band_size,
        )
        if self.threshold > 1:
            raise ValueError(f"threshold must be at most 1, got {self.threshold}")

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold shares no bucket (default 3e-6)."""
        return (1 - self.threshold**self.band_size) ** self.n_bands


def near_duplicate_classes(
    documents: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return ``(doc_id, class_id, is_duplicate)`` for every row.

    A class is a connected component of linked documents. Its id is its smallest ``doc_id``, and all
    its other documents are duplicates. Null, empty and blank texts form one class. A row with a
    null ``doc_id`` is never compared: its class is null and it is not marked as a duplicate.
    Identical rows get the same result. Ids should be unique; texts that first occur under the same
    id share a class.
    """
    compute_buckets = partial(
        linking.buckets_of,
        width=settings.shingle_words,
        n_bands=settings.n_bands,
        band_size=settings.band_size,
    )
    texts = documents.select(document_id(), _digest().alias("digest"), "text")
    signatures = materialize(
        texts.select(
            "doc_id",
            "digest",
            (F.octet_length(text_or_empty()) + 8 * settings.n_bands).alias("n_bytes"),
            apply_text_udf(compute_buckets, "array<long>").alias("buckets"),
        )
    )
    digest_stats = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    exact_duplicates = Lookup.compute(digest_stats.filter("n > 1").drop("n"), "digest")
    signatures = exact_duplicates.attach(signatures, "left", "doc_id").withColumn(
        "node", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    )

    candidates = _find_candidates(
        signatures.filter(F.col("doc_id") == F.col("node")), texts
    )
    classes = _cluster_candidates(candidates, settings)
    labelled = _with_root(
        signatures.select("doc_id", "node"), classes, "class_id", "doc_id"
    )
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return labelled.select("doc_id", "class_id", is_duplicate.alias("is_duplicate"))


def drop_near_duplicates(
    documents: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept. Retained texts are not shuffled as long as ids are unique and the ids to drop are
    small enough to broadcast.
    """
    labelled = near_duplicate_classes(documents, settings).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = labelled.groupBy("doc_id").agg(
        F.every("is_duplicate").alias("goes"), F.count("*").alias("n")
    )
    flagged_ids, (n_repeated,) = materialize_with_aggregates(
        id_stats.filter("goes OR n > 1"), F.expr("count_if(n > 1)")
    )
    ids_to_drop = Lookup.measure(flagged_ids.filter("goes").select("doc_id"), "doc_id")

    rows = documents.filter(F.col("doc_id").isNotNull())
    deduplicated = ids_to_drop.attach(
        _deduplicate_by_id(rows) if n_repeated else rows, "left_anti", None
    )
    return deduplicated.unionByName(documents.filter(F.col("doc_id").isNull()))


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each ``doc_id``.

    Spark also applies the window limit before the shuffle, so a hot key sends one row per task.
    """
    row_number_col = unique_column_name(documents, "place")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        documents.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _with_root(
    rows: DataFrame, components: Lookup, name: str, spread_by: str | None = None
) -> DataFrame:
    joined = components.attach(rows, "left", spread_by)
    return joined.withColumn(name, F.coalesce("root", "node")).drop("root")


def _find_candidates(distinct_signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct texts that share a bucket, each with its neighbourhood.

    ``shared`` lists the shared buckets, and ``leaders`` lists the smallest node in each.
    """
    members = distinct_signatures.select("node", F.explode("buckets").alias("bucket"))
    bucket_bounds = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = Lookup.compute(
        bucket_bounds.filter("leader < last").drop("last"), "bucket"
    )
    # Both collected sets are bounded because a text has one bucket per band.
    candidates = materialize(
        shared_buckets.attach(members, spread_by="node")
        .groupBy("node")
        .agg(
            F.collect_set("bucket").alias("shared"),
            F.collect_set("leader").alias("leaders"),
        )
    )
    leader_edges = candidates.select("node", F.explode("leaders").alias("root"))
    neighbourhoods = connected_components(leader_edges)

    candidate_ids = Lookup.measure(candidates.select("node"), "node")
    candidate_texts = candidate_ids.attach(
        texts.withColumnRenamed("doc_id", "node"), "left_semi", None
    )
    signatures = distinct_signatures.select("node", "digest", "n_bytes", "buckets")
    signatures = candidate_ids.attach(signatures, "left_semi", None).dropDuplicates(
        ["node", "digest"]
    )
    return materialize(
        candidate_texts.dropDuplicates(["node", "digest"])
        .join(signatures, ["node", "digest"])
        .join(_with_root(candidates, neighbourhoods, "neighbourhood"), "node")
        .drop("digest")
    )


def _cluster_candidates(suspects: DataFrame, settings: DuplicateSettings) -> Lookup:
    """Return the connected components of the verified links between candidates."""
    block_bytes = settings.block_bytes
    oversized = tiles.find_oversized_groups(suspects, "neighbourhood", block_bytes)
    assignments = tiles.assign_tiles_within_blocks(suspects, oversized)
    classes = connected_components(_verified_links(assignments, suspects, settings))
    if oversized.n_rows == 0:
        return classes

    members = _with_root(
        oversized.attach(suspects, spread_by="node"), classes, "class_id"
    )
    unresolved = tiles.find_unresolved_neighbourhoods(members)
    if unresolved.n_rows == 0:
        return classes

    members = unresolved.attach(members.drop("n_blocks"), "left_semi", "node")
    (n_blocks,) = unresolved.rows.agg(F.sum("n_blocks")).first()
    candidate_pools = tiles.pools(
        members, n_blocks, settings.threshold, settings.shingle_words, block_bytes
    )
    assignments = tiles.assign_tiles_across_blocks(candidate_pools, block_bytes)
    return connected_components(
        classes.rows.union(_verified_links(assignments, suspects, settings))
    )


def _verified_links(
    seats: DataFrame, suspects: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    link_tile = bind_settings(
        linking.link_tile, width=settings.shingle_words, threshold=settings.threshold
    )
    tile_rows = seats.join(suspects.select("node", "buckets", "text"), "node")
    tile_rows = tile_rows.repartition(
        get_shuffle_partitions(seats.sparkSession), "tile"
    )
    return tile_rows.groupBy("tile").applyInArrow(link_tile, EDGE_SCHEMA)
