"""Partition near-duplicate candidate comparisons into tasks of bounded size.

A *block* is a set of texts totalling about ``block_bytes``. A *tile* is the unit of work for one
task: a single block or a pair of blocks. Each ``(tile, node, class_id, side)`` row assigns one text
to one tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.llm.kernels import linking
from gistmill.llm.kernels.batches import bind_settings
from gistmill.operators.joins import Lookup
from gistmill.sources.scratch import materialize

_BLOCKS_PER_LIST = 1024


def find_oversized_groups(rows: DataFrame, group: str, block_bytes: int) -> Lookup:
    """Return a lookup of ``n_blocks`` for the groups that need more than one block."""
    n_blocks = F.least(F.ceil(F.sum("n_bytes") / block_bytes), F.count("*"))
    block_counts_df = rows.groupBy(group).agg(n_blocks.alias("n_blocks"))
    return Lookup.compute(block_counts_df.filter("n_blocks > 1"), group)


def find_unresolved_neighbourhoods(members_df: DataFrame) -> Lookup:
    """Return a lookup of ``n_blocks`` for the neighbourhoods that span multiple classes.

    Only these neighbourhoods can have undetected duplicate links.
    """
    has_multiple_classes = (F.min("class_id") < F.max("class_id")).alias("several")
    flagged_df = members_df.groupBy("neighbourhood", "n_blocks").agg(
        has_multiple_classes
    )
    return Lookup.compute(flagged_df.filter("several").drop("several"), "neighbourhood")


def _block_number() -> Column:
    return F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1)))


def assign_tiles_within_blocks(
    candidates_df: DataFrame, block_counts: Lookup
) -> DataFrame:
    """Assign each block of a neighbourhood to one tile, along with its bucket representatives."""
    assignments_df = block_counts.attach(candidates_df, "left", "node").select(
        F.xxhash64("neighbourhood", _block_number()).alias("tile"),
        F.explode(F.array_append("leaders", F.col("node"))).alias("node"),
    )
    return assignments_df.distinct().withColumns(
        {"class_id": F.col("node"), "side": F.lit(0)}
    )


def pools(
    members_df: DataFrame,
    n_piles: int,
    threshold: float,
    shingle_words: int,
    block_bytes: int,
) -> DataFrame:
    """Assign a ``pool`` and an ``is_mixed`` flag to texts that may have undetected duplicate links.

    Only mixed pools need internal comparisons. Any other pool holds either a single oversized class
    or texts with too many class-exclusive shingles for any pair to reach ``threshold``, such as
    pages that share only a template. Texts whose class-exclusive fraction exceeds ``1 - threshold``
    are dropped.
    """
    members_df = find_oversized_groups(members_df, "class_id", block_bytes).attach(
        members_df, "left", "node"
    )
    members_df = members_df.withColumn("measured", F.col("n_blocks").isNull())
    partition_shingles = bind_settings(
        linking.deal_holdings, width=shingle_words, n_piles=n_piles
    )
    exclusive_ratios_df = (
        members_df.select("node", "class_id", "measured", "text")
        .mapInArrow(partition_shingles, "pile long, holdings binary")
        .groupBy("pile")
        .applyInArrow(linking.own_shares, "node long, share double")
        .groupBy("node")
        .agg(F.sum("share").alias("own_share"))
    )
    is_measured = F.col("measured")
    exclusive_ratio = F.col("own_share")
    is_mixed = is_measured & (
        exclusive_ratio <= linking.max_difference_ratio(threshold)
    )
    pool_key = F.when(is_measured, F.col("neighbourhood")).otherwise(F.col("class_id"))
    return materialize(
        members_df.join(exclusive_ratios_df, "node", "left")
        .fillna(0, ["own_share"])
        .filter(exclusive_ratio <= 1 - threshold + linking.EPSILON)
        .withColumns(
            {"is_mixed": is_mixed, "pool": F.xxhash64(is_measured, is_mixed, pool_key)}
        )
        .select("node", "class_id", "n_bytes", "shared", "is_mixed", "pool")
    )


def assign_tiles_across_blocks(pooled_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split ``pools`` into blocks and assign each text one tile per block with a candidate match."""
    bucketed_df = find_oversized_groups(pooled_df, "pool", block_bytes).attach(
        pooled_df, "left", "node"
    )
    bucketed_df = bucketed_df.select(
        "node",
        "class_id",
        "is_mixed",
        "pool",
        F.floor(_block_number() / _BLOCKS_PER_LIST).alias("list"),
        F.xxhash64("pool", _block_number()).alias("block"),
        F.explode("shared").alias("bucket"),
    )

    bucket_blocks_df = bucketed_df.groupBy("bucket", "pool", "is_mixed", "list")
    bucket_blocks_df = materialize(
        bucket_blocks_df.agg(F.collect_set("block").alias("blocks"))
    )
    candidate_blocks = (
        bucket_blocks_df.select("bucket", "pool", "is_mixed")
        .distinct()
        .join(
            bucket_blocks_df.select(
                "bucket", F.col("pool").alias("other_pool"), "blocks"
            ),
            "bucket",
        )
        .filter("is_mixed OR pool != other_pool")
    )
    candidate_blocks = Lookup.compute(
        candidate_blocks.select("bucket", "pool", "blocks"), "bucket", "pool"
    )
    distinct_blocks = F.array_distinct(F.flatten(F.collect_set("blocks")))
    block_pairs_df = (
        candidate_blocks.attach(bucketed_df, spread_by="node")
        .groupBy("node", "class_id", "block")
        .agg(distinct_blocks.alias("others"))
        .select("node", "class_id", "block", F.explode("others").alias("other"))
    )
    block = F.col("block")
    other_block = F.col("other")
    return block_pairs_df.select(
        F.xxhash64(F.least(block, other_block), F.greatest(block, other_block)).alias(
            "tile"
        ),
        "node",
        "class_id",
        F.when(block == other_block, 0)
        .when(block < other_block, 1)
        .otherwise(2)
        .alias("side"),
    )
