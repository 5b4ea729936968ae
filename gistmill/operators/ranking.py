"""Per-group ranking and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.sources.scratch import materialize
from gistmill.validation import require_at_least

ColumnList = Sequence[Column | str]


def rounded(score: Column | str) -> Column:
    """Cast a score to single precision for comparison.

    Equal scores that were summed in different orders differ in their last bits. Rounding keeps them
    tied, so that rankings don't depend on partitioning.
    """
    return (F.col(score) if isinstance(score, str) else score).cast("float")


def top_k_per_group(
    df: DataFrame, group: ColumnList, order_by: ColumnList, k: int | None
) -> DataFrame:
    """Return the first ``k`` rows of each group (all for ``None``) with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    if k is None:
        return df.withColumn("rank", rank)
    require_at_least(1, k=k)
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def collect_in_order(value: Column | str, order_by: str = "rank") -> Column:
    """Collect values into an array in ascending ``order_by`` order. Group size must be bounded."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(order_by, value.alias("value"))))[
        "value"
    ]


def number_rows(df: DataFrame, order_by: ColumnList, output_col: str) -> DataFrame:
    """Assign consecutive row numbers starting at 0. ``order_by`` must have no ties.

    Each range partition is numbered locally and offset by the row count of the preceding ones.
    Range boundaries are sampled, so the data is materialized to give both reads the same ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("n"), F.min("_place").alias("first")
    )
    rows_before = F.sum("n").over(Window.orderBy("_range")) - F.col("n")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = partition_stats.select(
        "_range", (rows_before - F.col("first")).alias("_offset")
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        (F.col("_place") + F.col("_offset")).alias(output_col), *df.columns
    )
