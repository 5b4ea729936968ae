"""Word count jobs for raw text shards."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.operators.word_counts import (
    count_across_shards,
    count_words,
    format_records,
    parse_records,
)
from gistmill.sources import files
from gistmill.sources.shards import select_shards, read_text_shards
from gistmill.sources.store import Store, Table, updating


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_shards").alias("n_shards")
    )


TOTALS = Table(
    "totals", "word string, n bigint, n_shards bigint", merge=_sum_word_counts
)


def write_word_counts(counts: DataFrame, output_dir: str) -> None:
    """Write one ``(word,count)`` text line per word. Fails if the output directory exists."""
    files.require_absent(counts.sparkSession, output_dir)
    format_records(counts).write.text(output_dir)


def read_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``write_word_counts`` as ``(word, n, record)``."""
    return parse_records(spark.read.text(output_dir).toDF("record"))


def count_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    shards: Collection[int] | None = None,
) -> None:
    """Count words across the selected shards and write the counts as text."""
    write_word_counts(
        count_words(read_text_shards(spark, input_dir, shards)), output_dir
    )


def merge_shards(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    shards: Collection[int] | None = None,
) -> list[int]:
    """Merge the selected shards into the stored totals and return the newly merged shard ids.

    The counts and the list of merged shards are committed atomically, so the merge is idempotent.
    Each shard is counted exactly once, even after an interrupted run, and is skipped once merged.
    """
    with updating(spark, state_dir) as store:
        merged_ids = set(store.notes.get("shards", []))
        new_ids = [
            shard
            for shard in select_shards(spark, input_dir, shards)
            if shard not in merged_ids
        ]
        if new_ids:
            store.add(
                TOTALS, count_across_shards(read_text_shards(spark, input_dir, new_ids))
            )
            store.notes["shards"] = sorted(merged_ids.union(new_ids))
    return new_ids


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the totals maintained by ``merge_shards`` as ``(word, n, n_shards)``."""
    return Store(spark, state_dir).read(TOTALS)
