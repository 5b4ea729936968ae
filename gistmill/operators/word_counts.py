"""Exact and approximate word counts over raw ``(shard, line)`` text."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.validation import require_above

# Case and punctuation are preserved; spaces and line breaks are the only delimiters.
WORD_PATTERN = r"[^ \r\n]+"
# A count is serialized as "(word,12)", with no escaping.
RECORD_PATTERN = r"(?s)\A\((.*),([0-9]+)\)\z"

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
# Sketches are merged in this many groups first, so that no task merges one per input split.
MERGE_GROUPS = 256


def split_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per ``word``, keeping the other columns."""
    words = F.explode(F.regexp_extract_all("line", F.lit(WORD_PATTERN), 0))
    return lines.withColumn("word", words).drop("line")


def count_words(lines: DataFrame, *by: str) -> DataFrame:
    """Count words as ``(*by, word, n)``. Map-side aggregation prevents skew from frequent words."""
    return split_words(lines).groupBy(*by, "word").agg(F.count("*").alias("n"))


def count_across_shards(lines: DataFrame) -> DataFrame:
    """Count each word's occurrences and the shards that contain it: ``(word, n, n_shards)``."""
    per_shard = count_words(lines, "shard")
    return per_shard.groupBy("word").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_shards")
    )


def format_records(counts: DataFrame) -> DataFrame:
    """Serialize each ``(word, n)`` row as a text ``record``."""
    return counts.select(F.format_string("(%s,%d)", "word", "n").alias("record"))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse text records into ``(word, n, record)``, splitting on the last comma."""
    return records.select(
        F.regexp_extract("record", RECORD_PATTERN, 1).alias("word"),
        F.regexp_extract("record", RECORD_PATTERN, 2).cast("long").alias("n"),
        "record",
    )


def _split_words_with_merge_group(lines: DataFrame) -> DataFrame:
    return split_words(
        lines.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
    )


def sketch_shards(lines: DataFrame) -> DataFrame:
    """Build a fixed-size HyperLogLog sketch of each shard's words: ``(shard, n_words, sketch)``."""
    return (
        _split_words_with_merge_group(lines)
        .groupBy("shard", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("word", SKETCH_PRECISION).alias("part"),
        )
        .groupBy("shard")
        .agg(F.sum("n").alias("n_words"), F.hll_union_agg("part").alias("sketch"))
    )


def estimate_distinct_words(sketches: DataFrame) -> DataFrame:
    """Estimate distinct words per shard and for ``all``, using only ``sketch_shards`` output."""
    per_shard = sketches.select(
        F.col("shard").cast("string").alias("scope"),
        "n_words",
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )
    overall = sketches.agg(
        F.lit("all"),
        F.coalesce(F.sum("n_words"), F.lit(0)),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)),
    )
    return per_shard.union(overall)


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words making up at least ``min_share`` of the text: ``(word, n_estimate, n_words)``.

    A single pass builds fixed-size frequent-items sketches, whose error is less than
    ``min_share / 4`` of the total word count. Every word that reaches ``min_share`` is therefore
    reported, and none below half of it.
    """
    require_above(0, min_share=min_share)
    # A sketch with c counters has an error of at most 3.5 / c of the stream length.
    n_counters = math.ceil(14 / min_share)
    k = math.ceil(2 / min_share)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), F.lit(n_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("part"), F.lit(n_counters)
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        _split_words_with_merge_group(lines)
        .groupBy("merge_group")
        .agg(F.count("*").alias("n"), partial_sketch.alias("part"))
        .groupBy(F.lit("all"))
        .agg(F.sum("n").alias("n_words"), merged_sketch.alias("sketch"))
        .select(F.inline(top_words).alias("word", "n_estimate"), "n_words")
        .filter(F.col("n_estimate") >= 0.75 * min_share * F.col("n_words"))
    )
