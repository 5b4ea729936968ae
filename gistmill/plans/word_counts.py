"""Query plans for word counts over the raw text corpus."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.jobs import word_count as job
from gistmill.operators import word_counts
from gistmill.plans import inputs
from gistmill.sources.scratch import scratch_folder
from gistmill.sources.shards import list_shards, read_text_shards
from gistmill.sources.tables import read_table


def _read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as text shards and read them back line by line."""
    input_dir = inputs.export_text_shards(
        spark, data_dir, "corpus_lines", blanks_count=True
    )
    return read_text_shards(spark, input_dir)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its shard."""
    return word_counts.split_words(_read_corpus_lines(spark, data_dir))


def shard_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per shard."""
    return word_counts.count_words(_read_corpus_lines(spark, data_dir), "shard")


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table's word counts as ``(word,count)`` text, and return the written lines."""
    output_dir = scratch_folder(spark, "word_counts")
    job.write_word_counts(
        word_counts.count_words(_read_corpus_lines(spark, data_dir)), output_dir
    )
    return job.read_word_counts(spark, output_dir).select("record")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as text shards, run the word count job and read its text output."""
    output_dir = scratch_folder(spark, "word_counts")
    job.count_shards(
        spark, inputs.export_text_shards(spark, data_dir, "corpus_lines"), output_dir
    )
    return job.read_word_counts(spark, output_dir)


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build totals in two incremental runs. Both include shard 4, which is counted only once."""
    input_dir = inputs.export_text_shards(spark, data_dir, "corpus_lines")
    state_dir = scratch_folder(spark, "word_totals")
    shards = list_shards(spark, input_dir)
    job.merge_shards(
        spark, input_dir, state_dir, [shard for shard in shards if shard < 5]
    )
    job.merge_shards(
        spark, input_dir, state_dir, [shard for shard in shards if shard >= 4]
    )
    return job.read_totals(spark, state_dir)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per shard and estimate distinct word counts from the sketches alone."""
    sketches_df = word_counts.sketch_shards(_read_corpus_lines(spark, data_dir))
    sketch_dir = scratch_folder(spark, "word_sketches")
    sketches_df.write.parquet(sketch_dir)
    return word_counts.estimate_distinct_words(
        spark.read.schema(sketches_df.schema).parquet(sketch_dir)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, in one pass with bounded memory."""
    return word_counts.frequent_words(_read_corpus_lines(spark, data_dir))
