"""Load and export a data directory's tables in the formats that operators and jobs expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.operators.articles import nonempty_articles, with_sentence_list
from gistmill.operators.stopwords import StopList
from gistmill.sources.scratch import scratch_folder
from gistmill.sources.shards import (
    escape_leading_bom,
    write_json_shards,
    write_text_shards,
)
from gistmill.sources.tables import read_table, scan_table

N_BATCHES = 3


def read_text_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text articles with non-empty content."""
    return nonempty_articles(read_table(spark, data_dir, "keyword_articles"))


def sentence_articles(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read all sentence articles as ``(line_id, *extra_cols, sentence_list)``."""
    df = read_table(spark, data_dir, "sentence_articles")
    return with_sentence_list(df.select("line_id", *extra_cols, "content"))


def stop_list(spark: SparkSession, data_dir: str) -> StopList:
    """Load the stop list from the data directory."""
    return StopList.from_lines(scan_table(spark, data_dir, "stop_words"))


def batch_number() -> Column:
    """Return each row's batch number: 0 for shards below 3, 1 for shards 3 to 5, otherwise 2."""
    shard = F.col("shard")
    return F.when(shard < 3, 0).when(shard < 6, 1).otherwise(2)


def split_into_batches(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[DataFrame]:
    """Split a table into one DataFrame per ``batch_number``."""
    df = scan_table(spark, data_dir, table_name)
    return [df.filter(batch_number() == batch_id) for batch_id in range(N_BATCHES)]


def export_json_shards(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write an article table as JSON Lines shards to a new directory and return its path."""
    output_dir = scratch_folder(spark, table_name)
    write_json_shards(scan_table(spark, data_dir, table_name), output_dir)
    return output_dir


def export_text_shards(
    spark: SparkSession, data_dir: str, table_name: str, blanks_count: bool = False
) -> str:
    """Write a table of lines as text shards to a new directory and return its path.

    Empty lines are inserted so that a leading BOM (U+FEFF) is not stripped on read. Set
    ``blanks_count`` to disable this when blank lines are significant to the reader.
    """
    output_dir = scratch_folder(spark, table_name)
    lines = scan_table(spark, data_dir, table_name)
    write_text_shards(
        lines if blanks_count else lines.select("shard", escape_leading_bom("line")),
        output_dir,
    )
    return output_dir


def export_stop_list(spark: SparkSession, data_dir: str) -> str:
    """Write the stop list as text to a new directory and return its path."""
    output_dir = scratch_folder(spark, "stop_words")
    scan_table(spark, data_dir, "stop_words").select(
        escape_leading_bom("word")
    ).write.text(output_dir)
    return output_dir
