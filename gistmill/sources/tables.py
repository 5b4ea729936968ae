"""Readers for the Parquet tables in a data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from gistmill.sources.schemas import TABLE_SCHEMAS

ROW_KEYS = ("line_id", "doc_id")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for CPU-intensive processing.

    A table with fewer file splits than cores is repartitioned to use all cores. Larger tables keep
    their existing partitioning to avoid a shuffle.
    """
    df = scan_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *[key for key in ROW_KEYS if key in df.columns])
