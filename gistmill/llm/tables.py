"""Schemas and readers for the Parquet tables of a training corpus."""

import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
N_FOLDS = 5
# Above this input size per core, Spark's own file splits keep all cores busy.
SPLIT_BYTES = 2**24


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores only if the input is a few small files."""
    # Keep the file list in the JVM, so counting it is cheap even for a million files.
    spark = documents.sparkSession
    uris = documents._jdf.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    sizes = (files.size(spark, unquote(uri)) for uri in uris)
    if len(uris) >= n_cores or sum(sizes) > n_cores * SPLIT_BYTES:
        return documents
    return documents.repartition(n_cores, "doc_id")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for CPU-heavy work."""
    return repartition_small_input(scan(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set, which must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return scan(spark, data_dir, "labels").filter(~is_held_out())
