"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import atexit
import functools
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="gistmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and gets a temporary folder. On a cluster no
    such default is safe, because every executor must reach the folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_temp_folder()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to truncate the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[int]]:
    """Checkpoint ``rows`` and compute the integer ``aggregates`` in the same pass."""
    observed_df = rows.observe("totals", *aggregates)
    checkpointed_df = materialize(observed_df)
    # An Observation blocks on a listener event and would hang if a busy cluster dropped it.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed_df, [metrics.get(i) for i in range(len(aggregates))]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
