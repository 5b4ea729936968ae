"""Replay a stored table through a streaming job, for backfills or restart testing."""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gistmill.sources import files
from gistmill.sources.scratch import scratch_folder


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    arrival: Column,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Stream a table as Parquet files, partitioned and ordered by the integer ``arrival``.

    The job stops after each partition and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "replay")
    staging_dir = posixpath.join(scratch_dir, "pending")
    input_dir = posixpath.join(scratch_dir, "inbox")
    df.withColumn("arrival", arrival).write.partitionBy("arrival").parquet(staging_dir)
    files.make_folder(spark, input_dir)
    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    partitions = [
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("arrival=")
    ]
    for name in sorted(partitions, key=lambda name: int(name.removeprefix("arrival="))):
        files.rename_path(
            spark, posixpath.join(staging_dir, name), posixpath.join(input_dir, name)
        )
        run_available_now(build_writer(stream_df))
