"""Write a stream to a store with exactly-once semantics."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gistmill.sources.store import Transaction, updating


def build_store_writer(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(batch_df, txn)`` for each micro-batch.

    The caller adds a trigger and starts it. Spark replays the last batch after some failures, so
    the batch id is committed with the tables to make writes idempotent. The checkpoint lives in the
    store's folder so that neither can be mixed up with that of another stream.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with updating(batch_df.sparkSession, folder) as txn:
            if batch_id > txn.notes.get("last_batch", -1):
                process_batch(batch_df, txn)
                txn.notes["last_batch"] = batch_id

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", posixpath.join(folder, "_checkpoint"))
