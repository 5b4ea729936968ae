"""Resumable JSON Lines output, partitioned by shard.

Run ``r`` stages its output under ``_pending``, which readers ignore, and commits shard ``n`` by
renaming the completed directory to ``shard=n/``, with the files in ``run=r/``. A shard is therefore
committed if and only if its directory exists, and readers see every row exactly once. Nothing is
overwritten or deleted.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.sources import files
from gistmill.sources.shards import JSON_WRITE_OPTIONS


def _data_folder(root: str, set_aside: bool) -> str:
    return posixpath.join(root, "_set_aside", "rows") if set_aside else root


@dataclass(frozen=True)
class ShardOutput:
    """A sharded output directory. Rejected rows are quarantined under ``_set_aside``."""

    spark: SparkSession
    folder: str

    def _run_marker(self, run_id: int | str = "") -> str:
        return posixpath.join(self.folder, "_runs", str(run_id))

    def _pending(self, run_id: int) -> str:
        return posixpath.join(self.folder, "_pending", str(run_id))

    def finished(self) -> set[int]:
        """Return the committed shard numbers."""
        names = files.list_names(self.spark, self.folder)
        return {
            int(name.removeprefix("shard="))
            for name in names
            if name.startswith("shard=")
        }

    def require_settings(self, settings: dict) -> None:
        """Raise if ``settings`` differ from the first run's, to keep the shards consistent."""
        if files.exists(self.spark, self._run_marker(1)):
            if (
                saved_settings := files.read_marker(self.spark, self._run_marker(1))
            ) != settings:
                raise ValueError(
                    f"{self.folder} was started with other settings: {saved_settings}"
                )

    def begin_run(self, settings: dict) -> int:
        """Record a new run and return its sequential id, starting at 1."""
        run_id = files.count_numbered_files(self.spark, self._run_marker()) + 1
        files.write_marker(self.spark, self._run_marker(run_id), settings)
        return run_id

    def write(self, df: DataFrame, run_id: int, set_aside: bool = False) -> None:
        """Stage rows, partitioned by ``shard``. They become visible only after ``finish``."""
        writer = df.withColumn("run", F.lit(run_id)).write.options(**JSON_WRITE_OPTIONS)
        writer = writer.mode("append").partitionBy("shard", "run")
        writer.json(_data_folder(self._pending(run_id), set_aside))

    def finish(self, shard: int, run_id: int) -> None:
        """Commit a shard that the run has fully staged, even if it is empty.

        Quarantined rows are committed first. If an earlier run stopped right after committing them,
        they are already complete and are left in place.
        """
        for set_aside in (True, False):
            staging_path, target_path = (
                posixpath.join(_data_folder(root, set_aside), f"shard={shard}")
                for root in (self._pending(run_id), self.folder)
            )
            if not (set_aside and files.exists(self.spark, target_path)):
                files.make_folder(self.spark, staging_path)
                files.rename_path(self.spark, staging_path, target_path)

    def read(self, schema: str, set_aside: bool = False) -> DataFrame:
        """Read the committed rows, including the ``shard`` and ``run`` partition columns."""
        reader = self.spark.read.schema(f"{schema}, shard int, run int").option(
            "mode", "FAILFAST"
        )
        return reader.json(
            [_data_folder(self.folder, set_aside)] if self.finished() else []
        )
