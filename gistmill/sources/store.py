"""A table store with atomic commits for incremental updates across runs.

A table is a regular Spark directory with one ``part=...`` partition per write. Files are never
overwritten or deleted. A small commit file, written last, lists the live parts, so a failed run
leaves the previous version intact. A store supports one writer at a time.
"""

import copy
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gistmill.sources import files
from gistmill.sources.shards import JSON_WRITE_OPTIONS

# Compaction threshold: this many parts of one generation are merged into one part of the next.
# Each row is therefore rewritten a logarithmic number of times, rather than on every update.
FOLD_AT = 8


@dataclass(frozen=True)
class Table:
    """A table definition. ``merge`` combines rows with the same key; if unset, all are retained."""

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"


class Part(NamedTuple):
    """The output of a single write to a table."""

    name: str
    generation: int = 0


class Store:
    """A snapshot of the tables in a directory, as of the latest commit.

    ``notes`` is a small JSON metadata dictionary committed along with the tables. Jobs use it to
    track which inputs have been processed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._commits = posixpath.join(folder, "_commits")
        self._version = files.count_numbered_files(spark, self._commits)
        state = (
            files.read_marker(spark, self._commit_path(self._version))
            if self._version
            else {}
        )
        self.notes: dict[str, Any] = state.get("notes", {})
        self._parts = {
            name: [Part(*part[:2]) for part in parts]
            for name, parts in state.get("parts", {}).items()
        }

    def _path(self, table: Table, part_name: str) -> str:
        """Return the deepest directory that contains all of a part's files."""
        root = posixpath.join(self.folder, table.name)
        return root if table.partition_by else posixpath.join(root, f"part={part_name}")

    def _commit_path(self, version: int) -> str:
        return posixpath.join(self._commits, str(version))

    def _reader(self, table: Table) -> DataFrameReader:
        return self.spark.read.format(table.format).schema(
            f"{table.schema}, part string"
        )

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        df = self._reader(table).load(
            sorted({self._path(table, part.name) for part in parts})
        )
        if table.partition_by:
            df = df.filter(F.col("part").isin([part.name for part in parts]))
        return df.select(StructType.fromDDL(table.schema).names)

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read all live parts without merging, so that callers can filter the rows first."""
        return self._scan(table, self._parts.get(table.name, []))

    def read(self, table: Table) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if it was never written."""
        df = self.read_unmerged(table)
        return table.merge(df) if table.merge else df

    def read_partitions(
        self, table: Table, wanted: Iterable[tuple[Any, str]]
    ) -> DataFrame:
        """Read the given ``(partition value, part name)`` directories without listing others."""
        (partition_col,), root = table.partition_by, posixpath.join(
            self.folder, table.name
        )
        paths = [
            f"{root}/{partition_col}={value}/part={part}" for value, part in wanted
        ]
        paths = [path for path in paths if files.exists(self.spark, path)]
        df = self._reader(table).load(paths, **({"basePath": root} if paths else {}))
        return df.select(StructType.fromDDL(table.schema).names)

    def folder_of(self, table: Table) -> str:
        """Return the data directory of an unpartitioned table with exactly one live part."""
        (part,) = self.live_parts(table)
        return self._path(table, part)

    def live_parts(self, table: Table) -> list[str]:
        """Return live part names. A retention job may drop other parts once no reader uses them."""
        return [part.name for part in self._parts.get(table.name, [])]


class Transaction(Store):
    """A writable store with uncommitted changes; see ``updating``."""

    def write_part(self, table: Table, rows: DataFrame) -> str:
        """Write a part and return its name. It is visible only once a commit references it."""
        part_name = f"v{self._version + 1}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(StructType.fromDDL(table.schema).names)
        if table.partition_by:
            writer = rows.withColumn("part", F.lit(part_name)).write.mode("append")
            writer = writer.partitionBy(*table.partition_by, "part")
        else:
            writer = rows.write
        writer.format(table.format).options(**JSON_WRITE_OPTIONS).save(
            self._path(table, part_name)
        )
        return part_name

    def add(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, compacting its parts as needed if it defines ``merge``."""
        parts, generation = self._parts.get(table.name, []), 0
        while (
            table.merge
            and sum(part.generation == generation for part in parts) >= FOLD_AT - 1
        ):
            generation += 1
        if parts_to_compact := [part for part in parts if part.generation < generation]:
            existing_df = self._scan(table, parts_to_compact)
            rows = table.merge(
                existing_df.unionByName(rows.select(existing_df.columns))
            )
        retained_parts = [part for part in parts if part.generation >= generation]
        self._parts[table.name] = [
            *retained_parts,
            Part(self.write_part(table, rows), generation),
        ]

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace a table's contents with ``rows``."""
        self._parts[table.name] = [Part(self.write_part(table, rows))]

    def state(self) -> dict[str, Any]:
        """Return the state to record in the commit file."""
        return {"notes": self.notes, "parts": self._parts}

    def commit(self) -> None:
        """Commit the changes. Fails if another writer has committed since the transaction began."""
        files.write_marker(
            self.spark, self._commit_path(self._version + 1), self.state()
        )


@contextmanager
def updating(spark: SparkSession, folder: str) -> Iterator[Transaction]:
    """Open a transaction that commits atomically on exit, or aborts if the block raises."""
    transaction = Transaction(spark, folder)
    initial_state = copy.deepcopy(transaction.state())
    yield transaction
    if transaction.state() != initial_state:
        transaction.commit()
