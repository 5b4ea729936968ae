"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from gistmill.session import get_shuffle_partitions
from gistmill.sources.scratch import materialize_with_aggregates

MAX_BROADCAST_BYTES = 64 * 2**20
_FIELD_BYTES = 16


def estimated_size_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of ``rows``, erring high."""
    size = F.lit(_FIELD_BYTES * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return F.coalesce(F.sum(size), F.lit(0))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _join_on(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: unique_column_name(facts, f"_lookup_{key}") for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str = "line_id",
    how: str = "inner",
) -> DataFrame:
    """Run a null-safe shuffle join, salting the keys to spread skewed facts across partitions.

    ``spread_by`` is the fact column hashed for the salt, and should vary within a key. A lookup row
    is replicated only for the salts that occur with its key, so rare keys cost nothing extra.
    """
    salt = unique_column_name(facts, "_salt")
    n_salts = get_shuffle_partitions(facts.sparkSession)
    salted = facts.withColumn(salt, F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salted_keys = salted.select(*keys, salt).distinct()
    replicated_lookup = _join_on(salted_keys, lookup.hint("merge"), keys, "inner")
    return _join_on(salted, replicated_lookup.hint("merge"), [*keys, salt], how).drop(
        salt
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics: broadcast if small, otherwise salted."""

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int

    @classmethod
    def compute(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Materialize ``rows`` and compute the row count and estimated size."""
        df, stats = materialize_with_aggregates(
            rows, F.count("*"), estimated_size_bytes(rows)
        )
        return cls(df, keys, *stats)

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> "Lookup":
        """Build a lookup from an already materialized DataFrame, computing its size statistics."""
        return cls(df, keys, *df.agg(F.count("*"), estimated_size_bytes(df)).first())

    @classmethod
    def of_keys(cls, rows: DataFrame, *keys: str) -> tuple[DataFrame, "Lookup"]:
        """Materialize wide ``rows`` and return them with a keys-only lookup for filtering."""
        df, stats = materialize_with_aggregates(
            rows, F.count("*"), estimated_size_bytes(rows.select(*keys))
        )
        return df, cls(df.select(*keys), keys, *stats)

    def only(self, *columns: str) -> "Lookup":
        """Return a copy with only the join keys and ``columns``."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def renamed(self, **names: str) -> "Lookup":
        """Return a copy with columns renamed, given as ``old="new"``."""
        keys = tuple(names.get(key, key) for key in self.keys)
        return replace(self, rows=self.rows.withColumnsRenamed(names), keys=keys)

    def attach(
        self, facts: DataFrame, how: str = "inner", spread_by: str | None = "line_id"
    ) -> DataFrame:
        """Join ``facts`` with this table on its keys, using null-safe equality.

        Pass ``spread_by=None`` to skip salting when the join keys are unique in ``facts``.
        """
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return _join_on(facts, F.broadcast(self.rows), self.keys, how)
        if spread_by is None:
            return _join_on(facts, self.rows.hint("merge"), self.keys, how)
        return salted_join(facts, self.rows, self.keys, spread_by, how)
