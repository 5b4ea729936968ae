"""Incremental tables that track each article's latest version across out-of-order batches.

Each batch is compared with the stored versions, and only newer rows are processed and written.
Updates are idempotent: replaying a batch, or applying a late one with stale versions, is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.jobs.summarize import SummarySettings, build_summaries
from gistmill.operators.articles import (
    has_content,
    latest_versions,
    filter_missing_id,
    version_order,
)
from gistmill.operators.joins import Lookup
from gistmill.operators.vocabulary import (
    MIN_DF,
    term_statistics,
    vocabulary_from_statistics,
)
from gistmill.sources import schemas
from gistmill.sources.scratch import materialize_with_aggregates
from gistmill.sources.store import Store, Table, updating


def _deduplicate_lines(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["line_id"])


def _sum_term_counts(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy("term").agg(
        F.sum("total").alias("total"), F.sum("df").alias("df")
    )
    return totals.filter((F.col("total") != 0) | (F.col("df") != 0))


_VERSION_SCHEMA = "id string, line_id bigint, fetched_at timestamp"

SUMMARIES = Table(
    "summaries",
    f"{_VERSION_SCHEMA}, title string, sentence_list array<array<string>>",
    merge=latest_versions,
)
QUARANTINE = Table(
    "set_aside", schemas.SENTENCE_ARTICLE_SCHEMA, merge=_deduplicate_lines
)
# Tracks each article's contribution to the term counts so that it can be retracted.
COUNTED_ARTICLES = Table(
    "counted",
    f"{_VERSION_SCHEMA}, has_body boolean, words array<string>",
    merge=latest_versions,
)
TERMS = Table("terms", "term string, total bigint, df bigint", merge=_sum_term_counts)


def _newer_than_stored(batch: DataFrame, stored: DataFrame) -> DataFrame | None:
    """Return the rows to upsert, each with the row it replaces as ``old``, or None if empty."""
    incoming, id_lookup = Lookup.of_keys(latest_versions(batch), "id")
    current = latest_versions(id_lookup.attach(stored, "left_semi")).select(
        "id",
        version_order().alias("old_version"),
        F.struct(*stored.columns).alias("old"),
    )
    is_newer = F.col("old_version").isNull() | (version_order() > F.col("old_version"))
    upserts = (
        incoming.join(current.hint("merge"), "id", "left")
        .filter(is_newer)
        .drop("old_version")
    )
    upserts, (n_upserts,) = materialize_with_aggregates(upserts, F.count("*"))
    return upserts if n_upserts else None


def upsert_summaries(
    batch: DataFrame, state_dir: str, settings: SummarySettings = SummarySettings()
) -> None:
    """Upsert summaries for a batch of sentence articles, quarantining rows without an id."""
    with updating(batch.sparkSession, state_dir) as store:
        versions = store.read_unmerged(SUMMARIES).select("id", "line_id", "fetched_at")
        if (upserts := _newer_than_stored(batch, versions)) is not None:
            store.add(SUMMARIES, build_summaries(upserts.drop("old"), settings))
        store.add(QUARANTINE, filter_missing_id(batch))


def read_current_summaries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the latest summary per id as ``(id, line_id, fetched_at, title, sentence_list)``."""
    return Store(spark, state_dir).read(SUMMARIES)


def update_term_counts(batch: DataFrame, state_dir: str) -> None:
    """Add a batch of text articles to the term counts and retract the versions it supersedes.

    A latest version without a body acts as a tombstone, removing its article from the counts.
    """
    incoming = batch.select(
        "id", "line_id", "fetched_at", has_content().alias("has_body"), "words"
    )
    with updating(batch.sparkSession, state_dir) as store:
        if (
            upserts := _newer_than_stored(
                incoming, store.read_unmerged(COUNTED_ARTICLES)
            )
        ) is not None:
            added = term_statistics(upserts.filter("has_body"))
            retracted = term_statistics(upserts.select("old.*").filter("has_body"))
            store.add(
                TERMS,
                added.union(retracted.select("term", -F.col("total"), -F.col("df"))),
            )
            store.add(COUNTED_ARTICLES, upserts)


def read_current_vocabulary(
    spark: SparkSession, state_dir: str, min_df: int = MIN_DF
) -> Lookup:
    """Return the vocabulary of the current articles, with no size limit."""
    return vocabulary_from_statistics(
        Store(spark, state_dir).read(TERMS), min_df, max_terms=None
    )
