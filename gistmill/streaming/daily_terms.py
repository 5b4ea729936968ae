"""Track the top terms per day over a stream with late and duplicate articles.

A row counts toward its day no matter how late it arrives, so a watermark cannot evict mentions that
were already counted. This state grows with the corpus, so it is stored in a table partitioned by
day rather than in the executors' state store. Each batch looks up its days in a narrow index and
reads only the mention partitions that contain one of its ids.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gistmill.functions.arrays import compact
from gistmill.functions.dates import utc_day
from gistmill.operators.articles import filter_with_id, nonempty_articles
from gistmill.operators.joins import Lookup
from gistmill.operators.ranking import top_k_per_group
from gistmill.operators.stopwords import StopList
from gistmill.sources.scratch import cached
from gistmill.sources.store import Store, Table, Transaction
from gistmill.streaming.sink import build_store_writer


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "term").agg(F.sum("n_ids").alias("n_ids"))


COUNTS = Table("counts", "day date, term string, n_ids bigint", merge=_sum_counts)
MENTIONS = Table("mentions", "day date, id string, term string", partition_by=("day",))
# Maps each (day, id) to the MENTIONS parts holding its terms. Commits don't otherwise track them.
INDEX = Table(
    "index",
    "day date, id string, stored_in string",
    merge=lambda df: df,
    partition_by=("day",),
)


def _read_existing_mentions(batch_df: DataFrame, store: Store) -> DataFrame:
    """Read stored mentions for the batch's ``(day, id)`` keys. Collects only partition values."""
    batch_keys = Lookup.compute(batch_df.select("day", "id").distinct(), "day", "id")
    days = [
        day
        for (day,) in batch_keys.rows.select(F.col("day").cast("string"))
        .distinct()
        .collect()
    ]
    index_df = store.read_partitions(
        INDEX, itertools.product(days, store.live_parts(INDEX))
    )
    matched_df = batch_keys.attach(index_df, "left_semi", spread_by="stored_in")
    partitions = (
        matched_df.select(F.col("day").cast("string"), "stored_in").distinct().collect()
    )
    return batch_keys.attach(
        store.read_partitions(MENTIONS, partitions), "left_semi", spread_by="term"
    )


def _find_new_mentions(
    batch_df: DataFrame, stop_list: StopList, store: Store
) -> DataFrame:
    """Return the batch's distinct ``(day, id, term)`` rows that have not been counted yet."""
    terms = F.explode(F.array_distinct(F.transform(compact("words"), F.lower))).alias(
        "term"
    )
    mentions_df = stop_list.unlisted(
        batch_df.select("day", "id", terms), "term", "id"
    ).distinct()
    if not store.live_parts(INDEX):
        return mentions_df
    return mentions_df.join(
        _read_existing_mentions(batch_df, store).hint("merge"),
        mentions_df.columns,
        "left_anti",
    )


def track_daily_terms(
    articles: DataFrame, stop_list: StopList, folder: str
) -> DataStreamWriter:
    """Count, per UTC day of ``fetched_at``, the distinct ids that mention each lower-cased term."""

    def update_counts(batch_df: DataFrame, txn: Transaction) -> None:
        with cached(_find_new_mentions(batch_df, stop_list, txn)) as new_mentions_df:
            txn.add(
                COUNTS,
                new_mentions_df.groupBy("day", "term").agg(F.count("*").alias("n_ids")),
            )
            # Rebalance to coalesce small files for low-volume days and split skewed days.
            part = txn.write_part(MENTIONS, new_mentions_df.hint("rebalance", "day"))
            index_df = (
                new_mentions_df.select("day", "id")
                .distinct()
                .withColumn("stored_in", F.lit(part))
            )
            txn.add(INDEX, index_df.hint("rebalance", "day"))

    valid_df = filter_with_id(nonempty_articles(articles)).filter(
        F.col("fetched_at").isNotNull()
    )
    day = utc_day("fetched_at").alias("day")
    return build_store_writer(
        valid_df.select(day, "id", "words"), folder, update_counts
    )


def read_daily_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the current top ``k`` terms per day as ``(day, rank, term, n_ids)``."""
    counts = Store(spark, folder).read(COUNTS)
    ranked_df = top_k_per_group(counts, ["day"], [F.desc("n_ids"), "term"], k)
    return ranked_df.select("day", "rank", "term", "n_ids")
