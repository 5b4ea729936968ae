"""Summarization job: read sentence shards and write one JSON Lines directory per shard."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.arrays import token_count
from gistmill.jobs.ingest import SENTENCE_ARTICLES, scan_articles, shard_paths
from gistmill.operators.articles import (
    filter_with_id,
    filter_missing_id,
    with_sentence_list,
)
from gistmill.operators.sentence_graph import LINK_THRESHOLD
from gistmill.operators.summaries import SUMMARY_SIZE, summarize
from gistmill.operators.textrank import TOLERANCE, score_sentences
from gistmill.sources import files, schemas
from gistmill.sources.shard_output import ShardOutput
from gistmill.sources.shards import with_line_ids
from gistmill.validation import require_above, require_at_least

BATCH_BYTES_PER_CORE = 2**26


@dataclass(frozen=True)
class SummarySettings:
    """Sentences per summary, edge similarity threshold and TextRank convergence tolerance."""

    size: int = SUMMARY_SIZE
    threshold: float = LINK_THRESHOLD
    tolerance: float = TOLERANCE

    def __post_init__(self):
        require_at_least(1, size=self.size)
        require_at_least(0, threshold=self.threshold)
        require_above(0, tolerance=self.tolerance)


def build_summaries(
    articles_df: DataFrame, settings: SummarySettings = SummarySettings()
) -> DataFrame:
    """Summarize the articles that have an id, returning each summary in ``sentence_list``."""
    prepared_df = with_sentence_list(filter_with_id(articles_df))
    scored_df = score_sentences(prepared_df, settings.threshold, settings.tolerance)
    return summarize(scored_df, settings.size)


def _batch_shards(
    shard_sizes: Mapping[int, int], max_bytes: int
) -> Iterator[list[int]]:
    """Group shards into batches of at most ``max_bytes``. An oversized shard gets its own batch."""
    batch, batch_bytes = [], 0
    for shard, size in shard_sizes.items():
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(shard)
        batch_bytes += size
    yield batch


def write_pending_shards(
    output: ShardOutput,
    input_dir: str,
    shards: Collection[int] | None = None,
    settings: SummarySettings = SummarySettings(),
    wave_bytes: int | None = None,
) -> list[int]:
    """Write the selected shards that are still pending, in ascending order, and return their ids.

    Small shards are processed in batches of up to ``wave_bytes``, which defaults to one task's
    input per core. An interruption therefore loses at most one batch or one large shard. Articles
    without an id are quarantined unchanged.
    """
    spark = output.spark
    finished_shards = output.finished()
    if wave_bytes is None:
        wave_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    require_at_least(1, wave_bytes=wave_bytes)
    output.require_settings(asdict(settings))
    pending_sizes = {
        shard: sum(files.size(spark, path) for path in paths)
        for shard, paths in shard_paths(
            spark, input_dir, SENTENCE_ARTICLES, shards
        ).items()
        if shard not in finished_shards
    }
    if not pending_sizes:
        return []

    run = output.begin_run(asdict(settings))
    for batch in _batch_shards(pending_sizes, wave_bytes):
        articles_df = scan_articles(spark, input_dir, SENTENCE_ARTICLES, batch)
        output.write(filter_missing_id(articles_df), run, set_aside=True)
        numbered_df = with_line_ids(filter_with_id(articles_df).drop("fetched_at"))
        output.write(build_summaries(numbered_df, settings), run)
        for shard in batch:
            output.finish(shard, run)
    return list(pending_sizes)


def summarize_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    shards: Collection[int] | None = None,
    settings: SummarySettings = SummarySettings(),
    resume: bool = False,
    wave_bytes: int | None = None,
) -> list[int]:
    """Summarize the selected shards (all by default) and return the ids of those written.

    Fails if the output already exists, unless ``resume`` is set, in which case finished shards are
    skipped.
    """
    if not resume:
        files.require_absent(spark, output_dir)
    output = ShardOutput(spark, output_dir)
    return write_pending_shards(output, input_dir, shards, settings, wave_bytes)


def read_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read summaries from finished shards as ``(line_id, id, title, sentence_list, shard, run)``."""
    return ShardOutput(spark, output_dir).read(schemas.SUMMARY_SCHEMA)


def read_quarantined_articles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the articles from finished shards that were quarantined for a missing id."""
    return ShardOutput(spark, output_dir).read(
        schemas.SENTENCE_ARTICLE_SCHEMA, set_aside=True
    )


def output_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return summary, sentence and token counts per finished shard, with the run that wrote it."""
    return (
        read_summaries(spark, output_dir)
        .groupBy("shard", F.col("run").alias("written_by"))
        .agg(
            F.count("*").alias("n_summaries"),
            F.sum(F.size("sentence_list")).alias("n_sentences"),
            F.sum(token_count("sentence_list")).alias("n_tokens"),
        )
    )
