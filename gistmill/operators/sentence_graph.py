"""Build the sentence similarity graph of each article.

A sentence pair has weight ``overlap / (ln(length1) + ln(length2))``, where the overlap counts
shared tokens including duplicates. Pairs come from an inverted index, so sentences with no shared
tokens are never compared. Identical single-token sentences have infinite weight.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.operators.articles import repartition_by_article
from gistmill.session import get_shuffle_partitions
from gistmill.validation import require_at_least

LINK_THRESHOLD = 0.5
RELATION_THRESHOLD = 0.2
BLOCK_SIZE = 256


def pair_weight(overlap: Column, src_length: Column, dst_length: Column) -> Column:
    """Compute the similarity weight of two sentences that share tokens."""
    return F.coalesce(
        F.try_divide(overlap, F.log(src_length) + F.log(dst_length)), F.lit(math.inf)
    )


def _shared_tokens(articles: DataFrame, n_tasks: int | None) -> DataFrame:
    """Build a per-article inverted index of the tokens that occur in multiple sentences.

    ``holders`` is a token's posting list; an article's lists combined are no longer than the
    article itself. ``blocks`` is true if two or more sentences consist of only that token.
    """
    sentences = (
        repartition_by_article(articles, n_tasks)
        .select("line_id", F.posexplode_outer("sentence_list").alias("pos", "tokens"))
        .withColumn("length", F.size("tokens"))
    )
    return (
        sentences.select("line_id", "pos", "length", F.explode("tokens").alias("token"))
        .groupBy("line_id", "token", "pos", "length")
        .agg(F.count("*").alias("n"))
        .groupBy("line_id", "token")
        .agg(
            F.collect_list(F.struct("pos", "length", "n")).alias("holders"),
            (F.count_if(F.col("length") == 1) > 1).alias("blocks"),
        )
        .filter(F.size("holders") > 1)
        .drop("token")
    )


def _partition_by_block(token_index: DataFrame, strip_size: int) -> DataFrame:
    """Replicate each token to the blocks in which it has ``sources`` and repartition by block."""
    require_at_least(1, strip_size=strip_size)

    def get_block_id(posting: Column) -> Column:
        return F.floor(posting.pos / strip_size)

    sources = F.filter(
        "holders", lambda posting: get_block_id(posting) == F.col("strip")
    )
    return (
        token_index.withColumn(
            "strip", F.explode(F.array_distinct(F.transform("holders", get_block_id)))
        )
        .repartition(
            get_shuffle_partitions(token_index.sparkSession), "line_id", "strip"
        )
        .withColumn("sources", sources)
    )


def sentence_pairs(
    articles: DataFrame, strip_size: int | None = BLOCK_SIZE, n_tasks: int | None = None
) -> DataFrame:
    """Find sentence pairs that share tokens: ``(line_id, src, dst, overlap, weight, blocked)``.

    Pairs have ``src < dst``. A pair is ``blocked`` if either sentence has an infinite-weight edge.

    Work is partitioned into blocks of ``strip_size`` source sentences, which spreads the pairs of a
    very long article across the cluster. With ``None``, articles are not split and the result is
    partitioned by article. In both cases, token matches are aggregated within their partition.
    Articles are distributed over ``n_tasks`` partitions, which defaults to the session's shuffle
    partition count.
    """
    token_index = _shared_tokens(articles, n_tasks)
    if strip_size is None:
        token_index = token_index.withColumns(
            {"strip": F.lit(0), "sources": F.col("holders")}
        )
    else:
        token_index = _partition_by_block(token_index, strip_size)
    pairs = (
        token_index.withColumn("a", F.explode_outer("sources"))
        .select(
            "line_id", "strip", "blocks", "a", F.explode_outer("holders").alias("b")
        )
        .filter(F.col("a.pos") < F.col("b.pos"))
        .groupBy(
            "line_id", "strip", F.col("a.pos").alias("src"), F.col("b.pos").alias("dst")
        )
        .agg(
            F.sum(F.least("a.n", "b.n")).alias("overlap"),
            F.max("a.length").alias("src_length"),
            F.max("b.length").alias("dst_length"),
            F.max("blocks").alias("blocks"),
        )
    )
    weight = pair_weight(F.col("overlap"), F.col("src_length"), F.col("dst_length"))
    is_blocked = (F.col("blocks") & (F.least("src_length", "dst_length") == 1)).alias(
        "blocked"
    )
    return pairs.select(
        "line_id", "src", "dst", "overlap", weight.alias("weight"), is_blocked
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each ``src``-``dst`` link in both directions."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [column for column in links.columns if column not in ("src", "dst")]
    return links.select(*other_cols, F.inline(F.array(forward, backward))).select(
        *links.columns
    )


def linked_pairs(
    articles: DataFrame,
    threshold: float = LINK_THRESHOLD,
    strip_size: int | None = BLOCK_SIZE,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return the ``sentence_pairs`` with weight above ``threshold``, dropping ``overlap``."""
    require_at_least(0, threshold=threshold)
    pairs = sentence_pairs(articles, strip_size, n_tasks)
    return pairs.filter(F.col("weight") > threshold).drop("overlap")


def sentence_links(
    articles: DataFrame,
    threshold: float = LINK_THRESHOLD,
    strip_size: int | None = BLOCK_SIZE,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return the ``linked_pairs`` in both directions."""
    return symmetrize_links(linked_pairs(articles, threshold, strip_size, n_tasks))


def flag_infinite(links: DataFrame) -> DataFrame:
    """Encode an infinite ``weight`` as null plus ``is_infinite``, for formats without infinity."""
    is_infinite = F.col("weight") == math.inf
    return links.drop("blocked").withColumns(
        {"weight": F.when(~is_infinite, F.col("weight")), "is_infinite": is_infinite}
    )


def transition_probabilities(
    links: DataFrame, n_src: Column | int = 1, n_dst: Column | int = 1
) -> DataFrame:
    """Normalize each sentence's outgoing link weights into transition probabilities ``p``.

    A ``blocked`` link is dropped but still counts towards its source's total weight. A link's
    endpoints may represent ``n_src`` and ``n_dst`` duplicate sentences.
    """
    out_weight = F.col("weight") * n_dst
    in_weight = F.col("weight") * n_src
    return (
        links.withColumn(
            "total", F.sum(out_weight).over(Window.partitionBy("line_id", "src"))
        )
        .filter(~F.col("blocked"))
        .select("line_id", "src", "dst", (in_weight / F.col("total")).alias("p"))
    )
