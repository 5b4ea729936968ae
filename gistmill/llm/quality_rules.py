"""Quality rules: limits on length and repetition, and a likelihood ratio against trusted text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.llm.columns import apply_text_udf
from gistmill.llm.kernels import ngrams
from gistmill.llm.kernels.batches import bind_settings
from gistmill.llm.kernels.text_statistics import TextCounts
from gistmill.validation import require_at_least

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_LOG_RATIO = -0.2
# Trusted counts within this many standard deviations of the expected count are treated as noise.
MIN_DEVIATIONS = 1.5


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratios per n-gram bucket: ``ln P(bucket | trusted) - ln P(bucket | raw)``."""

    log_ratios: np.ndarray
    max_words: int


def _bucket_counts(documents: DataFrame, max_words: int, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket.

    Each task pre-aggregates its texts, so the number of buckets bounds the shuffle and the result.
    """
    count_buckets = bind_settings(
        ngrams.count_buckets, max_words=max_words, n_buckets=n_buckets
    )
    partial_counts = documents.select("text").mapInArrow(
        count_buckets, "bucket int, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def fit_ratio_model(
    trusted: DataFrame, raw: DataFrame, max_words: int = 2, n_buckets: int = 2**18
) -> RatioModel:
    """Fit likelihood ratios from the hashed n-gram counts of all ``trusted`` and ``raw`` texts.

    N-grams have up to ``max_words`` words and preserve case and punctuation. A bucket's ratio is
    its trusted count divided by the count expected from the raw corpus, with add-one smoothing.
    Where the difference is not significant, the trusted distribution backs off to the raw one, so
    texts in a small corpus aren't penalized for their own rare n-grams. Without trusted text, all
    log ratios are 0.
    """
    require_at_least(1, max_words=max_words, n_buckets=n_buckets)
    observed = _bucket_counts(trusted, max_words, n_buckets)
    raw_counts = _bucket_counts(raw, max_words, n_buckets)
    expected = raw_counts * observed.sum() / max(raw_counts.sum(), 1)
    is_significant = np.abs(observed - expected) > MIN_DEVIATIONS * np.sqrt(
        expected + 1
    )
    log_ratios = np.where(is_significant, np.log((observed + 1) / (expected + 1)), 0)
    return RatioModel(log_ratios.astype(np.float32), max_words)


def apply_quality_rules(
    documents: DataFrame,
    model: RatioModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
) -> DataFrame:
    """Evaluate the rules on each row's full text, deterministically and without a shuffle.

    Words are split on ASCII whitespace. In addition to ``doc_id`` and ``n_words``, the result has:

    - ``word_chars``: the number of code points in words.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in five-word windows that occur more than once.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated_percent`` repeated.
    - ``log_ratio``: the log-likelihood ratio per n-gram. Negative if the text is more likely under
      the raw corpus.
    - ``kept``: no base rule failed, and ``log_ratio`` is at least ``min_log_ratio``.

    A null or empty text gets 0 for all metrics and fails. Null and duplicate ids pass through.
    """
    compute_metrics = partial(
        ngrams.judge_text, log_ratios=model.log_ratios, max_words=model.max_words
    )
    schema = ", ".join(
        [*(f"{name} long" for name in TextCounts._fields), "log_ratio double"]
    )
    metrics = documents.select(
        "doc_id", apply_text_udf(compute_metrics, schema).alias("x")
    ).select("doc_id", "x.*")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeated_percent * n_words
    )
    return metrics.select(
        "doc_id",
        *TextCounts._fields,
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("log_ratio") >= min_log_ratio)).alias("kept"),
        "log_ratio",
    )
