"""Detect licence notices in documents using a word-level suffix automaton."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.llm.columns import apply_text_udf
from gistmill.llm.kernels.license_matching import LicenseMatcher, Template
from gistmill.llm.license_templates import TEMPLATES
from gistmill.validation import require_above, require_at_least

SPAN_SCHEMA = (
    "label string, literal boolean, word_start long, word_end long, char_start long, "
    "char_end long, template_start int, template_end int, coverage double"
)


def distinct_labels(spans: Column) -> Column:
    """Return the sorted, distinct labels from an array of spans."""
    return F.array_sort(F.array_distinct(spans["label"]))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``(doc_id, n_words, score, spans, labels)`` for every row, without a shuffle.

    Each full text is streamed through a single automaton built from all templates. Matches of at
    least ``min_match`` words are chained if they appear in order, at most ``max_gap`` words apart,
    in both the text and the template. This tolerates filled-in names, comment markers and line
    breaks. A chain that covers at least ``min_coverage`` of its template becomes a span; short
    templates must match in full. Overlaps are resolved by keeping the span that maximizes covered
    minus uncovered words, with ties going to the earlier template. Literal phrases are always kept.

    Spans are in document order, with zero-based offsets and exclusive ends. ``score`` is the
    highest coverage of any template, even if below ``min_coverage``. A null or empty text has no
    words, no spans and score 0. Rows are scanned independently, so null and duplicate ids pass
    through.
    """
    require_at_least(1, min_match=min_match)
    require_at_least(0, max_gap=max_gap)
    require_above(0, min_coverage=min_coverage)
    matcher = LicenseMatcher(templates, min_match, max_gap, min_coverage)
    scan_col = apply_text_udf(
        matcher.scan, f"n_words long, score double, spans array<struct<{SPAN_SCHEMA}>>"
    )
    scanned_df = documents.select("doc_id", scan_col.alias("scan")).select(
        "doc_id", "scan.*"
    )
    return scanned_df.withColumn("labels", distinct_labels(F.col("spans")))
