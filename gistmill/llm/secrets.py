"""Credential detection and redaction using only Spark's built-in functions, with no shuffle."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind
from gistmill.llm import randomness
from gistmill.llm.columns import text_or_empty
from gistmill.validation import require_above, require_at_least

# Known secret patterns: an assignment to a sensitive name, an access key id, a long hex string.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
LONG_HEX = "[0-9a-f]{24,}"
MIN_ASSIGNED_CHARS = 6

KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretSettings:
    """Thresholds for detecting secrets that match no known pattern.

    Candidates are runs of at least ``min_length`` base64 characters. ``false_discovery_rate``
    bounds the expected fraction of a document's detections that are ordinary text. ``min_effect``
    is that text's minimum deviation from randomness; see ``randomness.ordinary_p_value``.
    """

    min_length: int = 20
    false_discovery_rate: float = 0.05
    min_effect: float = 1.0

    def __post_init__(self) -> None:
        require_at_least(2, min_length=self.min_length)
        require_above(
            0,
            false_discovery_rate=self.false_discovery_rate,
            min_effect=self.min_effect,
        )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n) by doubling the stride on each pass."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(entries: Column) -> Column:
        powers = F.lit([2**n for n in range(31)])
        strides = F.filter(powers, lambda stride: stride < F.size(entries))
        return F.aggregate(strides, entries, apply_stride)

    return bind(values, scan)


def _matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, token)``, in code points."""

    def add_offsets(tokens: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
        lengths = F.zip_with(
            gaps, tokens, lambda gap, token: F.length(gap) + F.length(token)
        )
        matches = F.zip_with(
            _prefix_scan(lengths, lambda a, b: a + b),
            tokens,
            lambda end, token: F.struct(
                (end - F.length(token)).alias("start"),
                end.alias("end"),
                token.alias("token"),
            ),
        )
        return F.when(F.size(tokens) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _make_span(match: Column, kind: str, **details: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        details.get("value_start", match["start"]).alias("value_start"),
        F.lit(details.get("encoding")).cast("string").alias("encoding"),
        F.lit(details.get("p_value")).cast("double").alias("p_value"),
    )


def _known_pattern_spans(text: Column) -> Column:
    def to_assignment_span(match: Column) -> Column:
        length = F.length(F.regexp_extract(match["token"], ASSIGNMENT, 2))
        span = _make_span(match, "assign", value_start=match["end"] - length)
        return F.when(length >= MIN_ASSIGNED_CHARS, span)

    return F.concat(
        F.array_compact(F.transform(_matches(text, ASSIGNMENT), to_assignment_span)),
        F.transform(_matches(text, ACCESS_KEY), lambda m: _make_span(m, "access")),
        F.transform(_matches(text, LONG_HEX), lambda m: _make_span(m, "hex")),
    )


def _high_entropy_spans(text: Column, settings: SecretSettings) -> Column:
    def score_match(match: Column) -> Column:
        token = F.rtrim(match["token"], F.lit("="))

        def to_span(encoding: Column) -> Column:
            p_value = randomness.ordinary_p_value(token, encoding, settings.min_effect)
            span = _make_span(
                match, "random", encoding=encoding["name"], p_value=p_value
            )
            return F.when(encoding.isNotNull(), span)

        return F.when(
            ~token.rlike("^[0-9]+$"), bind(randomness.infer_encoding(token), to_span)
        )

    def filter_significant(candidates: Column) -> Column:
        cutoff = randomness.benjamini_hochberg_cutoff(
            candidates["p_value"], settings.false_discovery_rate
        )
        return bind(
            cutoff, lambda max_p: F.filter(candidates, lambda c: c["p_value"] <= max_p)
        )

    matches = _matches(text, f"[A-Za-z0-9+/_-]{{{settings.min_length},}}={{0,2}}")
    return bind(F.array_compact(F.transform(matches, score_match)), filter_significant)


def secret_spans(text: Column, settings: SecretSettings = SecretSettings()) -> Column:
    """Find the secrets in non-null text, as ``(kind, start, end, value_start, encoding, p_value)``.

    Spans are sorted by start, then in ``KINDS`` order, and spans of different kinds may overlap.
    Offsets are zero-based code points, and ends are exclusive. An assignment span starts at the
    variable name, and ``value_start`` is the offset of the secret itself. Known patterns are always
    reported. The ``random`` kind marks strings that the randomness tests classify as likely keys,
    and is the only kind that populates the last two fields. Digit-only strings and strings that
    match no single encoding aren't tested.
    """

    def compare_starts(left: Column, right: Column) -> Column:
        return left["start"] - right["start"]

    return F.array_sort(
        F.concat(_known_pattern_spans(text), _high_entropy_spans(text, settings)),
        compare_starts,
    )


def find_secrets(
    documents: DataFrame, settings: SecretSettings = SecretSettings()
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row; see ``secret_spans``.

    Null or empty text has no spans. Rows are scanned independently, so null and duplicate ids pass
    through.
    """
    return documents.select(
        "doc_id", secret_spans(text_or_empty(), settings).alias("spans")
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous range covered by the sorted ``spans`` with one placeholder."""

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def get_gap(max_end: Column, next_start: Column) -> Column:
            suffix = slice_text(max_end, F.size(characters))
            return F.when(next_start.isNull(), suffix).when(
                next_start > max_end, slice_text(max_end, next_start)
            )

        next_starts = F.slice(spans["start"], 2, F.size(spans))
        gaps = F.zip_with(_prefix_scan(spans["end"], F.greatest), next_starts, get_gap)
        return F.concat_ws(placeholder, slice_text(F.lit(0), spans[0]["start"]), gaps)

    return F.when(F.size(spans) > 0, bind(F.split(text, ""), redact)).otherwise(text)


def redact_secrets(
    documents: DataFrame,
    settings: SecretSettings = SecretSettings(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Only the value of an assignment is redacted. Overlapping or adjacent spans share one
    placeholder. Null text and text without secrets are unchanged.
    """
    value_spans = F.transform(
        secret_spans(text_or_empty(), settings),
        lambda span: F.struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    redacted = bind(
        F.array_sort(value_spans),
        lambda spans: _redact_spans(F.col("text"), spans, placeholder),
    )
    return documents.withColumn("text", redacted)
