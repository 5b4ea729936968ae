"""FracMinHash document fingerprints: all shingle hashes in a fixed fraction of the hash range.

Sketch size grows with the text, and whether a shingle is sampled depends only on its hash. The
sketch of a union is therefore the union of the sketches, and, unlike with fixed-size sketches, a
short text can be compared with a very long one (Irber et al., 2022).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.llm.columns import apply_text_udf
from gistmill.llm.kernels.hashing import scaled_sketch
from gistmill.operators.joins import Lookup
from gistmill.validation import require_at_least

SCALE = 4
SHINGLE_WORDS = 5


def _max_hash(scale: int) -> int:
    require_at_least(1, scale=scale)
    return (2**63 - 1) // scale


def sketch(
    text_col: str = "text", scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build a ``(digest, hashes)`` sketch that samples one in ``scale`` distinct shingles.

    Shingles are lowercased word n-grams. A text shorter than ``shingle_words``, including a null or
    empty one, is a single shingle. ``hashes`` is sorted in ascending order and may be empty for a
    short text. ``digest`` is a hash of the full text.
    """
    require_at_least(1, shingle_words=shingle_words)
    sample_hashes = partial(scaled_sketch, width=shingle_words, limit=_max_hash(scale))
    return F.struct(
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"),
        apply_text_udf(sample_hashes, "array<long>", text_col).alias("hashes"),
    )


def fingerprint_documents(
    documents_df: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, sketch)`` for each row without a shuffle. Equal texts have equal sketches.

    Null text is treated as empty. Rows are processed independently, so null and duplicate ids are
    preserved.
    """
    return documents_df.select(
        "doc_id", sketch("text", scale, shingle_words).alias("sketch")
    )


def serialize_sketch(sketch_col: Column) -> Column:
    """Serialize a sketch as 16 hex digits for the digest, a colon, and 16 hex digits per hash."""

    def to_hex(value: Column) -> Column:
        return F.lpad(F.hex(value), 16, "0")

    hex_hashes = F.array_join(F.transform(sketch_col["hashes"], to_hex), "")
    return F.lower(F.concat_ws(":", to_hex(sketch_col["digest"]), hex_hashes))


def _overlap_ratio(left: Column, right: Column, denominator_hashes: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    exact_match = (left["digest"] == right["digest"]).cast("double")
    return F.coalesce(
        F.try_divide(intersection_size, F.size(denominator_hashes)), exact_match
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    If ``query`` has no hashes, returns 1 for identical texts and 0 otherwise.
    """
    return _overlap_ratio(query, reference, query["hashes"])


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two sketches.

    If neither has any hashes, returns 1 for identical texts and 0 otherwise.
    """
    return _overlap_ratio(left, right, F.array_union(left["hashes"], right["hashes"]))


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    keep: Sequence[str] = ("doc_id",),
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the texts in ``other_cols``.

    Returns the ``keep`` columns and the serialized ``fingerprint`` of ``text``. Each column in
    ``other_cols`` becomes a struct of its own ``fingerprint``, the ``containment`` of ``text`` in
    it, and their ``resemblance``. Null text is treated as empty. Rows are compared independently.
    """
    sketch_cols = (
        sketch(name, scale, shingle_words).alias(name) for name in ("text", *other_cols)
    )
    text_sketch = F.col("text")

    def build_comparison(name: str) -> Column:
        return F.struct(
            serialize_sketch(F.col(name)).alias("fingerprint"),
            containment(text_sketch, F.col(name)).alias("containment"),
            resemblance(text_sketch, F.col(name)).alias("resemblance"),
        ).alias(name)

    sketches_df = df.select(*keep, *sketch_cols)
    return sketches_df.select(
        *keep,
        serialize_sketch(text_sketch).alias("fingerprint"),
        *map(build_comparison, other_cols)
    )


def rescale(sketch_col: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` for comparison with sketches of that scale."""
    return sketch_col.withField(
        "hashes",
        F.filter(sketch_col["hashes"], lambda value: value <= _max_hash(scale)),
    )


def merge_sketches(sketches_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Union the sketches in each group, returning distinct rows of ``group_cols`` and ``hash``.

    A merged sketch grows with its group, so it is kept as one row per hash. Null keys form a group.
    """
    return sketches_df.select(
        *group_cols, F.explode("sketch.hashes").alias("hash")
    ).distinct()


def containment_in(sketches_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Estimate each document's containment in a merged sketch, as ``(doc_id, containment)``.

    Rows with the same id count as one document. Containment is null for documents without hashes.
    """
    hash_lookup = Lookup.compute(
        merged_df.select("hash", F.lit(1).alias("found")).distinct(), "hash"
    )
    hashes_df = sketches_df.select(
        "doc_id", F.explode_outer("sketch.hashes").alias("hash")
    )
    match_ratio = F.try_divide(F.count("found"), F.count("hash"))
    return (
        hash_lookup.attach(hashes_df, "left", "doc_id")
        .groupBy("doc_id")
        .agg(match_ratio.alias("containment"))
    )
