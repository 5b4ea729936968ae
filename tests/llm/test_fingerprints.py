import pytest
from pyspark.sql import functions as F

from gistmill.llm.fingerprints import (
    serialize_sketch,
    compare_texts,
    containment_in,
    fingerprint_documents,
    merge_sketches,
    rescale,
)
from gistmill.llm.kernels.hashing import hash_shingles
from tests.comparing import assert_rows, collect_rows
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    no_documents,
    odd_documents,
    prose,
)


def compute_similarity_scores(spark, pairs, scale=4) -> list[tuple]:
    """Return the containment in both directions and the resemblance for each pair."""
    pairs_df = make_df(
        spark, "text string, other string", [*pairs, *map(reversed, pairs)]
    )
    scores = [
        row.other
        for row in compare_texts(pairs_df, ["other"], keep=(), scale=scale).collect()
    ]
    score_pairs = zip(scores, scores[len(pairs) :])
    return [
        (forward.containment, reverse.containment, forward.resemblance)
        for forward, reverse in score_pairs
    ]


def test_sketch_contains_all_hashes_below_threshold(spark):
    result_df = fingerprint_documents(odd_documents(spark)).select(
        "doc_id", "sketch.hashes"
    )
    expected = [
        sorted(
            {
                value >> 1
                for value in hash_shingles(text, 5).tolist()
                if value < 2**64 / 4
            }
        )
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_rows(result_df) == list(zip(EDGE_CASE_IDS, expected))
    assert max(map(len, expected)) == pytest.approx(60_000 / 4, rel=0.03)


def test_scores_are_exact_without_sampling(spark):
    pairs = [("a b c d e f", "B c d\ne f g h i")]
    assert compute_similarity_scores(spark, pairs, scale=1) == [(1 / 2, 1 / 4, 1 / 5)]


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    excerpt, unrelated = prose(1, 600), prose(2, 600)
    long_text = prose(3, 50_000) + excerpt + prose(4, 50_000)
    full_overlap, half_overlap, no_overlap = compute_similarity_scores(
        spark,
        [
            (excerpt, long_text),
            (excerpt + unrelated, long_text),
            (unrelated, long_text),
        ],
    )
    assert full_overlap[0] == 1 and full_overlap[1] == full_overlap[2] == pytest.approx(
        0.006, abs=0.002
    )
    assert half_overlap[0] == pytest.approx(0.5, abs=0.08) and no_overlap[0] == 0


def test_empty_sketches_match_only_for_identical_texts(spark):
    pairs = [("a", "a"), ("a", "b"), (None, "")]
    assert compute_similarity_scores(spark, pairs, scale=2**40) == [
        (1, 1, 1),
        (0, 0, 0),
        (1, 1, 1),
    ]


def test_rescaling_matches_sketching_at_larger_scale(spark):
    docs_df = make_documents_df(spark, [prose(1, 2000)])
    rescaled_df = fingerprint_documents(docs_df, 4).withColumn(
        "sketch", rescale(F.col("sketch"), 50)
    )
    assert_rows(rescaled_df, collect_rows(fingerprint_documents(docs_df, 50)))


def test_merged_sketch_is_union_of_member_hashes(spark):
    sketches_df = fingerprint_documents(
        make_documents_df(spark, [prose(1), prose(2), prose(2), prose(3)])
    )
    merged_df = merge_sketches(
        sketches_df.withColumn("shelf", F.col("doc_id") < 3), ["shelf"]
    )
    assert_rows(
        merged_df,
        {
            (i < 3, value)
            for i, sketch in collect_rows(sketches_df)
            for value in sketch["hashes"]
        },
    )

    query_df = fingerprint_documents(
        make_documents_df(spark, [prose(1), prose(2), prose(3), None])
    )
    result_df = containment_in(query_df, merged_df.filter("shelf"))
    assert_rows(result_df, enumerate([1.0, 1.0, 0.0, None]))


def test_serialized_fingerprints_are_equal_iff_texts_are_equal(spark):
    serialized = collect_rows(
        fingerprint_documents(odd_documents(spark)).select(
            serialize_sketch(F.col("sketch"))
        )
    )
    assert (
        len(set(serialized))
        == len(set(EDGE_CASE_TEXTS))
        == len(set(zip(serialized, EDGE_CASE_TEXTS)))
    )


def test_empty_input_produces_no_fingerprints(spark):
    empty_df = fingerprint_documents(no_documents(spark))
    assert (
        collect_rows(empty_df)
        == collect_rows(containment_in(empty_df, merge_sketches(empty_df)))
        == []
    )
