import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gistmill.llm import queries
from gistmill.llm.kernels import tokens
from gistmill.llm.kernels.matrices import best_fit_decreasing
from gistmill.llm.token_matrices import (
    load_matrix,
    read_matrices,
    token_matrices,
    write_matrices,
)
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


def check_and_count_segments(matrices, seq_length, tokenizer) -> Counter:
    """Validate each matrix and count its ``(doc_id, token_start, ids)`` segments."""
    segments = Counter()
    for matrix in matrices:
        ids = load_matrix(matrix.input_ids)
        positions = load_matrix(matrix.position_ids)
        assert ids.shape == positions.shape == (matrix.n_sequences, seq_length)
        offsets = matrix.cu_seqlens
        assert offsets == sorted(set(offsets)) and set(
            range(0, ids.size + 1, seq_length)
        ) <= set(offsets)
        assert matrix.n_tokens == (ids != tokenizer.padding).sum()
        segment_metadata = zip(
            offsets[:-1], offsets[1:], matrix.doc_ids, matrix.token_starts, strict=True
        )
        for start, end, doc_id, token_start in segment_metadata:
            assert positions.ravel()[start:end].tolist() == list(range(end - start))
            segment = tuple(ids.ravel()[start:end].tolist())
            if token_start is None:
                assert set(segment) == {tokenizer.padding} and end % seq_length == 0
            else:
                segments[doc_id, token_start, segment] += 1
    return segments


def decode_segments(segments, tokenizer) -> dict:
    ids_by_doc = defaultdict(list)
    for doc_id, token_start, ids in sorted(segments, key=lambda segment: segment[1]):
        assert token_start == len(ids_by_doc[doc_id])
        ids_by_doc[doc_id] += ids
    assert all(
        ids.index(tokenizer.end_of_text) == len(ids) - 1 for ids in ids_by_doc.values()
    )
    return {doc_id: tokenizer.decode(ids) for doc_id, ids in ids_by_doc.items()}


def test_best_fit_prefers_tightest_bin_over_first_fit():
    assert best_fit_decreasing([1, 4, 5, 7], 10) == [[3], [2, 1, 0]]


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_free_space_matches_linear_search(case):
    capacity, items = case
    free_space = []
    for item in sorted(items, reverse=True):
        if all(free < item for free in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(free for free in free_space if free >= item))
        ] -= item
    bins = best_fit_decreasing(items, capacity)
    assert sorted(item for indices in bins for item in indices) == list(
        range(len(items))
    )
    assert sorted(
        capacity - sum(items[i] for i in indices) for indices in bins
    ) == sorted(free_space)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([" it's", "  é", " \n 12", " a \t", " 😀!", " b\n\n"]),
        max_size=40,
    )
)
def test_chunked_encoding_preserves_token_ids(tokenizer, fragments):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "STRETCH_CHARS", 16)
        text = "".join(fragments)
        assert tokenizer.encode(text) == tokenizer.encoding.encode_ordinary(text)


def test_full_table_round_trips_through_stored_matrices(
    spark, sample_dir, sample_texts, tokenizer
):
    matrices = queries.stored_token_matrices(spark, sample_dir).collect()
    segments = check_and_count_segments(matrices, 2048, tokenizer)
    assert (
        set(segments.values()) == {1}
        and decode_segments(segments, tokenizer) == sample_texts
    )
    assert all(token_start % 2048 == 0 for _, token_start, _ in segments)
    assert sum(m.n_tokens for m in matrices) > 0.99 * 2048 * sum(
        m.n_sequences for m in matrices
    )


def test_edge_case_documents_round_trip(spark, tokenizer):
    packed_df = token_matrices(odd_documents(spark), 100, 7, shard_bytes=50_000)
    segments = check_and_count_segments(packed_df.collect(), 100, tokenizer)
    assert decode_segments(segments, tokenizer) == dict(
        zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS)
    )
    assert all(
        n == EDGE_CASE_IDS.count(doc_id) for (doc_id, _, _), n in segments.items()
    )


def test_matrices_are_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [prose(n % 9, 10) for n in range(200)])
    single_partition_df, multi_partition_df = (
        token_matrices(docs.repartition(n), 64, 4, shard_bytes=2000) for n in (1, 7)
    )
    assert_rows(single_partition_df, collect_rows(multi_partition_df))


def test_duplicate_rows_do_not_skew_shards(spark, tokenizer):
    docs = make_df(spark, "doc_id bigint, text string", [(1, "same text")] * 1000)
    packed_df = token_matrices(docs, 64, shard_bytes=1000)
    shard_counts = [
        n / 3 for _, n in packed_df.groupBy("shard").sum("n_tokens").collect()
    ]
    assert (
        tokenizer.document_length("same text") == 3
        and sum(shard_counts) == 1000
        and max(shard_counts) < 150
    )


def test_empty_input_writes_empty_table(spark, tmp_path):
    write_matrices(token_matrices(no_documents(spark)), str(tmp_path / "out"))
    assert read_matrices(spark, str(tmp_path / "out")).count() == 0


def test_words_first_split_pattern_preserves_token_ids(tokenizer):
    standard_pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    text = "".join(
        random.Random(1).choices([*"''sdmt  \n1é!", "ll", "ve", "re"], k=10_000)
    )
    assert tokenizer.encode(text) == tokens.Tokenizer.load(
        pattern=standard_pattern
    ).encode(text)
