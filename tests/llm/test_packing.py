from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gistmill.llm import queries
from gistmill.llm.kernels.variable_bins import SEQUENCES_PER_SHARD, pack_bins
from gistmill.llm.packing import SEQUENCE_LENGTHS, pack_documents, pack_lengths
from tests.comparing import assert_rows, collect_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_IDS, EDGE_CASE_TEXTS, no_documents, odd_documents

COSTS = {4: 6, 8: 9, 16: 20}


def make_lengths_df(spark, rows):
    return make_df(spark, "doc_id bigint, n_tokens bigint", rows)


def check_layout(chunks, capacities) -> dict[int, tuple[int, int]]:
    """Assert that chunks are contiguous and each sequence uses the smallest capacity that fits.

    Returns the token count and capacity of each sequence, keyed by sequence ID.
    """
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    usage = {}
    for sequence_id, sequence_chunks in sequences.items():
        n_tokens = 0
        for chunk in sequence_chunks:
            assert chunk.offset == n_tokens
            n_tokens += chunk.n_tokens
        assert {chunk.capacity for chunk in sequence_chunks} == {
            min(c for c in capacities if c >= n_tokens)
        }
        usage[sequence_id] = n_tokens, sequence_chunks[0].capacity
    return usage


def tokens_by_document(chunks) -> Counter:
    totals = Counter()
    for chunk in chunks:
        totals[chunk.doc_id] += chunk.n_tokens
    return totals


def test_opens_cheapest_bin_per_token_and_uses_best_fit():
    # Item 10 opens a bin of size 16, which also fits the first 5. The second 5 opens a bin of
    # size 8, and the best fit for the first 1 is the bin holding 10 + 5.
    assert pack_bins([10, 5, 5, 1, 1], COSTS) == (
        [0, 0, 1, 0, 1],
        [0, 10, 0, 15, 5],
        [16, 8],
    )


def test_opens_larger_bin_when_remaining_items_can_fill_it():
    assert pack_bins([2] * 5, COSTS) == ([0, 0, 0, 0, 1], [0, 2, 4, 6, 0], [8, 4])


def test_bins_shrink_to_fit_contents():
    # The first item opens a bin of size 10, which is cheaper per token but can't fit both items.
    assert pack_bins([6, 6], {6: 9, 10: 10})[2] == [6, 6]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_bin_assignment_matches_linear_search(items):
    items.sort(reverse=True)
    free_space, expected = [], []
    for index, item in enumerate(items):
        if all(free < item for free in free_space):
            remaining_tokens = sum(items[index:])
            free_space.append(
                min(
                    (COSTS[s] / min(s, remaining_tokens), s) for s in COSTS if s >= item
                )[1]
            )
        expected.append(
            min((free, i) for i, free in enumerate(free_space) if free >= item)[1]
        )
        free_space[expected[-1]] -= item
    assert pack_bins(items, COSTS)[0] == expected


def test_splits_only_oversized_documents_and_skips_zero_or_null_lengths(spark):
    packed_df = pack_lengths(
        make_lengths_df(spark, [(1, 37), (2, 16), (3, 0), (4, None)]), COSTS
    )
    chunks_df = packed_df.select("doc_id", "token_start", "n_tokens", "capacity")
    assert_rows(
        chunks_df, [(1, 0, 16, 16), (1, 16, 16, 16), (1, 32, 5, 8), (2, 0, 16, 16)]
    )


def test_sharding_of_tied_lengths_is_independent_of_partitioning(spark):
    lengths_df = make_lengths_df(spark, [(n, 1 + n % 3) for n in range(500)])
    chunks = pack_lengths(lengths_df.coalesce(1), COSTS, 50).collect()
    check_layout(chunks, COSTS)
    assert_rows(pack_lengths(lengths_df.repartition(7), COSTS, 50), chunks)


def test_duplicate_rows_do_not_skew_shards(spark):
    chunks = pack_lengths(make_lengths_df(spark, [(1, 3)] * 1000), COSTS, 100).collect()
    shard_counts = Counter(chunk.sequence_id // SEQUENCES_PER_SHARD for chunk in chunks)
    assert shard_counts.total() == 1000 and max(shard_counts.values()) < 150


def test_full_table_packs_densely_into_multiple_sequence_lengths(
    spark, sample_dir, sample_texts, tokenizer
):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    encode = tokenizer.encoding.encode_ordinary
    assert tokens_by_document(chunks) == {
        i: len(encode(t)) + 1 for i, t in sample_texts.items()
    }
    token_counts, capacities = zip(*check_layout(chunks, SEQUENCE_LENGTHS).values())
    assert sum(token_counts) / sum(capacities) > 0.99 and len(set(capacities)) >= 3


def test_edge_case_documents_preserve_token_counts(spark, tokenizer):
    chunks = pack_documents(odd_documents(spark)).collect()
    check_layout(chunks, SEQUENCE_LENGTHS)
    expected = Counter()
    for doc_id, text in zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS):
        expected[doc_id] += tokenizer.document_length(text)
    assert tokens_by_document(chunks) == expected and expected[1] == expected[2] == 1


def test_empty_input_returns_no_sequences(spark):
    assert collect_rows(pack_documents(no_documents(spark))) == []


@pytest.mark.parametrize("costs", [{}, {0: 1}, {8: 0}])
def test_rejects_invalid_sizes_and_costs(spark, costs):
    with pytest.raises(ValueError):
        pack_lengths(make_lengths_df(spark, []), costs)
