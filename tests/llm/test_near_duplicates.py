import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gistmill.functions.hashing import mix64
from gistmill.llm import duplicate_tiles, near_duplicates, queries
from gistmill.llm.kernels.darts import minhash_signature
from gistmill.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from gistmill.operators import joins
from tests.comparing import assert_rows, collect_rows
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    make_documents_df,
    no_documents,
    odd_documents,
    prose,
    replace_random_words,
)


def brute_force_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_classes(texts: dict[int, str]) -> list[tuple]:
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().encode().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    }

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        return 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap)

    classes = brute_force_components(
        texts, (pair for pair in candidate_pairs if is_near_duplicate(*pair))
    )
    return [
        (doc_id, class_id, doc_id != class_id) for doc_id, class_id in classes.items()
    ]


def make_near_duplicate_texts(n_texts: int) -> list[str]:
    """Generate shuffled chains of edited copies with similarities above and below the threshold."""
    rng = random.Random(5)
    texts = [prose(seed, 100) for seed in range(3)]
    while len(texts) < n_texts:
        texts.append(
            replace_random_words(rng.choice(texts), rng.randrange(4), len(texts))
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("n_elements, scale", [(2, 0.01), (3, 1), (50, 300), (3000, 1)])
def test_signature_agreement_approximates_weighted_jaccard(n_elements, scale):
    elements = mix64(np.arange(n_elements, dtype=np.uint64))
    weights_a, weights_b = scale * np.random.default_rng(1).exponential(
        size=(2, n_elements)
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    agreement = np.mean(
        minhash_signature(elements, weights_a, 4096)
        == minhash_signature(elements, weights_b, 4096)
    )
    assert agreement == pytest.approx(expected, abs=0.03)


def test_signatures_depend_on_total_weight_but_not_order():
    elements = mix64(np.arange(40, dtype=np.uint64))
    weights = np.arange(1, 41)
    baseline = minhash_signature(elements, weights, 2048)
    assert (minhash_signature(elements[::-1], weights[::-1], 2048) == baseline).all()
    assert np.mean(
        minhash_signature(elements, 4 * weights, 2048) == baseline
    ) == pytest.approx(0.25, abs=0.03)


def test_classes_use_inclusive_threshold_transitivity_and_shingle_counts(spark):
    words = [f"w{n}" for n in range(129)]
    # The first texts have 80, 100, 125 and 63 shingles; each is a prefix of the next longer text.
    texts = [" ".join(words[:n]) for n in (84, 104, 129, 67)]
    texts += [
        "a b c d e " * 10,
        "a b c d e " * 30,
        "Two  WORDS",
        "two\nwords",
        "words two",
    ]
    classes_df = near_duplicate_classes(make_documents_df(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_rows(classes_df, enumerate([0, 0, 0, 3, 4, 5, 6, 6, 8]))


def test_sample_table_matches_brute_force(spark, sample_dir, sample_texts):
    assert_rows(
        queries.duplicate_classes(spark, sample_dir), brute_force_classes(sample_texts)
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_finds_all_duplicates_with_small_blocks(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(duplicate_tiles, "_BLOCKS_PER_LIST", 3)
    texts = make_near_duplicate_texts(240)
    classes_df = near_duplicate_classes(
        make_documents_df(spark, texts), DuplicateSettings(block_bytes=5000)
    )
    assert_rows(classes_df, brute_force_classes(dict(enumerate(texts))))


@pytest.fixture
def seated(monkeypatch) -> list[int]:
    """Record the number of texts sent to each verification pass."""
    counts = []
    original_verify = near_duplicates._verified_links

    def count_and_verify(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    return counts


def test_large_near_duplicate_and_template_page_groups_scale_linearly(spark, seated):
    copies = [f"{prose(1)} page {n}" for n in range(2000)]
    # Pages form near-duplicate pairs. Pages from different pairs have a similarity of 0.73.
    pages = [f"{prose(2)} p{n // 2} {prose(10 + n // 2, 19)} v{n}" for n in range(2000)]
    settings = DuplicateSettings(block_bytes=100_000)
    classes_df = near_duplicate_classes(
        make_documents_df(spark, copies + pages), settings
    )
    expected = [(0, 2000), *((class_id, 2) for class_id in range(2000, 4000, 2))]
    assert_rows(classes_df.groupBy("class_id").count(), expected)
    assert seated[0] < 1.5 * 4000 and seated[1] == 0


def test_large_single_class_group_is_verified_in_one_pass(spark, seated):
    copies_df = make_documents_df(spark, [f"{prose(1)} page {n}" for n in range(1000)])
    classes_df = near_duplicate_classes(
        copies_df, DuplicateSettings(block_bytes=100_000)
    )
    assert_rows(classes_df.groupBy("class_id").count(), [(0, 1000)])
    assert len(seated) == 1 and 1000 < seated[0] < 1500


def test_assigns_classes_to_edge_case_rows(spark):
    classes = {2: 1, 3: 1, 6: 5}
    expected = [
        (doc_id, classes.get(doc_id, doc_id), doc_id in classes)
        for doc_id in EDGE_CASE_IDS
    ]
    assert_rows(near_duplicate_classes(odd_documents(spark)), expected)


def test_deduplication_keeps_one_row_per_class_with_all_columns(spark):
    docs_df = odd_documents(spark)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df, {row for row in collect_rows(docs_df) if row[0] not in (2, 3, 6)}
    )


def test_deduplication_does_not_shuffle_retained_texts(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [prose(1), prose(2), prose(1)])
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert_rows(deduped_df, [(0, prose(1)), (1, prose(2))])


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    expected = [(1, prose(1)), (3, prose(2)), (None, prose(1)), (None, prose(1))]
    rows = expected + [(1, prose(1)), (2, prose(1))] * 200
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"WindowGroupLimit .*Partial\n(?:(?!.*Exchange hash).*\n)*?.*Scan", plan
    )
    assert_rows(deduped_df, expected)


def test_empty_input_produces_no_rows(spark):
    assert collect_rows(drop_near_duplicates(no_documents(spark))) == []


def test_default_bands_have_low_false_negative_rate():
    assert DuplicateSettings().miss_probability < 1e-5
