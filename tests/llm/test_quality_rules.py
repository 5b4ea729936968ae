import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gistmill.llm import queries, queries_sql
from gistmill.llm.kernels.hashing import hash_words, split_words
from gistmill.llm.kernels.text_statistics import count_text
from gistmill.llm.quality_rules import apply_quality_rules, fit_ratio_model
from gistmill.llm.tables import is_held_out, scan
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_corrupted_text,
    no_documents,
    odd_documents,
    prose,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(
    st.lists(
        st.sampled_from(["a a a ", "a b ", *"é#<\n\n\r\t\x1c\x85\xa0😀"]), max_size=40
    )
)
def test_text_counts_match_reference_implementation(fragments):
    text = "".join(fragments)
    assert count_text(text, hash_words(split_words(text))) == plain_counts(text)


def test_log_ratio_matches_unhashed_ngram_reference(spark):
    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    trusted = ["a b " * 20, "b c"]
    raw = ["a b c", "x " * 20 + "y", "b a " * 3, "c"]
    trusted_counts, raw_counts = (
        Counter(g for text in texts for g in extract_ngrams(text))
        for texts in (trusted, raw)
    )

    def compute_log_ratio(ngram):
        expected_count = raw_counts[ngram] * trusted_counts.total() / raw_counts.total()
        is_significant = abs(trusted_counts[ngram] - expected_count) > 1.5 * math.sqrt(
            expected_count + 1
        )
        return is_significant * math.log(
            (trusted_counts[ngram] + 1) / (expected_count + 1)
        )

    expected = [
        sum(map(compute_log_ratio, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in raw
    ]
    assert expected[1] < expected[3] == 0 < expected[0]
    docs = make_documents_df(spark, raw)
    result_df = apply_quality_rules(
        docs, fit_ratio_model(make_documents_df(spark, trusted), docs)
    )
    assert_rows(
        result_df.select("doc_id", "log_ratio"), enumerate(expected), tolerance=1e-5
    )


def test_log_ratio_rejects_corrupted_text_that_passes_base_rules(spark):
    raw_df = make_documents_df(
        spark, [prose(n) if n % 5 else make_corrupted_text(n) for n in range(2000)]
    )
    model = fit_ratio_model(
        make_documents_df(spark, map(prose, range(5000, 7000))), raw_df
    )
    rows = apply_quality_rules(raw_df, model).collect()
    assert all(row.kept == (row.doc_id % 5 > 0) for row in rows)
    assert sum(not row.kept and not row.base_failed for row in rows) > 200


def test_thresholds_are_inclusive(spark):
    def make_distinct_words(n):
        return " ".join(f"w{i}" for i in range(n))

    repeated_ngram = " a b c d e" * 2
    docs = make_documents_df(
        spark,
        [
            make_distinct_words(9),
            make_distinct_words(10),
            make_distinct_words(39) + repeated_ngram,
            make_distinct_words(40) + repeated_ngram,
        ],
    )
    result_df = apply_quality_rules(docs, fit_ratio_model(docs, docs), min_log_ratio=0)
    expected = [(0, True, False), (1, False, True), (2, True, False), (3, False, True)]
    assert_rows(result_df.select("doc_id", "base_failed", "kept"), expected)


def test_full_table_matches_sql_and_held_out_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("kept", "log_ratio"), queries_sql.TEXT_COUNTS, sample_dir
    )
    labelled_df = result_df.join(
        scan(spark, sample_dir, "labels").filter(is_held_out()), "doc_id"
    )
    correct = [
        row.kept == row.quality
        for row in labelled_df.filter("NOT base_failed").collect()
    ]
    assert sum(correct) > 0.95 * len(correct) > 50


@pytest.mark.parametrize("trusted", [odd_documents, no_documents])
def test_rules_handle_edge_case_documents(spark, trusted):
    docs = odd_documents(spark)
    result_df = apply_quality_rules(docs, fit_ratio_model(trusted(spark), docs))
    counts = map(plain_counts, EDGE_CASE_TEXTS)
    assert_rows(
        result_df,
        [(i, *n, n[0] < 10, n[0] >= 10, 0.0) for i, n in zip(EDGE_CASE_IDS, counts)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = no_documents(spark)
    assert (
        collect_rows(apply_quality_rules(empty_df, fit_ratio_model(empty_df, empty_df)))
        == []
    )
