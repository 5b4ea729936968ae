import hashlib
import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gistmill.llm import queries, randomness
from gistmill.llm.randomness import ENCODINGS
from gistmill.llm.secrets import KINDS, find_secrets, redact_secrets
from tests.comparing import assert_rows, executed_plan, collect_rows
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    make_documents_df,
    no_documents,
    odd_documents,
)

# All credentials in this file are fake test data.
KEY = "q7Zp0Xk2Lw9VbN4sTc8HjR1mYf6GdA3u"
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "passwd",
        "AKIA",
        "ABCD2345EFGH",
    ),
    *("0123456789abcdef", "deadbeef", "abc", "x.y", KEY, *"==::\"'  \né😀"),
]


def known_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def make_fuzz_texts() -> list[str]:
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(80))) for _ in range(600)]
    return [
        *texts,
        "token: token : abcdefgh",
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "a" * 23,
    ]


def spans_by_text(spark, texts) -> list[list]:
    return [
        row.spans
        for row in find_secrets(make_documents_df(spark, texts))
        .sort("doc_id")
        .collect()
    ]


def test_known_secret_patterns_match_regex_reference(spark):
    texts = make_fuzz_texts()
    detected_spans = spans_by_text(spark, texts)
    assert {span.kind for spans in detected_spans for span in spans} == set(KINDS)
    for text, spans in zip(texts, detected_spans):
        assert [span[:3] for span in spans if span.kind != "random"] == known_spans(
            text
        )
        assert spans == sorted(
            spans, key=lambda span: (span.start, KINDS.index(span.kind))
        )


def test_redaction_replaces_exactly_the_detected_values(spark):
    texts, expected = make_fuzz_texts(), []
    for text, spans in zip(texts, spans_by_text(spark, texts)):
        secret_positions = {
            pos for span in spans for pos in range(span.value_start, span.end)
        }
        masked = "".join(
            "\0" if pos in secret_positions else c for pos, c in enumerate(text)
        )
        expected.append(re.sub("\0+", "[SECRET]", masked))
    assert_rows(redact_secrets(make_documents_df(spark, texts)), enumerate(expected))


def test_randomness_statistics_match_reference_formulas(spark):
    token = "00112233ffffa9c1e07b"
    values = [(int(c, 16) - 7.5) / math.sqrt(255 / 12) for c in token]
    chi2 = sum((token.count(c) - 1.25) ** 2 / 1.25 for c in "0123456789abcdef")
    n_runs = 1 + sum((a > 0) != (b > 0) for a, b in zip(values, values[1:]))
    expected = (
        (12 - 12.5) ** 2 / 12.5 + (2 - 2.5) ** 2 / 2.5 + (6 - 5) ** 2 / 5,
        ((chi2 / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135),
        (n_runs - 10.5) / math.sqrt(19 / 4),
        sum(a * b for a, b in zip(values, values[1:])) / math.sqrt(19),
    )
    text = F.col("text")
    encoding = randomness.infer_encoding(text)
    centred = randomness.centred_values(text, encoding)
    stats_df = make_documents_df(spark, [token]).select(
        randomness.char_class_uniformity(text, encoding).alias("pools"),
        randomness.symbol_uniformity(text, encoding).alias("symbols"),
        randomness.runs_score(centred).alias("runs"),
        randomness.serial_score(centred).alias("serial"),
    )
    assert_rows(stats_df, [expected])


def test_normal_cdf_is_accurate_in_both_tails(spark):
    z_scores = [-6.0, -2.0, 0.0, 1.0, 6.0]
    df = make_df(spark, "n int, z double", enumerate(z_scores))
    expected = enumerate(map(statistics.NormalDist().cdf, z_scores))
    assert_rows(
        df.select("n", randomness.normal_cdf(F.col("z"))), expected, tolerance=0.004
    )


def test_benjamini_hochberg_cutoff_is_largest_p_value_below_its_threshold(spark):
    p_values = [[0.04], [0.04, 0.9], [0.9, 0.036, 0.03, 0.02], []]
    df = make_df(spark, "n int, p array<double>", enumerate(p_values))
    cutoffs_df = df.select("n", randomness.benjamini_hochberg_cutoff(F.col("p"), 0.05))
    assert_rows(cutoffs_df, enumerate([0.04, None, 0.036, None]))


@pytest.mark.parametrize("length, recall", [(20, 0.88), (40, 0.99)])
def test_detects_random_keys_in_every_encoding(spark, length, recall):
    rng = random.Random(length)
    keys = [
        (enc.name, "".join(rng.choices(enc.alphabet, k=length)))
        for enc in ENCODINGS * 100
    ]
    detected_spans = spans_by_text(spark, [f"é {key} ." for _, key in keys])
    detected_spans = [
        [span for span in spans if span.kind == "random"] for spans in detected_spans
    ]
    assert {(span.start, span.end) for spans in detected_spans for span in spans} == {
        (2, 2 + length)
    }
    assert sum(map(len, detected_spans)) >= recall * len(keys)
    confusion_matrix = Counter(
        (key[0], span.encoding)
        for key, spans in zip(keys, detected_spans)
        for span in spans
    )
    assert all(confusion_matrix[enc.name, enc.name] >= 30 for enc in ENCODINGS)


def test_no_false_positives_on_words_identifiers_paths_or_patterns(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft antidisestablishmentarianism",
        "AbstractSingletonProxyFactoryBean2 MAX_RECORDS_PER_BATCH_V2",
        "usr/local/lib/python3/site-packages state-of-the-art-in-2024",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "aB3aB3aB3aB3aB3aB3aB3aB3 ------------------------ 83920174650918273645",
    ]
    assert spans_by_text(spark, texts) == [[]] * len(texts)


def test_redacts_every_secret_in_text_with_many_matches(spark):
    text = "é token='abcdefg'\n" * 20_000
    assert (
        redact_secrets(make_documents_df(spark, [text])).first().text
        == "é token='[SECRET]'\n" * 20_000
    )


def test_full_table_secret_report_matches_reference(spark, sample_dir, sample_texts):
    rows = queries.secret_report(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any("random" in row.spans for row in rows)
    for row in rows:
        spans = known_spans(sample_texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = tuple(sum(span[0] == kind for span in spans) for kind in KINDS[:3])
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)


def test_plans_have_no_python_udfs_or_shuffles(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for result_df in (find_secrets(docs), redact_secrets(docs)):
        assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(result_df))


def test_edge_case_documents_pass_through_unchanged(spark):
    docs = odd_documents(spark)
    assert_rows(find_secrets(docs), [(doc_id, []) for doc_id in EDGE_CASE_IDS])
    assert_rows(redact_secrets(docs), collect_rows(docs))
    assert collect_rows(find_secrets(no_documents(spark))) == []
