import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gistmill.llm import queries, queries_sql
from gistmill.llm.kernels.automaton import SuffixAutomaton
from gistmill.llm.kernels.license_matching import (
    LicenseMatcher,
    Template,
    license_words,
)
from gistmill.llm.license_templates import NOTICES, PHRASES, TEMPLATES
from gistmill.llm.licenses import scan_licenses
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    no_documents,
    odd_documents,
    prose,
)

MATCHER = LicenseMatcher(TEMPLATES, min_match=4, max_gap=12, min_coverage=0.7)


def plain_words(text: str) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def non_literal_labels(text: str) -> list[str]:
    return [label for label, is_literal, *_ in MATCHER.scan(text)[2] if not is_literal]


@given(
    st.lists(st.text("abc", min_size=1, max_size=10), max_size=4),
    st.text("abcd", max_size=20),
)
def test_automaton_matches_brute_force_search(templates, text):
    automaton = SuffixAutomaton(templates)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = {
            (template_idx, template_end): n
            for template_idx, template in enumerate(templates)
            for template_end in range(1, len(template) + 1)
            for n in range(1, min(template_end, end) + 1)
            if template[template_end - n : template_end] == text[end - n : end]
        }
        assert length == max(match_lengths.values(), default=0)
        assert automaton.places(state, length, 1) == match_lengths


@given(st.text())
def test_tokenization_matches_reference(text):
    assert [word.decode() for word in license_words(text)] == plain_words(text)


def test_finds_all_occurrences_of_literal_phrases():
    rng = random.Random(1)
    fragments = [
        "under the",
        "MIT",
        "license",
        "Apache",
        "version 2",
        "cc",
        "by-NC",
        "é",
        "4.0",
        "_",
    ]
    for _ in range(500):
        text = " ".join(rng.choices(fragments, k=200))
        words = plain_words(text)
        expected = [
            (phrase.label, start)
            for start in range(len(words))
            for phrase in PHRASES
            if words[start : start + len(phrase.text.split())] == phrase.text.split()
        ]
        assert [
            (span[0], span[2]) for span in MATCHER.scan(text)[2] if span[1]
        ] == expected


def test_distinguishes_similar_templates():
    for template in TEMPLATES[len(PHRASES) :]:
        assert non_literal_labels(f"{prose(1)} {template.text} {prose(2)}") == [
            template.label
        ]


def test_edited_notice_matches_as_single_span(spark):
    notice = NOTICES[0].text.replace(
        "any person", "EXAMPLE Ltd and\n * all its friends"
    )
    notice = notice.replace("merge, ", "").replace("furnished", "given")
    text = f"😀 é {prose(1)}/* {notice} */ {prose(2)}"
    (row,) = scan_licenses(make_documents_df(spark, [text])).collect()
    (span,) = row.spans
    n_words = len(plain_words(NOTICES[0].text))
    assert text[span.char_start : span.char_end] == notice.removesuffix(".")
    assert (span.template_start, span.template_end) == (0, n_words)
    assert (
        row.labels == ["mit"] and row.score == span.coverage == (n_words - 4) / n_words
    )


def test_swapped_or_distant_halves_do_not_match_template():
    words = plain_words(NOTICES[0].text)
    first_half = " ".join(words[:44])
    second_half = " ".join(words[44:])
    for text in (
        f"{second_half} {first_half}",
        f"{first_half} {prose(1, 13)} {second_half}",
    ):
        assert non_literal_labels(text) == [] and MATCHER.scan(text)[
            1
        ] == pytest.approx(0.5, abs=0.05)
    assert non_literal_labels(f"{first_half} {prose(1, 12)} {second_half}") == ["mit"]


def test_scans_long_text_without_truncation():
    text = "All rights reserved. " * 5000 + NOTICES[0].text
    assert non_literal_labels(text) == ["all-rights-reserved"] * 5000 + ["mit"]


def test_custom_templates_replace_defaults(spark):
    docs_df = make_documents_df(spark, ["For INTERNAL use. All rights reserved."])
    assert scan_licenses(
        docs_df, [Template("ours", "internal use")]
    ).first().labels == ["ours"]
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [Template("none", "...")])


def test_license_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.license_report(spark, sample_dir)
    base_df = report_df.drop("labels", "score", "spans")
    assert_matches_sql(base_df, queries_sql.LICENSE_PHRASES, sample_dir)
    rows = report_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert any("gpl-3" in row.labels for row in rows)


def test_edge_case_rows_have_no_license(spark):
    expected = [
        (i, len(plain_words(text)), 0.0, [], [])
        for i, text in zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS)
    ]
    assert_rows(scan_licenses(odd_documents(spark)), expected)
    assert collect_rows(scan_licenses(no_documents(spark))) == []
