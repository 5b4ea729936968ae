"""Test that results are unchanged when each task that reads documents fails once and is retried."""

import pytest

from gistmill.llm.near_duplicates import drop_near_duplicates
from gistmill.llm.packing import pack_documents
from gistmill.llm.quality_rules import apply_quality_rules, fit_ratio_model
from gistmill.llm.token_matrices import token_matrices
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, prose, replace_random_words
from tests.test_recovery import fail_first_attempt


def judged(docs):
    return apply_quality_rules(
        docs, fit_ratio_model(docs.filter("doc_id % 10 = 0"), docs)
    )


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, pack_documents, token_matrices, judged]
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = make_documents_df(
        spark, [replace_random_words(prose(n % 20), n % 3, n) for n in range(60)]
    ).coalesce(1)
    docs = docs.union(docs)
    assert_rows(operator(fail_first_attempt(docs)), collect_rows(operator(docs)))
