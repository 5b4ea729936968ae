import pytest

import corpus_pipeline
from gistmill.llm.tables import SCHEMAS, scan
from tests.comparing import assert_rows, collect_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_IDS, odd_documents
from tests.llm.test_near_duplicates import brute_force_classes
from tests.llm.test_packing import tokens_by_document
from tests.llm.test_secrets import known_spans


@pytest.fixture(scope="module")
def bare_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    folder = tmp_path_factory.mktemp("bare")
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, tmp_path, tokenizer
):
    packed_rows = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    tables = [scan(spark, sample_dir, "documents")]
    tables += [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    raw, filtered, deduped, redacted, mixed = (
        {row.doc_id: row for row in t.collect()} for t in tables
    )

    labels = scan(spark, sample_dir, "labels").collect()
    label_matches = [(row.doc_id in filtered) == row.quality for row in labels]
    assert filtered.items() < raw.items() and sum(label_matches) > 0.99 * len(
        label_matches
    )

    classes = brute_force_classes(
        {doc_id: row.text for doc_id, row in filtered.items()}
    )
    assert deduped.items() < filtered.items() and set(deduped) == {
        row[1] for row in classes
    }

    changed_ids = {doc_id for doc_id, row in deduped.items() if redacted[doc_id] != row}
    assert (
        changed_ids
        == {doc_id for doc_id, row in deduped.items() if known_spans(row.text)}
        != set()
    )
    assert all(
        row.n_chars == len(row.text) and not known_spans(row.text)
        for row in redacted.values()
    )

    assert mixed.items() < redacted.items() and len(mixed) / len(
        redacted
    ) == pytest.approx(0.6, abs=0.07)
    lengths = {
        doc_id: tokenizer.document_length(row.text) for doc_id, row in mixed.items()
    }
    assert tokens_by_document(packed_rows) == lengths


def test_stages_handle_edge_case_rows(spark, bare_dir):
    docs_df = odd_documents(spark)
    results = [stage(spark, docs_df, bare_dir) for _, stage in corpus_pipeline.STAGES]
    filtered_df, deduped_df, redacted_df, mixed_df, packed_df = results
    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == redacted_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert_rows(filtered_df, collect_rows(docs_df))
    assert_rows(
        deduped_df.select("doc_id"),
        {(doc_id,) for doc_id in EDGE_CASE_IDS} - {(2,), (3,), (6,)},
    )
    assert_rows(redacted_df.drop("n_chars"), collect_rows(docs_df.drop("n_chars")))
    assert set() < set(collect_rows(mixed_df)) <= set(collect_rows(docs_df))
    assert set(tokens_by_document(packed_df.collect())) == set(EDGE_CASE_IDS)


def test_empty_tables_produce_no_sequences(spark, bare_dir):
    assert corpus_pipeline.run(spark, bare_dir).collect() == []
