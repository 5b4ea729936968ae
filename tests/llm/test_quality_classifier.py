import math
import zlib
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gistmill.llm import quality_classifier, queries
from gistmill.llm.kernels.boosting import fit_forest
from gistmill.llm.kernels.text_statistics import FEATURES, describe
from gistmill.llm.quality_classifier import (
    BoostingSettings,
    classify_quality,
    drop_low_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
)
from gistmill.llm.tables import is_held_out, scan
from tests.comparing import assert_rows, collect_rows
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    make_documents_df,
    make_corrupted_text,
    no_documents,
    odd_documents,
    prose,
)


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def mixed(spark):
    return make_documents_df(
        spark, [prose(n) if n % 4 else make_corrupted_text(n) for n in range(400)]
    )


@pytest.fixture(scope="module")
def first_half(spark):
    return labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])


@pytest.fixture(scope="module")
def model(mixed, first_half):
    return fit_quality_model(mixed, first_half)


def test_forest_learns_feature_interaction_and_predictions_match_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    targets = (samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)
    forest = fit_forest(
        samples[:2000], targets[:2000].astype(float), **asdict(BoostingSettings())
    )
    assert np.mean((forest.predict(samples[2000:]) > 0.5) == targets[2000:]) > 0.97

    for sample, score in zip(samples[:20], forest.predict(samples[:20])):
        margin = forest.bias
        trees = zip(forest.feature, forest.threshold, forest.leaf_value)
        for features, thresholds, leaves in trees:
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_computes_features_for_short_text():
    features = dict(zip(FEATURES, describe("AB AB #1.\n\nAB AB #1."), strict=True))
    expected = {
        "mean_word_length": 14 / 6,
        "distinct_word_share": 2 / 6,
        "top_word_share": 4 / 6,
        "stutter_share": 2 / 6,
        "distinct_pair_share": 3 / 5,
        "repeated_line_share": 1 / 2,
        "upper_share": 8 / 20,
        "symbol_share": 2 / 20,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_drops_unlabelled_corrupted_text_and_keeps_prose(mixed, model):
    filtered_df = drop_low_quality(mixed, model).select("doc_id")
    assert_rows(filtered_df, [(n,) for n in range(400) if n % 4])


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = queries.quality_scores(spark, sample_dir).collect()
    labels_df = scan(spark, sample_dir, "labels")
    held_out_labels = {
        row.doc_id: row.quality for row in labels_df.filter(is_held_out()).collect()
    }
    correct = [
        row.predicted == held_out_labels[row.doc_id]
        for row in scores
        if row.doc_id in held_out_labels
    ]
    assert len(correct) > 50 and np.mean(correct) > 0.97
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scan(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    mixed, first_half, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier, "fit_forest", lambda samples, *_, **__: samples
    )
    baseline = fit_quality_model(mixed, first_half, max_rows=20)
    repartitioned = fit_quality_model(
        mixed.union(mixed).repartition(5), first_half, max_rows=20
    )
    assert len(baseline) == 20 and (baseline == repartitioned).all()


def test_model_save_and_load_preserves_scores(spark, mixed, model, tmp_path):
    save_quality_model(spark, model, str(tmp_path / "model.json"))
    loaded = load_quality_model(spark, str(tmp_path / "model.json"))
    assert_rows(
        classify_quality(mixed, loaded), collect_rows(classify_quality(mixed, model))
    )


def test_scoring_handles_edge_case_documents_and_labels(spark):
    docs = odd_documents(spark)
    labels_df = labels(
        spark, [(1, 0), (4, None), (5, 1), (5, 0), (6, 1), (7, 9), (None, 1), (99, 1)]
    )
    edge_case_model = fit_quality_model(docs, labels_df, BoostingSettings(min_leaf=1))
    scored = collect_rows(classify_quality(docs, edge_case_model))
    assert [row[0] for row in scored] == EDGE_CASE_IDS and all(
        0 < row[1] < 1 for row in scored
    )
    assert scored[0][1] == scored[1][1] < 0.3 and scored[4][1] == pytest.approx(
        0.5, abs=0.02
    )
    assert collect_rows(
        drop_low_quality(docs, edge_case_model, min_score=0)
    ) == collect_rows(docs)


def test_scores_default_to_one_half_without_training_data(spark, mixed, first_half):
    empty_model = fit_quality_model(no_documents(spark), first_half)
    assert {
        row[1:] for row in collect_rows(classify_quality(mixed, empty_model, 0.5))
    } == {(0.5, 1)}
    assert collect_rows(classify_quality(no_documents(spark), empty_model)) == []
