"""Classify document quality using gradient-boosted trees over text statistics."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.columns import deterministic_uniform, apply_text_udf
from gistmill.llm.kernels.boosting import Forest, fit_forest, make_text_scorer
from gistmill.llm.kernels.text_statistics import FEATURES, describe
from gistmill.sources import files
from gistmill.sources.scratch import materialize_with_aggregates
from gistmill.validation import require_above, require_at_least

MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 50_000
_SAMPLE_SEED = -1


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters: ensemble size, learning rate and regularization."""

    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 128
    l2: float = 1.0
    min_leaf: int = 4

    def __post_init__(self) -> None:
        require_at_least(
            1, n_trees=self.n_trees, depth=self.depth, min_leaf=self.min_leaf
        )
        require_at_least(2, n_bins=self.n_bins)
        require_above(0, learning_rate=self.learning_rate, l2=self.l2)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train a classifier that predicts the binary ``quality`` in ``labels`` from the text alone.

    Training uses the features of at most ``max_rows`` labelled documents, selected by smallest id
    hash so that the model is deterministic. Labels that are null, are not 0 or 1, or match no
    document are ignored. Duplicate ids count once, with their lowest label. If there are no
    labelled documents, every text scores 0.5.
    """
    require_at_least(1, max_rows=max_rows)
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").alias("quality"))
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    valid_labels, (n_labels,) = materialize_with_aggregates(valid_labels, F.count("*"))
    # Downsample first so the rows sent to the global limit don't grow with the number of tasks.
    downsampled = valid_labels.filter(
        deterministic_uniform(_SAMPLE_SEED) * n_labels < 2 * max_rows + 100
    )
    training_labels = downsampled.orderBy(
        deterministic_uniform(_SAMPLE_SEED), "doc_id"
    ).limit(max_rows)

    texts = documents.select("doc_id", "text").join(
        F.broadcast(training_labels), "doc_id"
    )
    featurized = texts.select(
        "doc_id", "quality", apply_text_udf(describe, "array<float>").alias("x")
    )
    sample = (
        featurized.groupBy("doc_id", "quality").agg(F.min("x").alias("x")).toArrow()
    )
    sample = sample.sort_by("doc_id")
    features = (
        sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_forest(
        features, sample["quality"].to_numpy().astype(float), **asdict(settings)
    )


def quality_score(model: Forest) -> Column:
    """Return the probability that each row's ``text`` is high quality, treating null as empty."""
    return F.arrow_udf(make_text_scorer(model), "double").asNondeterministic()("text")


def classify_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, without a shuffle.

    ``predicted`` is 1 if the score is at least ``min_score``, otherwise 0. Rows are scored
    independently, so null and duplicate ids pass through.
    """
    scored = documents.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the documents that score at least ``min_score``, preserving all columns."""
    return documents.filter(quality_score(model) >= min_score)


def save_quality_model(spark: SparkSession, model: Forest, path: str) -> None:
    """Write a model to a new JSON file."""
    arrays = {name: np.asarray(value).tolist() for name, value in asdict(model).items()}
    files.write_marker(spark, path, {"features": FEATURES, **arrays})


def load_quality_model(spark: SparkSession, path: str) -> Forest:
    """Load a model written by ``save_quality_model``."""
    payload = files.read_marker(spark, path)
    if tuple(payload.pop("features")) != FEATURES:
        raise ValueError(f"the model in {path} was fitted on other features")
    return Forest(
        payload.pop("bias"),
        **{name: np.array(value) for name, value in payload.items()},
    )
