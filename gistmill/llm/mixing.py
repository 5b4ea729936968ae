"""Sample a corpus to match target token shares across several dimensions at once."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.llm.columns import deterministic_uniform, apply_text_udf
from gistmill.llm.kernels.text_statistics import dominant_word
from gistmill.operators.joins import Lookup, unique_column_name
from gistmill.sources.scratch import materialize, materialize_with_aggregates
from gistmill.validation import require_above, require_at_least

# Contingency tables within these limits are raked on the driver; larger ones are raked in Spark.
MAX_CELLS = 2**21
MAX_CELL_BYTES = 2**28
MAX_ITERATIONS = 2000
TOLERANCE = 1e-9
MARGIN_SCHEMA = (
    "value string, available double, goal double, expected double, log_factor double"
)


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to each value's token count raised to ``exponent``.

    An exponent of 1 preserves the corpus distribution and 0 makes it uniform. Every value gets its
    own target.
    """

    exponent: float = 0.5


Target = Mapping[str | None, float] | TemperedTarget


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors. A document's probability is the product of its factors, capped at 1.

    Each dimension's margin has one ``MARGIN_SCHEMA`` row for every value that has tokens.
    """

    margins: dict[str, Lookup]

    @property
    def gap(self) -> float:
        """The largest deviation from a goal, relative to the budget; above 0 if targets conflict."""
        error = F.max(F.abs(F.col("expected") - F.col("goal"))) / F.greatest(
            F.sum("goal"), F.lit(1)
        )
        return max(
            margin.rows.agg(error).first()[0] or 0.0 for margin in self.margins.values()
        )

    def weigh(
        self,
        documents: DataFrame,
        columns: Mapping[str, Column] | None = None,
        name: str = "probability",
    ) -> DataFrame:
        """Add a column with each row's sampling probability.

        ``columns`` supplies expressions for dimensions missing from the input. A value that had no
        tokens during fitting gets probability 0.
        """
        value_col, factor_col, log_rate_col = (
            unique_column_name(documents, f"_{name}_{i}") for i in range(3)
        )
        df = documents.withColumn(log_rate_col, F.lit(0.0))
        for dimension, margin in self.margins.items():
            dimension_value = (
                (columns or {}).get(dimension, F.col(dimension)).cast("string")
            )
            factors = margin.only("log_factor").renamed(
                value=value_col, log_factor=factor_col
            )
            df = factors.attach(
                df.withColumn(value_col, dimension_value), "left", spread_by="doc_id"
            )
            df = df.withColumn(
                log_rate_col,
                F.col(log_rate_col) + F.coalesce(factor_col, F.lit(-math.inf)),
            )
            df = df.drop(value_col, factor_col)
        return df.withColumn(name, _sampling_probability(log_rate_col)).drop(
            log_rate_col
        )


def keyword_topic(n_topics: int = 8, min_word_bytes: int = 6) -> Column:
    """Derive a fallback topic from the hash bucket of a document's most frequent long word.

    No model is required, and texts with the same dominant word share a topic. The topic is null if
    the text has no such word.
    """
    word_hash = apply_text_udf(partial(dominant_word, min_bytes=min_word_bytes), "long")
    return F.concat(F.lit("topic"), F.pmod(word_hash, F.lit(n_topics)).cast("string"))


def _sampling_probability(log_rate_col: str) -> Column:
    return F.exp(F.least(log_rate_col, F.lit(0.0)))


def _validate_target(target: Target) -> Target:
    """Validate any explicit weights and return the target with non-null keys cast to strings."""
    if isinstance(target, TemperedTarget):
        return target
    require_at_least(0, weight=min(target.values(), default=0))
    require_above(0, weights=sum(target.values()))
    return {
        value if value is None else str(value): float(weight)
        for value, weight in target.items()
    }


def _target_shares(
    target: Target, values: pa.Array, available: np.ndarray
) -> np.ndarray:
    if isinstance(target, TemperedTarget):
        return available**target.exponent
    return np.array([target.get(value, 0.0) for value in values.to_pylist()])


def _allocate_budget(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by share, capping at available tokens and redistributing the excess."""
    exhausted = np.zeros(len(shares), bool)
    while True:
        uncapped_shares = np.where(exhausted, 0, shares)
        tokens_per_share = (budget - available[exhausted].sum()) / (
            uncapped_shares.sum() or 1
        )
        goals = np.where(exhausted, available, tokens_per_share * uncapped_shares)
        if (goals <= available).all():
            return goals
        exhausted |= goals > available


def rake(
    value_indices: np.ndarray, tokens: np.ndarray, goals: list[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Run iterative proportional fitting, capping each cell at its available tokens.

    ``value_indices`` has one row per dimension holding each cell's value index. Dimensions are
    scaled to their ``goals`` in turn until convergence. Returns the log factors and expected token
    counts per value. Factors are kept in log space because conflicting goals could overflow them.

    Shortfalls are allocated only to cells below their cap. Otherwise, a value that must be kept in
    full would converge very slowly.
    """
    log_factors = [np.zeros(len(goal)) for goal in goals]
    sampled = tokens
    for _ in range(MAX_ITERATIONS):
        previous = sampled
        for log_factor, indices, goal in zip(log_factors, value_indices, goals):
            expected = np.bincount(indices, sampled, len(goal))
            is_active = (goal > 0) & (expected > 0)
            uncapped = np.bincount(indices, sampled * (sampled < tokens), len(goal))
            scalable = np.where((goal > expected) & (uncapped > 0), uncapped, expected)
            log_factor[is_active] += np.log(
                (goal - (expected - scalable))[is_active]
            ) - np.log(scalable[is_active])
            log_factor[~is_active] = -np.inf
            sampled = tokens * np.exp(
                np.minimum(
                    sum(logs[idx] for logs, idx in zip(log_factors, value_indices)), 0
                )
            )
        if np.abs(sampled - previous).sum() <= TOLERANCE * sampled.sum():
            break
    return log_factors, [
        np.bincount(indices, sampled, len(goal))
        for indices, goal in zip(value_indices, goals)
    ]


def _fit_in_memory(
    cells: DataFrame, targets: Mapping[str, Target], share: float
) -> list[Lookup]:
    table = cells.toArrow().sort_by([(key, "ascending") for key in targets])
    encoded = [
        table[key].combine_chunks().dictionary_encode("encode") for key in targets
    ]
    values = [column.dictionary for column in encoded]
    value_indices = np.array([column.indices.to_numpy() for column in encoded])
    tokens = table["n"].to_numpy()

    available = [np.bincount(indices, tokens) for indices in value_indices]
    goals = [
        _allocate_budget(
            _target_shares(target, dim_values, dim_tokens),
            dim_tokens,
            share * tokens.sum(),
        )
        for target, dim_values, dim_tokens in zip(targets.values(), values, available)
    ]
    log_factors, expected = rake(value_indices, tokens, goals)
    names = ["value", "available", "goal", "expected", "log_factor"]
    return [
        Lookup.compute(
            cells.sparkSession.createDataFrame(pa.table(arrays, names), MARGIN_SCHEMA),
            "value",
        )
        for arrays in map(list, zip(values, available, goals, expected, log_factors))
    ]


def _allocate_budget_distributed(
    cells: DataFrame, key: str, target: Target, budget: float
) -> Lookup:
    """Distributed version of ``_allocate_budget``. Returns a margin with all factors set to 1."""
    available = F.col("available")
    share = F.col("share")
    totals = cells.groupBy(F.col(key).alias("value")).agg(F.sum("n").alias("available"))
    if isinstance(target, TemperedTarget):
        totals = totals.withColumn("share", available**target.exponent)
    else:
        weights = cells.sparkSession.createDataFrame(
            target.items(), "value string, share double"
        )
        totals = (
            Lookup.compute(weights, "value")
            .attach(totals, "left", None)
            .fillna(0, "share")
        )
    totals = materialize(totals)

    scale = 0.0
    while True:
        is_uncapped = share * scale <= available
        sums = F.sum(F.when(~is_uncapped, available)), F.sum(F.when(is_uncapped, share))
        capped_tokens, uncapped_shares = totals.agg(*sums).first()
        next_scale = (
            (budget - (capped_tokens or 0)) / uncapped_shares
            if uncapped_shares
            else scale
        )
        if next_scale <= scale:
            goal = F.least(available, share * scale)
            log_factor = F.lit(0.0)
            return Lookup.compute(
                totals.withColumns({"goal": goal, "log_factor": log_factor}), "value"
            )
        scale = next_scale


def _drop_size_estimate(df: DataFrame) -> DataFrame:
    """Discard a checkpoint's size estimate, whose digit count would double with each later join."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _fit_distributed(
    cells: DataFrame, targets: Mapping[str, Target], share: float
) -> list[Lookup]:
    """Distributed version of ``rake`` for any number of cells and values. Collects only totals."""
    budget = share * cells.agg(F.sum("n")).first()[0]
    margins = {
        key: _allocate_budget_distributed(cells, key, target, budget)
        for key, target in targets.items()
    }
    cells = cells.withColumns({"log_rate": F.lit(0.0), "cell": F.xxhash64(*targets)})

    sampled = F.col("n") * _sampling_probability("log_rate")
    goal = F.col("goal")
    expected = F.col("expected")
    uncapped = F.col("free")
    scalable = F.when((goal > expected) & (uncapped > 0), uncapped).otherwise(expected)
    step = F.when(
        (goal > 0) & (expected > 0),
        F.log(goal - (expected - scalable)) - F.log(scalable),
    )
    step = step.otherwise(-math.inf)

    def compute_margin(df: DataFrame, key: str) -> DataFrame:
        sums = df.groupBy(F.col(key).alias("value")).agg(
            F.sum(sampled).alias("expected"),
            F.sum(F.when(sampled < F.col("n"), sampled)).alias("free"),
        )
        joined = (
            margins[key]
            .only("available", "goal", "log_factor")
            .attach(sums, spread_by=None)
        )
        return joined.select(
            "value", "available", "goal", "expected", "log_factor", "free"
        )

    for _ in range(MAX_ITERATIONS):
        cells = cells.withColumn("before", sampled)
        for key in targets:
            updates = {"step": step, "log_factor": F.col("log_factor") + step}
            margins[key] = Lookup.compute(
                compute_margin(cells, key).withColumns(updates), "value"
            )
            cells = (
                margins[key]
                .only("step")
                .renamed(value=key)
                .attach(cells, spread_by="cell")
            )
            cells, (delta, total) = materialize_with_aggregates(
                cells.withColumn("log_rate", F.col("log_rate") + F.col("step")).drop(
                    "step"
                ),
                F.sum(F.abs(sampled - F.col("before"))),
                F.sum(sampled),
            )
            cells = _drop_size_estimate(cells)
        if delta <= TOLERANCE * total:
            break
    return [
        Lookup.compute(compute_margin(cells, key).drop("free"), "value")
        for key in targets
    ]


def fit_mixture(
    documents: DataFrame, targets: Mapping[str, Target], keep_share: float
) -> Mixture:
    """Rake the documents' ``n_tokens`` to the targets, keeping ``keep_share`` of the tokens.

    ``targets`` maps each dimension's column to per-value weights or a ``TemperedTarget``. Null is
    treated as a regular value, and values missing from the weights get no tokens. Documents are
    never oversampled: a value with too few tokens is kept in full, and the remaining budget goes to
    the others. If the dimensions conflict, the last one is satisfied and ``Mixture.gap`` reports
    the deviation. Duplicate rows are each counted; a null or negative ``n_tokens`` counts as 0.

    Tokens are aggregated map-side per cell (a combination of dimension values) before any shuffle.
    Up to ``MAX_CELLS`` cells are raked in memory; larger tables use the same algorithm in Spark.
    """
    require_at_least(1, dimensions=len(targets))
    require_above(0, keep_share=keep_share)
    targets_by_key = {
        f"value_{n}": _validate_target(target)
        for n, target in enumerate(targets.values())
    }
    values = (
        F.col(name).cast("string").alias(key)
        for name, key in zip(targets, targets_by_key)
    )
    token_counts = documents.filter(F.col("n_tokens") > 0).select(*values, "n_tokens")
    token_sum = F.sum("n_tokens").cast("double").alias("n")
    cells = Lookup.compute(
        token_counts.groupBy(*targets_by_key).agg(token_sum), *targets_by_key
    )

    fits_in_memory = cells.n_rows <= MAX_CELLS and cells.n_bytes <= MAX_CELL_BYTES
    fit = _fit_in_memory if fits_in_memory else _fit_distributed
    return Mixture(dict(zip(targets, fit(cells.rows, targets_by_key, keep_share))))


def is_sampled(probability: Column, seed: int = 0) -> Column:
    """Return whether each row is sampled, based on a hash of its ``doc_id``.

    The sample is reproducible on any cluster, and raising the probability only adds rows. Rows with
    the same id, including null, use the same random value.
    """
    return deterministic_uniform(seed) < probability


def sample_mixture(
    documents: DataFrame,
    mixture: Mixture,
    columns: Mapping[str, Column] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents without replacement, preserving all columns.

    Documents are shuffled only when a dimension has too many values to broadcast.
    """
    probability_col = unique_column_name(documents, "_probability")
    weighted = mixture.weigh(documents, columns, probability_col)
    return weighted.filter(is_sampled(F.col(probability_col), seed)).drop(
        probability_col
    )
