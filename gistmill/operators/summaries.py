"""Build extractive summaries by selecting sentences by score.

All functions operate on the output of ``textrank.score_sentences``. Each row stores an article's
sentences and scores as parallel arrays, so selection needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind, elements_at, array_indices, token_count
from gistmill.operators.ranking import rounded
from gistmill.validation import require_at_least

SUMMARY_SIZE = 10
TOKEN_BUDGET = 100


def _scores_descending() -> Column:
    return F.sort_array(F.transform("scores", rounded), asc=False)


def _score_at(pos: Column) -> Column:
    return rounded(F.col("scores")[pos])


def top_k_positions(k: int = SUMMARY_SIZE) -> Column:
    """Return the positions of the top ``k`` sentences. Ties can yield more than ``k``."""
    require_at_least(1, k=k)
    min_top_score = F.array_min(F.slice(_scores_descending(), 1, k))
    return bind(
        min_top_score,
        lambda cutoff: F.filter(
            array_indices("scores"), lambda i: _score_at(i) >= cutoff
        ),
    )


def sentence_rank(pos: Column) -> Column:
    """Return the rank of the sentence at ``pos``: 1 plus the number of higher-scoring sentences."""
    return bind(
        _score_at(pos),
        lambda score: 1 + F.size(F.filter("scores", lambda s: rounded(s) > score)),
    )


def sentence_scores(scored: DataFrame) -> DataFrame:
    """Explode scores into one row per sentence: ``(line_id, pos, score, rounds)``."""
    return scored.select(
        "line_id", F.posexplode("scores").alias("pos", "score"), "rounds"
    )


def summarize(scored: DataFrame, k: int = SUMMARY_SIZE) -> DataFrame:
    """Reduce each ``sentence_list`` to its top ``k`` sentences, with ties, in reading order."""
    summary = elements_at("sentence_list", top_k_positions(k))
    return scored.withColumn("sentence_list", summary).drop("scores", "rounds")


def top_sentences(
    scored: DataFrame,
    k: int = SUMMARY_SIZE,
    source: str = "sentence_list",
    name: str = "tokens",
) -> DataFrame:
    """Return one row per summary sentence: ``(line_id, pos, rank, <name>, score)``.

    Sentences are read from the array column ``source``. Tied sentences share a rank.
    """

    def build_records(top_scores: Column) -> Column:
        return F.transform(
            top_k_positions(k),
            lambda pos: F.struct(
                pos.alias("pos"),
                F.array_position(top_scores, _score_at(pos)).cast("int").alias("rank"),
                F.col(source)[pos].alias(name),
                F.col("scores")[pos].alias("score"),
            ),
        )

    return scored.select(
        "line_id", F.inline(bind(F.slice(_scores_descending(), 1, k), build_records))
    )


def _with_kth_score(scored: DataFrame, k: int) -> DataFrame:
    require_at_least(1, k=k)
    distinct_scores = F.col("levels")
    return (
        scored.withColumn("levels", F.array_distinct(_scores_descending()))
        .filter(F.size(distinct_scores) >= k)
        .withColumn("kth_score", F.get(distinct_scores, k - 1))
    )


def kth_distinct_score(scored: DataFrame, k: int = SUMMARY_SIZE) -> DataFrame:
    """Return each article's highest and ``k``-th highest distinct scores.

    Articles with fewer than ``k`` distinct scores are dropped.
    """
    return _with_kth_score(scored, k).select(
        "line_id",
        F.get("levels", 0).alias("max_score"),
        "kth_score",
        F.size("levels").cast("long").alias("n_distinct"),
    )


def sentences_above_kth(
    scored: DataFrame, k: int = SUMMARY_SIZE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return sentences above ``kth_distinct_score``: ``(line_id, pos, *keep, tokens, score)``."""
    sentence = F.posexplode(F.arrays_zip("sentence_list", "scores")).alias(
        "pos", "sentence"
    )
    return (
        _with_kth_score(scored, k)
        .select("line_id", *keep, "kth_score", sentence)
        .filter(rounded("sentence.scores") > F.col("kth_score"))
        .select(
            "line_id",
            "pos",
            *keep,
            F.col("sentence.sentence_list").alias("tokens"),
            F.col("sentence.scores").alias("score"),
        )
    )


def summarize_within_budget(scored: DataFrame, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Select the highest-scoring non-empty sentences until the next would exceed ``budget`` tokens.

    Earlier sentences win ties, and none is truncated or skipped. Adds the summary's ``n_tokens``.
    """
    require_at_least(1, budget=budget)
    candidates = F.transform(
        "sentence_list",
        lambda tokens, pos: F.struct(
            (-_score_at(pos)).alias("order"),
            pos.alias("pos"),
            F.size(tokens).alias("cost"),
        ),
    )
    ranked_candidates = F.slice(
        F.sort_array(F.filter(candidates, lambda candidate: candidate.cost > 0)),
        1,
        budget,
    )

    def select_positions(ranked: Column) -> Column:
        def accumulate(acc: Column, candidate: Column) -> Column:
            total_tokens = acc.spent + candidate.cost
            n_taken = acc.n_taken + (total_tokens <= budget).cast("int")
            return F.struct(total_tokens.alias("spent"), n_taken.alias("n_taken"))

        initial = F.struct(F.lit(0).alias("spent"), F.lit(0).alias("n_taken"))
        return F.sort_array(
            F.slice(ranked, 1, F.aggregate(ranked, initial, accumulate).n_taken)["pos"]
        )

    return (
        scored.withColumn(
            "sentence_list",
            elements_at("sentence_list", bind(ranked_candidates, select_positions)),
        )
        .withColumn("n_tokens", token_count("sentence_list"))
        .drop("scores", "rounds")
    )
