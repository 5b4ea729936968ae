"""Quality metrics for keywords and summaries, mostly using titles as the reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind, elements_at, tally, token_count
from gistmill.functions.text import tokenize
from gistmill.operators.summaries import SUMMARY_SIZE, top_k_positions, sentence_rank
from gistmill.validation import require_at_least


def keyword_title_hits(keywords: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the ``(method, line_id, keyword)`` rows that match the title, per shard and method.

    A keyword is a hit if it has tokens and the title contains all of them. Articles without title
    tokens are excluded.
    """
    titles = articles.select(
        "line_id", "shard", tokenize("title").alias("title_tokens")
    )
    eligible = keywords.join(
        titles.filter(F.size("title_tokens") > 0).hint("merge"), "line_id"
    )
    tokens = tokenize("keyword")
    is_hit = (F.size(tokens) > 0) & (
        F.size(F.array_except(tokens, "title_tokens")) == 0
    )
    return (
        eligible.groupBy("shard", "method", "line_id")
        .agg(F.count("*").alias("keywords"), F.count_if(is_hit).alias("hits"))
        .groupBy("shard", "method")
        .agg(
            F.count("*").alias("n_articles"),
            F.sum("keywords").alias("n_keywords"),
            F.sum("hits").alias("n_hits"),
            F.count_if(F.col("hits") > 0).alias("n_hit_articles"),
        )
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_keywords"))
    )


def summary_title_recall(scored: DataFrame, k: int = SUMMARY_SIZE) -> DataFrame:
    """Compute title token recall per shard for the summary and two baselines.

    ``lead`` takes as many leading sentences as the summary has, and ``full`` takes all sentences.
    """
    eligible = scored.withColumns(
        {"wanted": F.array_distinct(tokenize("title")), "kept": top_k_positions(k)}
    ).filter((F.size("wanted") > 0) & (F.size("scores") > 0))
    selections = F.create_map(
        *(F.lit("summary"), elements_at("sentence_list", F.col("kept"))),
        *(F.lit("lead"), F.slice("sentence_list", 1, F.size("kept"))),
        *(F.lit("full"), F.col("sentence_list")),
    )
    tokens = F.transform(F.flatten("selection"), F.lower)
    recall = F.size(F.array_intersect(tokens, "wanted")) / F.size("wanted")
    return (
        eligible.select(
            "shard", "wanted", F.explode(selections).alias("method", "selection")
        )
        .groupBy("shard", "method")
        .agg(
            F.count("*").alias("n_articles"),
            F.avg(recall).alias("mean_recall"),
            F.avg(token_count("selection")).alias("mean_tokens"),
        )
    )


def title_sentence_match(scored: DataFrame, k: int = SUMMARY_SIZE) -> DataFrame:
    """Find the sentence with the highest title token overlap and flag whether it is in the summary.

    Ties go to the earliest sentence. Returns ``(line_id, pos, overlap, rank, in_summary)``.
    """
    require_at_least(1, k=k)

    def count_overlap(title_counts: Column, tokens: Column) -> Column:
        def add_clipped_count(total: Column, entry: Column) -> Column:
            n_occurrences = F.size(tokens) - F.size(
                F.array_remove(tokens, entry["item"])
            )
            return total + F.least(entry["n"], n_occurrences)

        return F.aggregate(title_counts, F.lit(0).cast("long"), add_clipped_count)

    def find_best_match(title_counts: Column) -> Column:
        lowercased = F.transform(
            "sentence_list", lambda tokens: F.transform(tokens, F.lower)
        )
        return bind(
            F.transform(lowercased, lambda tokens: count_overlap(title_counts, tokens)),
            lambda overlaps: F.struct(
                (F.array_position(overlaps, F.array_max(overlaps)) - 1)
                .cast("int")
                .alias("pos"),
                F.array_max(overlaps).alias("overlap"),
            ),
        )

    best_match = F.inline(F.array(bind(tally(tokenize("title")), find_best_match)))
    return (
        scored.select("line_id", "scores", best_match)
        .filter(F.col("overlap") > 0)
        .select("line_id", "pos", "overlap", sentence_rank(F.col("pos")).alias("rank"))
        .withColumn("in_summary", F.col("rank") <= k)
    )


def summary_run_report(scored: DataFrame, k: int = SUMMARY_SIZE) -> DataFrame:
    """Report per shard the compression ratio, summaries lengthened by ties, and max iterations."""
    summaries = scored.withColumn(
        "summary", elements_at("sentence_list", top_k_positions(k))
    )
    summary_tokens = F.sum(token_count("summary"))
    all_tokens = F.sum(token_count("sentence_list"))
    return summaries.groupBy("shard").agg(
        F.count("*").alias("n_articles"),
        F.sum(F.size("sentence_list")).alias("n_sentences"),
        F.sum(F.size("summary")).alias("n_kept"),
        F.count_if(F.size("summary") > k).alias("n_over_size"),
        F.max("rounds").alias("max_rounds"),
        F.try_divide(summary_tokens, all_tokens).alias("token_share"),
    )
