"""Term statistics and vocabulary fitting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gistmill.functions.arrays import compact, tally
from gistmill.operators.joins import Lookup, estimated_size_bytes
from gistmill.operators.ranking import number_rows
from gistmill.sources.scratch import materialize_with_aggregates
from gistmill.validation import require_at_least

MIN_DF = 4
MAX_TERMS = 262_144


def term_frequencies(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each term per article: ``(line_id, *keep, term, tf)``."""
    return articles.select(
        "line_id", *keep, F.inline(tally("words")).alias("term", "tf")
    )


def term_statistics(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each term's count and document frequency per corpus: ``(*by, term, total, df)``.

    A null sentinel term is added to every article. Its ``df`` is therefore the number of articles,
    including those with no terms, so a single pass provides all the inputs to ``idf``.
    """
    terms = articles.select(*by, compact("words").alias("terms"))
    entry_arrays = terms.select(
        *by,
        F.size("terms").alias("n_tokens"),
        F.concat("terms", F.array_distinct("terms"), F.array(F.lit(None))).alias(
            "entries"
        ),
    )
    entries = entry_arrays.select(
        *by, "n_tokens", F.posexplode_outer("entries").alias("place", "term")
    )
    is_occurrence = F.col("place") < F.col("n_tokens")
    return entries.groupBy(*by, "term").agg(
        F.count_if(is_occurrence).alias("total"), F.count_if(~is_occurrence).alias("df")
    )


def article_count() -> Column:
    """Aggregate the ``term_statistics`` of one corpus into its article count."""
    return F.coalesce(F.max(F.when(F.col("term").isNull(), F.col("df"))), F.lit(0))


def inverse_document_frequency(n_articles: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF, which is 0 for a term that appears in every article."""
    return F.log((n_articles + 1) / (doc_freq + 1))


def _frequency_order() -> list[Column]:
    return [F.desc("total"), F.asc("term")]


def _top_terms_by_frequency(
    terms: DataFrame, max_terms: int, by: Sequence[str]
) -> DataFrame:
    """Return the ``max_terms`` most frequent terms of each corpus.

    A histogram of the totals gives the frequency cutoff; N tokens have fewer than sqrt(2N) distinct
    totals. Terms above the cutoff are kept without sorting. Terms tied at the cutoff, whose number
    is unbounded, are numbered in parallel and fill the remaining slots.
    """
    terms = terms.withColumn("_corpus", F.struct(F.lit(0), *by))
    histogram = terms.groupBy("_corpus", "total").count()
    frequency_window = Window.partitionBy("_corpus").orderBy(F.desc("total"))
    cutoffs = (
        histogram.withColumn(
            "n_above", F.sum("count").over(frequency_window) - F.col("count")
        )
        .filter(F.col("n_above") < max_terms)
        .groupBy("_corpus")
        .agg(
            F.min("total").alias("_floor"),
            (max_terms - F.max("n_above")).alias("_room"),
        )
    )
    terms = Lookup.compute(cutoffs, "_corpus").attach(terms, spread_by="term")
    ties = number_rows(terms.filter("total = _floor"), ["_corpus", "term"], "_number")
    corpus_offsets = ties.groupBy("_corpus").agg(F.min("_number").alias("_first"))
    ties = Lookup.compute(corpus_offsets, "_corpus").attach(ties, spread_by="term")
    selected_ties = ties.filter("_number - _first < _room")
    top_terms = terms.filter("total > _floor").union(
        selected_ties.select(terms.columns)
    )
    return top_terms.drop("_corpus", "_floor", "_room")


def vocabulary_from_statistics(
    term_stats: DataFrame,
    min_df: int = MIN_DF,
    max_terms: int | None = MAX_TERMS,
    by: Sequence[str] = (),
) -> Lookup:
    """Build a vocabulary from the output of ``term_statistics``; see ``fit_vocabulary``."""
    require_at_least(1, min_df=min_df, max_terms=1 if max_terms is None else max_terms)
    is_term = F.col("term").isNotNull()
    filtered_stats = term_stats.filter(~is_term | (F.col("df") >= min_df))
    materialized, (n_terms, n_bytes, n_articles) = materialize_with_aggregates(
        filtered_stats,
        F.count("term"),
        estimated_size_bytes(filtered_stats),
        article_count(),
    )

    terms = materialized.filter(is_term)
    if by:
        corpus_sizes = materialized.filter(~is_term).select(
            *by, F.col("df").alias("n_articles")
        )
        terms = Lookup.measure(corpus_sizes, *by).attach(terms, spread_by="term")
    else:
        terms = terms.withColumn("n_articles", F.lit(n_articles).cast("long"))
    idf = inverse_document_frequency(F.col("n_articles"), F.col("df"))
    terms = terms.select(*by, "term", "total", "df", idf.alias("idf"))

    if max_terms is not None and n_terms > max_terms:
        return Lookup.compute(
            _top_terms_by_frequency(terms, max_terms, by), *by, "term"
        )
    return Lookup(terms, (*by, "term"), n_terms, n_bytes)


def fit_vocabulary(
    articles: DataFrame,
    min_df: int = MIN_DF,
    max_terms: int | None = MAX_TERMS,
    by: Sequence[str] = (),
) -> Lookup:
    """Fit a vocabulary on the articles' ``words``: ``(*by, term, total, df, idf)``.

    Keeps the terms found in at least ``min_df`` articles, limited to the ``max_terms`` most
    frequent with ties broken by term. Each value of the ``by`` columns, including null, is treated
    as a separate corpus.
    """
    return vocabulary_from_statistics(
        term_statistics(articles, by), min_df, max_terms, by
    )


def corpus_columns(vocabulary: Lookup) -> list[str]:
    """Return the ``by`` columns that the vocabulary was fitted with."""
    return [key for key in vocabulary.keys if key != "term"]


def assign_term_ids(vocabulary: Lookup) -> Lookup:
    """Add ``term_id``, the term's zero-based index in descending frequency order.

    A vocabulary within ``MAX_TERMS`` is small enough to sort in a single task.
    """
    order_by = [*_frequency_order(), *corpus_columns(vocabulary)]
    if vocabulary.n_rows <= MAX_TERMS:
        term_id = F.row_number().over(Window.orderBy(*order_by)) - 1
        return replace(vocabulary, rows=vocabulary.rows.withColumn("term_id", term_id))
    numbered = number_rows(vocabulary.rows, order_by, "_number")
    numbered = numbered.withColumn("term_id", F.col("_number").cast("int")).drop(
        "_number"
    )
    return replace(vocabulary, rows=numbered)


def known_term_frequencies(
    articles: DataFrame, vocabulary: Lookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the sparse document-term matrix: ``term_frequencies`` joined with the vocabulary."""
    corpus_cols = [key for key in corpus_columns(vocabulary) if key not in keep]
    return vocabulary.attach(term_frequencies(articles, [*corpus_cols, *keep]))


def save_vocabulary(vocabulary: Lookup, path: str) -> None:
    """Write a vocabulary with its weights as a Parquet table. Fails if the path exists."""
    vocabulary.rows.write.parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> Lookup:
    """Read a vocabulary written by ``save_vocabulary``."""
    terms = spark.read.parquet(path)
    return Lookup.measure(terms, *terms.columns[: terms.columns.index("term") + 1])


def matrix_size(
    term_stats: DataFrame, min_df: int = MIN_DF, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Compute the size of the document-term matrix from materialized ``term_statistics``.

    Returns one row: ``(n_articles, n_terms, n_cells, n_tokens)``.
    """
    terms = vocabulary_from_statistics(term_stats, min_df, max_terms).rows.drop("idf")
    is_term = F.col("term").isNotNull()
    return terms.unionByName(term_stats.filter(~is_term)).agg(
        article_count().alias("n_articles"),
        F.count("term").alias("n_terms"),
        F.coalesce(F.sum(F.when(is_term, F.col("df"))), F.lit(0)).alias("n_cells"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("n_tokens"),
    )


def vocabulary_coverage(articles: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Return the fraction of in-vocabulary tokens per shard, to help decide when to refit."""
    known_terms = replace(
        vocabulary, rows=vocabulary.rows.select("term", F.lit(True).alias("known"))
    )
    terms = known_terms.attach(
        term_statistics(articles, ["shard"]), "left", spread_by="shard"
    )
    return (
        terms.groupBy("shard")
        .agg(
            article_count().alias("n_articles"),
            F.sum("total").alias("n_tokens"),
            F.sum(F.when(F.col("known"), F.col("total")).otherwise(0)).alias("n_known"),
            (F.count("term") - F.count("known")).alias("n_new_terms"),
        )
        .withColumn("coverage", F.try_divide("n_known", "n_tokens"))
    )
