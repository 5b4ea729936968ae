"""Filtering, reshaping, deduplicating and indexing articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.arrays import compact_sentences
from gistmill.functions.text import first_line, split_sentences, tokenize
from gistmill.operators.ranking import top_k_per_group, number_rows
from gistmill.session import get_shuffle_partitions
from gistmill.validation import require_at_least

TITLE_LENGTH = 80


def has_content() -> Column:
    """Check that a text article's ``content`` is not null or empty. Whitespace counts as content."""
    return F.col("content").isNotNull() & (F.col("content") != "")


def nonempty_articles(articles: DataFrame) -> DataFrame:
    """Return the text articles with non-empty ``content``."""
    return articles.filter(has_content())


def filter_with_id(articles: DataFrame) -> DataFrame:
    """Return the articles with a non-null ``id``. The empty string is a valid id."""
    return articles.filter(F.col("id").isNotNull())


def filter_missing_id(articles: DataFrame) -> DataFrame:
    """Return the articles with a null ``id``."""
    return articles.filter(F.col("id").isNull())


def with_sentence_list(articles: DataFrame) -> DataFrame:
    """Convert the ``content`` of sentence articles into a ``sentence_list`` without nulls."""
    return articles.withColumn("sentence_list", compact_sentences("content")).drop(
        "content"
    )


def explode_sentences(articles: DataFrame) -> DataFrame:
    """Return one ``(line_id, pos, tokens)`` row per sentence, with a zero-based ``pos``."""
    return articles.select(
        "line_id", F.posexplode("sentence_list").alias("pos", "tokens")
    )


def repartition_by_article(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition by ``line_id`` so later per-article aggregations and windows need no shuffle.

    Articles are smallest before they are exploded, which makes this the cheapest place to shuffle.
    The partition count is fixed because adaptive execution can't predict how much the data grows.
    """
    return df.repartition(
        n_partitions or get_shuffle_partitions(df.sparkSession), "line_id"
    )


def attach_titles(results: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``id`` and ``title`` to per-article results, dropping articles with a null id.

    The join key is ``line_id``: joining on a duplicate ``id`` would pair every version's result
    with every version's title.
    """
    titles = filter_with_id(articles).select("line_id", "id", "title")
    return results.join(titles.hint("merge"), "line_id")


def article_key() -> Column:
    """Build a key shared by all versions of an article, using ``line_id`` when ``id`` is null."""
    return F.coalesce(
        F.concat(F.lit("id "), F.col("id")), F.col("line_id").cast("string")
    )


def version_order() -> Column:
    """Build the sort key for versions of an ``id``: ``fetched_at`` (nulls first), ``line_id``."""
    return F.struct("fetched_at", "line_id")


def latest_versions(articles: DataFrame) -> DataFrame:
    """Return the latest row for each ``id``. Rows with a null id are dropped."""
    newest_first = [F.desc_nulls_last("fetched_at"), F.desc("line_id")]
    return top_k_per_group(filter_with_id(articles), ["id"], newest_first, 1).drop(
        "rank"
    )


def index_articles(articles: DataFrame) -> DataFrame:
    """Assign a zero-based index in ingestion order, returning ``(doc_index, line_id, id)``."""
    keys = articles.select("shard", "line_id", "id")
    return number_rows(keys, ["shard", "line_id"], "doc_index").drop("shard")


def articles_from_documents(documents: DataFrame, n_shards: int = 9) -> DataFrame:
    """Tokenize ``(doc_id, text)`` documents into articles with both text and sentence columns."""
    require_at_least(1, n_shards=n_shards)
    return documents.withColumns(
        {
            "line_id": F.col("doc_id"),
            "shard": F.pmod("doc_id", F.lit(n_shards)).cast("int"),
            "id": F.col("doc_id").cast("string"),
            "title": first_line("text", TITLE_LENGTH),
            "content": F.col("text"),
            "words": tokenize("text"),
            "sentence_list": F.transform(split_sentences("text"), tokenize),
        }
    ).drop("doc_id", "text")
