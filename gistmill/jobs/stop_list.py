"""Stop list job: extend a base list with words that have a high document frequency."""

from pyspark.sql import DataFrame

from gistmill.operators.stopwords import MIN_SHARE, StopList, extended_list
from gistmill.sources import files
from gistmill.sources.scratch import materialize
from gistmill.sources.shards import escape_leading_bom
from gistmill.validation import require_above


def extend_stop_list(
    articles: DataFrame,
    base_list_path: str | None,
    output_path: str,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Extend the base stop list with words found in at least ``min_share`` of the articles.

    Writes sorted text to ``output_path``, which any job accepts as its stop list. If
    ``base_list_path`` is None, Spark's English list is extended. Returns the words read back from
    the output as ``(word, source, df)``.
    """
    spark = articles.sparkSession
    require_above(0, min_share=min_share)
    files.require_absent(spark, output_path)
    words = materialize(
        extended_list(articles, StopList.read(spark, base_list_path), min_share)
    )
    words.orderBy("word").select(escape_leading_bom("word")).write.text(output_path)
    return StopList.read(spark, output_path).table.join(words, "word", "left")
