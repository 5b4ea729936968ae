"""Incrementally train a saved topic model on a stream of articles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gistmill.operators.articles import nonempty_articles
from gistmill.operators.lda import TOPIC_COUNTS, learned_counts, load_model, to_bags
from gistmill.sources.store import Transaction
from gistmill.streaming.sink import build_store_writer


def update_topics(
    articles: DataFrame, model_dir: str, retention: float = 1.0
) -> DataStreamWriter:
    """Commit a new version of the model in ``model_dir`` after each batch of text articles.

    The saved vocabulary and topic ids are unchanged. The model and the stream's progress are
    committed atomically, so every article is used for training exactly once.
    """

    def update_model(batch_df: DataFrame, txn: Transaction) -> None:
        model = load_model(batch_df.sparkSession, model_dir)
        bags = to_bags(batch_df, model.vocabulary)
        txn.replace(TOPIC_COUNTS, learned_counts(model, bags, retention))

    return build_store_writer(
        nonempty_articles(articles).select("line_id", "words"), model_dir, update_model
    )
