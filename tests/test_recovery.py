"""Results are unaffected by task failures and the loss of executor-local data."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.jobs import incremental
from gistmill.operators.articles import index_articles, nonempty_articles
from gistmill.operators.vocabulary import fit_vocabulary
from gistmill.plans import corpus_sql, keywords_sql
from gistmill.sources.scratch import materialize_with_aggregates
from gistmill.sources.store import Store, Table, updating
from gistmill.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    return df.mapInArrow(inject_failure, df.schema)


def test_task_retry_does_not_double_count_rows(spark):
    materialized_df, totals = materialize_with_aggregates(
        fail_first_attempt(spark.range(0, 1000, 1, 4)), F.count("*")
    )
    assert totals == [1000] and materialized_df.count() == 1000


def test_task_retry_does_not_write_duplicates(spark, tmp_path):
    table = Table("numbers", "id bigint")
    with updating(spark, str(tmp_path)) as txn:
        txn.add(table, fail_first_attempt(spark.range(0, 100, 1, 4)))
    assert_rows(Store(spark, str(tmp_path)).read(table), [(i,) for i in range(100)])


def test_article_index_is_contiguous_after_task_failures(spark, odd_dir):
    articles = fail_first_attempt(
        nonempty_articles(read_table(spark, odd_dir, "keyword_articles"))
    )
    assert_matches_sql(index_articles(articles), corpus_sql.DOCUMENT_INDEX, odd_dir)


def test_term_count_update_recovers_from_task_failures(spark, odd_dir, tmp_path):
    batch_df = fail_first_attempt(read_table(spark, odd_dir, "keyword_articles"))
    incremental.update_term_counts(batch_df, str(tmp_path))
    vocabulary = incremental.read_current_vocabulary(spark, str(tmp_path))
    assert_matches_sql(vocabulary.rows, keywords_sql.UPDATE_VOCABULARY, odd_dir)


def test_fitted_vocabulary_is_reliably_checkpointed(spark, odd_dir):
    vocabulary = fit_vocabulary(
        nonempty_articles(read_table(spark, odd_dir, "keyword_articles"))
    )
    lineage = vocabulary.rows.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage
