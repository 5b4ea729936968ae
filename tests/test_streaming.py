"""Streaming queries neither lose nor duplicate data when they fail around a commit."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from gistmill.operators.stopwords import StopList
from gistmill.sources import schemas
from gistmill.sources.store import Store, Transaction
from gistmill.streaming import articles, counts
from gistmill.streaming.daily_terms import read_daily_terms, track_daily_terms
from gistmill.streaming.replay import run_available_now
from tests.comparing import assert_rows
from tests.frames import make_df


class InputFolder:
    """A Parquet streaming source directory that tests can append rows to."""

    def __init__(self, spark, folder, schema: str):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, *rows: tuple) -> None:
        make_df(self.spark, self.schema, rows).write.mode("append").parquet(self.folder)


@pytest.fixture(params=["before the commit", "after the commit"])
def crash(request, monkeypatch):
    """Return a function that runs a stream and fails it just before or after the store commit."""
    original_commit = Transaction.commit

    def failing_commit(txn):
        if request.param == "after the commit":
            original_commit(txn)
        raise InterruptedError

    def run_until_failure(writer) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Transaction, "commit", failing_commit)
            run_available_now(writer)

    return run_until_failure


def test_running_counts_recover_after_crash(spark, tmp_path, crash):
    source = InputFolder(spark, tmp_path / "in", "line string")
    output_dir = str(tmp_path / "out")
    source.deliver(("a b a",))
    crash(counts.track_words(source.stream, output_dir))
    source.deliver(("a c",))
    run_available_now(counts.track_words(source.stream, output_dir))
    assert_rows(
        counts.read_word_counts(spark, output_dir), [("a", 3), ("b", 1), ("c", 1)]
    )
    assert not (tmp_path / "out" / "_checkpoint" / "state").exists()


def test_rows_are_appended_exactly_once_after_crash(spark, tmp_path, crash):
    source = InputFolder(spark, tmp_path / "in", schemas.TEXT_ARTICLE_SCHEMA)
    output_dir = str(tmp_path / "out")
    stop_list = StopList.from_words(spark, ["the"])
    source.deliver((1, None, "a", None, "The red fox"))
    crash(articles.tag_with_phrases(source.stream, stop_list, output_dir))
    source.deliver((2, None, None, None, "hen"))
    run_available_now(articles.tag_with_phrases(source.stream, stop_list, output_dir))
    expected = [(1, "a", 1, "red fox", 4.0), (2, None, 1, "hen", 1.0)]
    assert_rows(Store(spark, output_dir).read(articles.PHRASES), expected)


def test_late_rows_update_earlier_daily_counts(spark, tmp_path):
    source = InputFolder(spark, tmp_path / "in", schemas.TEXT_ARTICLE_SCHEMA)
    output_dir = str(tmp_path / "out")
    writer = track_daily_terms(
        source.stream, StopList.from_words(spark, ["the"]), output_dir
    )
    old_ts = datetime(2020, 1, 1, 23, tzinfo=UTC)
    new_ts = datetime(2024, 1, 1, tzinfo=UTC)

    source.deliver((1, old_ts, "a", None, "x", ["Fox", "hen", "The"]))
    source.deliver((2, new_ts, "a", None, "x", ["fox"]))
    run_available_now(writer)
    latest_day_row = (date(2024, 1, 1), 1, "fox", 1)
    assert_rows(
        read_daily_terms(spark, output_dir, k=1),
        [(date(2020, 1, 1), 1, "fox", 1), latest_day_row],
    )

    source.deliver(
        (3, old_ts, "a", None, "x", ["fox"]),
        (4, old_ts, "b", None, "x", ["HEN", "the"]),
    )
    run_available_now(writer)
    assert_rows(
        read_daily_terms(spark, output_dir, k=1),
        [(date(2020, 1, 1), 1, "hen", 2), latest_day_row],
    )


def test_late_row_lookup_prunes_unrelated_partitions(spark, tmp_path):
    source = InputFolder(spark, tmp_path / "in", schemas.TEXT_ARTICLE_SCHEMA)
    output_dir = tmp_path / "out"
    writer = track_daily_terms(
        source.stream, StopList.from_words(spark, []), str(output_dir)
    )
    days = [datetime(2024, 1, n, tzinfo=UTC) for n in (1, 2, 3)]
    source.deliver(*((n, day, "a", None, "x", ["fox"]) for n, day in enumerate(days)))
    run_available_now(writer)

    # Corrupt the partitions that should be pruned, so that reading any of them fails the test.
    for partition in (
        "mentions/day=2024-01-02",
        "mentions/day=2024-01-03",
        "index/day=2024-01-02",
    ):
        (file,) = (output_dir / partition).rglob("*.parquet")
        file.write_text("unreadable")
    source.deliver(
        (5, days[0], "a", None, "x", ["fox"]), (6, days[2], "b", None, "x", ["fox"])
    )
    run_available_now(writer)
    expected = [(day.date(), 1, "fox", n) for day, n in zip(days, (1, 1, 2))]
    assert_rows(read_daily_terms(spark, str(output_dir)), expected)
