import gzip
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gistmill.sources import files, schemas, store
from gistmill.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    scratch_folder,
    get_checkpoint_dir,
)
from gistmill.sources.shards import (
    read_json_shards,
    read_text_shards,
    write_text_shards,
)
from gistmill.sources.store import Store, Table, Transaction, updating
from tests.comparing import assert_rows
from tests.frames import make_df

SUMS = Table(
    "sums",
    "key string, n bigint",
    lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
)


def test_shard_numbers_are_parsed_from_relative_paths(spark, tmp_path):
    input_dir = tmp_path / "shard=9" / "delivery 2024 é"
    (input_dir / "shard=12" / "day=5").mkdir(parents=True)
    (input_dir / "corpus2018.train.3.txt").write_text("a\n\nb")
    (input_dir / "part 04 copy.txt.gz").write_bytes(gzip.compress(b"c"))
    (input_dir / "shard=12" / "day=5" / "part-7.txt").write_text("d")
    (input_dir / "_SUCCESS").touch()
    expected = [(3, "a"), (3, ""), (3, "b"), (4, "c"), (12, "d")]
    assert_rows(read_text_shards(spark, str(input_dir)), expected)
    assert_rows(read_text_shards(spark, f"file://{input_dir}/", [4, 12]), expected[3:])


def test_missing_or_unnumbered_shards_raise(spark, tmp_path):
    (tmp_path / "a.1.txt").write_text("a")
    with pytest.raises(FileNotFoundError, match=r"\[2\]"):
        read_text_shards(spark, str(tmp_path), [1, 2])
    with pytest.raises(FileNotFoundError):
        read_text_shards(spark, str(tmp_path / "absent"))
    (tmp_path / "notes.txt").write_text("a")
    with pytest.raises(ValueError, match="notes.txt"):
        read_text_shards(spark, str(tmp_path))


def test_glob_pattern_selects_matching_shards(spark, tmp_path):
    for name in ("raw.1.txt", "raw.2.txt", "clean.1.txt", "notes.txt"):
        (tmp_path / name).write_text(name)
    actual = read_text_shards(spark, str(tmp_path / "raw.*.txt"))
    assert_rows(actual, [(1, "raw.1.txt"), (2, "raw.2.txt")])


def test_text_shards_round_trip(spark, tmp_path):
    rows = [(-1, ""), (0, " a\tb\x00 "), (7, "é🌿 \x85"), (7, "é🌿 \x85")]
    write_text_shards(
        make_df(spark, "shard int, line string", rows), str(tmp_path / "out")
    )
    assert_rows(read_text_shards(spark, str(tmp_path / "out")), rows)


@pytest.mark.parametrize(
    "schema", [None, schemas.TEXT_ARTICLE_SCHEMA], ids=["inferred", "declared"]
)
def test_generates_unique_line_ids_when_missing(spark, tmp_path, schema):
    for shard in (0, 1):
        (tmp_path / f"a.{shard}.txt").write_text(
            f"{json.dumps({'id': '1', 'content': 'x'})}\n" * 3
        )
    records = read_json_shards(spark, str(tmp_path), schema).collect()
    assert len({record.line_id for record in records}) == 6
    assert {(record.shard, record.content) for record in records} == {
        (0, "x"),
        (1, "x"),
    }


def test_line_ids_are_unique_across_separately_read_shards(spark, tmp_path):
    for shard in (0, 1, 20240301):
        (tmp_path / f"a.{shard}.txt").write_text(json.dumps({"id": "1"}))
    scans = [
        read_json_shards(spark, str(tmp_path), shards=[shard])
        for shard in (0, 1, 20240301)
    ]
    ids = {scan.first().line_id for scan in scans}
    assert len(ids) == 3 and max(ids) < 0


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with files.temporary_folder(spark, str(tmp_path)) as temp_dir:
        files.write_marker(spark, f"{temp_dir}/note", 1)
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_read_fails_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.0.txt").write_text(json.dumps({"id": "1", "content": "text"}))
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_json_shards(
            spark, str(tmp_path), schemas.SENTENCE_ARTICLE_SCHEMA
        ).collect()


def test_counts_numbered_files(spark, tmp_path):
    for n in range(18):
        assert files.count_numbered_files(spark, str(tmp_path)) == n
        (tmp_path / str(n + 1)).touch()


def test_failed_transaction_leaves_store_unchanged(spark, tmp_path):
    df = make_df(spark, SUMS.schema, [("a", 1)])
    with updating(spark, str(tmp_path)) as txn:
        txn.add(SUMS, df)
        txn.notes["step"] = 1
    with pytest.raises(InterruptedError), updating(spark, str(tmp_path)) as txn:
        txn.add(SUMS, df)
        txn.notes["step"] = 2
        raise InterruptedError
    reopened_store = Store(spark, str(tmp_path))
    assert reopened_store.notes == {"step": 1}
    assert_rows(reopened_store.read(SUMS), [("a", 1)])


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLD_AT", 2)
    part_counts = []
    for step in range(1, 6):
        with updating(spark, str(tmp_path)) as txn:
            txn.add(SUMS, make_df(spark, SUMS.schema, [("all", step), (str(step), 1)]))
        part_counts.append(len(txn.live_parts(SUMS)))
    assert part_counts == [1, 1, 2, 1, 2]
    assert_rows(
        Store(spark, str(tmp_path)).read(SUMS), [("all", 15), *zip("12345", [1] * 5)]
    )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_txn = Transaction(spark, str(tmp_path))
    second_txn = Transaction(spark, str(tmp_path))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "work").startswith(checkpoint_dir)
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("n", [0, 5])
def test_materialize_computes_aggregates_without_query_listeners(spark, n):
    session = spark.newSession()
    materialize_with_aggregates(session.range(1), F.count("*"))
    session._jsparkSession.listenerManager().clear()
    materialized_df, totals = materialize_with_aggregates(
        session.range(n).distinct(), F.count("*")
    )
    assert totals == [n] and materialized_df.count() == n


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
