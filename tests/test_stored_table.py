from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import sum_plan_metric
from wardcast.operators import joins
from wardcast.sources import folders, stored_table
from wardcast.sources.scratch import ScratchDir
from wardcast.sources.stored_table import StoredTable


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key int, value string"
    ).coalesce(1)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a {table} [1]")


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_does_not_affect_existing_readers(spark, path, rows):
    table = StoredTable(spark, path)
    previous_df = table.replace(rows((1, "a")))
    assert content(table.replace(rows((2, "007")), partition_by=["value"])) == [
        (2, "007")
    ]
    assert content(previous_df) == [(1, "a")]
    assert len(table.superseded_folders()) == 1


def test_failed_write_is_not_committed_and_can_be_retried(spark, path, rows):
    table = StoredTable(spark, path, keys=["key"])
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            rows((1, "b")).selectExpr(
                "key", "string(raise_error('disk full')) AS value"
            ),
            tag="monday",
        )
    assert content(table.read()) == [(1, "a")]
    table.merge(rows((1, "b")), tag="monday")
    assert content(table.read()) == [(1, "b")]


@pytest.mark.parametrize("repeated_keys", [False, True])
def test_merge_upserts_and_deletes_all_rows_per_key(spark, path, rows, repeated_keys):
    table = StoredTable(spark, path, ["key"], repeated_keys)
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.merge(
        rows((1, "f"), (4, "g"), (4, "g")), removed=rows((1, ""), (2, "")), tag="first"
    )
    table.merge(rows((2, "h")), removed=rows((4, "")), tag="2025-01-02")
    assert content(table.read("2025-01-02")) == [
        (1, "f"),
        (3, "d"),
        (4, "g"),
        (4, "g"),
        (None, "e"),
    ]
    assert content(table.read()) == [(1, "f"), (2, "h"), (3, "d"), (None, "e")]
    assert content(table.written("2025-01-02")) == [(2, "h")]


def test_append_is_idempotent_per_tag(spark, path, rows):
    table = StoredTable(spark, path)
    for tag in ("monday", "tuesday", "monday"):
        table.append(rows((1, tag)), tag)
    assert content(table.read()) == [(1, "monday"), (1, "tuesday")]
    assert content(table.read(before="monday")) == []


def test_pending_merges_are_compacted_into_snapshot_at_limit(
    spark, path, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_MERGES", 2)
    table = StoredTable(spark, path, keys=["key"])
    for batch_id in range(3):
        table.merge(rows((batch_id % 2, str(batch_id))), tag=f"batch{batch_id}")
    assert len(table.superseded_folders()) == 2
    assert content(table.read()) == [(0, "2"), (1, "1")]
    assert content(table.read(before="batch2")) == [(0, "0"), (1, "1")]
    assert table.has("batch0")


def test_ensure_builds_once_and_preserves_unrelated_files(spark, path, rows):
    Path(path).mkdir()
    Path(path, "notes.txt").write_text("mine")
    table = StoredTable(spark, path)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.ensure(rows, partition_by=["key"]).columns == ["key", "value"]
    assert table.ensure(pytest.fail).isEmpty()
    assert Path(path, "notes.txt").read_text() == "mine"


def test_each_run_gets_unique_output_dir_under_shared_dir(spark):
    first_dir = folders.resolve_output_dir(spark, "job")
    second_dir = folders.resolve_output_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(
        folders.get_shared_dir(spark)
    )


def test_cluster_requires_configured_shared_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        folders.get_shared_dir(SimpleNamespace(conf=conf, sparkContext=sc))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_scratch_tables_use_shared_dir_and_are_deleted_on_exit(spark):
    pattern = f"{folders.get_shared_dir(spark)}/*/passing-*"
    with ScratchDir(spark, "passing") as scratch:
        assert scratch.store(spark.range(5).repartition(2)).count() == 5
        assert folders.glob_paths(spark, pattern)
    assert not folders.glob_paths(spark, pattern)


def test_small_merges_are_compacted_without_rewriting_large_snapshot(
    spark, path, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_MERGES", 2)
    table = StoredTable(spark, path, keys=["key"])
    snapshot_files = table.replace(
        spark.range(50_000).selectExpr("int(id) AS key", "'old' AS value")
    ).inputFiles()
    for batch_id in range(4):
        table.merge(
            rows((batch_id % 2, str(batch_id))),
            removed=rows((2 + batch_id, "")),
            tag=f"batch{batch_id}",
        )
    reader = StoredTable(spark, path, keys=["key"])
    keys_df = rows(*[(key, "") for key in (*range(7), 30_000)])
    assert set(snapshot_files) < set(reader.read().inputFiles()) and reader.tags() == [
        f"batch{batch_id}" for batch_id in range(4)
    ]
    assert content(reader.look_up(keys_df)) == [
        (0, "2"),
        (1, "3"),
        (30_000, "old"),
        (6, "old"),
    ]
    assert content(reader.look_up(keys_df, "batch3")) == [
        (0, "2"),
        (1, "1"),
        (30_000, "old"),
        (5, "old"),
        (6, "old"),
    ]
    assert (
        sum_plan_metric(reader.look_up(keys_df), "Scan parquet", "numOutputRows")
        < 3 * stored_table.ROWS_PER_PAGE
    )


@pytest.mark.parametrize("max_keys", [5, 1000])
def test_lookup_finds_all_sparse_keys_regardless_of_key_limit(
    spark, path, monkeypatch, max_keys
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_KEYS", max_keys)
    table = StoredTable(spark, path, keys=["id"])
    table.replace(spark.range(-100, 100_000))
    assert (
        table.look_up(
            spark.range(400).selectExpr("nullif(id * id - 50, -1) AS id")
        ).count()
        == 316
    )
    assert table.look_up(spark.range(0)).isEmpty()
