"""Test warehouse commits, snapshots and partitions, and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.runtime import materialize, scratch_path
from starloom.sources.warehouse import ConcurrentWriteError


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_commit_publishes_changes_atomically(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append("a", spark.range(2))
        tx.append("b", spark.range(3))
        assert ids(tx.read("a")) == [0, 1]
        with pytest.raises(LookupError):
            warehouse.read("a")
    assert warehouse.snapshot().tables == ["a", "b"]


def test_rejects_second_concurrent_commit(spark, warehouse):
    first_tx = warehouse.transaction()
    second_tx = warehouse.transaction()
    first_tx.append("a", spark.range(1))
    second_tx.append("a", spark.range(5))
    first_tx.commit()
    with pytest.raises(ConcurrentWriteError):
        second_tx.commit()
    assert ids(warehouse.read("a")) == [0]


def test_labelled_snapshot_is_unaffected_by_later_commits(spark, warehouse):
    with warehouse.transaction("start") as tx:
        tx.append("a", spark.range(2))
    with warehouse.transaction() as tx:
        tx.replace("a", tx.read("a").selectExpr("id + 10 AS id"))

    assert ids(warehouse.read("a")) == [10, 11]
    assert ids(warehouse.snapshot("start").read("a")) == [0, 1]
    with pytest.raises(ConcurrentWriteError):
        warehouse.transaction("start")


def test_replaced_and_abandoned_folders_are_listed_as_unused(spark, warehouse):
    abandoned_tx = warehouse.transaction()
    abandoned_tx.append("a", spark.range(1))
    with warehouse.transaction("start") as first_tx:
        first_tx.append("a", spark.range(2), part=F.col("id"))
    with warehouse.transaction() as second_tx:
        second_tx.replace("a", spark.range(3))
    warehouse.transaction().append("a", spark.range(4))

    assert warehouse.unused_folders(keep=["start"]) == abandoned_tx.locations("a")
    assert len(warehouse.unused_folders()) == 2


def test_snapshot_defaults_to_latest_version(warehouse):
    for version in range(1, 19):
        with warehouse.transaction() as tx:
            tx.set_counter("runs", version)
        assert (
            warehouse.snapshot().counter("runs")
            == warehouse.snapshot().version
            == version
        )


def test_append_conforms_rows_to_declared_schema(spark, warehouse):
    warehouse.create({"a": "id bigint, flag string, note string"})
    with warehouse.transaction() as tx:
        tx.append("a", spark.sql("SELECT 'x' AS spare, 1 AS flag, 7 AS id"))
    assert warehouse.read("a").collect() == [(7, "1", None)]


def test_compaction_preserves_rows_and_partitions(spark, warehouse):
    with warehouse.transaction() as tx:
        for start in (0, 4, 8):
            tx.append("a", spark.range(start, start + 4), part=F.expr("id % 2"))
        original_locations = tx.locations("a")
        tx.compact("a", small_bytes=1)
        assert tx.locations("a") == original_locations
        tx.compact("a")

    assert (len(original_locations), len(tx.locations("a"))) == (6, 2)
    assert ids(warehouse.snapshot().read("a", ["1"])) == [1, 3, 5, 7, 9, 11]
    assert ids(warehouse.read("a")) == list(range(12))


def test_scratch_data_uses_session_checkpoint_dir(spark):
    path = scratch_path(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(path.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in f
        for f in materialize(spark.range(9)).inputFiles()
    )
