"""Tests for table storage: atomic writes, snapshot isolation, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from civicsky.scratch import (
    ScratchScope,
    get_application_folder,
    materialize,
    new_scratch_folder,
)
from civicsky.sources import keyed
from civicsky.sources.store import ConcurrentWriteError, Table


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "a table"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_reads_are_snapshot_isolated(spark, open_table):
    open_table().replace(spark.range(3))
    snapshot_df = open_table().read()
    open_table().append(spark.range(3, 5))
    assert ids(open_table().read()) == [0, 1, 2, 3, 4]
    open_table().replace(spark.range(7, 8))
    assert (ids(snapshot_df), ids(open_table().read())) == ([0, 1, 2], [7])


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, open_table, change):
    open_table().replace(spark.range(3))
    failing_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        change(open_table(), spark.range(100).withColumn("id", failing_expr))
    assert ids(open_table().read()) == [0, 1, 2]


def test_concurrent_write_is_rejected(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert ids(open_table().read()) == [0]


def test_replace_where_does_not_rewrite_existing_files(spark, open_table):
    original_files = open_table().replace(spark.range(6)).rows.inputFiles()
    open_table().replace_where("id IN (1, 2)", spark.range(2, 3))
    open_table().replace_where("id IN (2, 5)", spark.range(0))
    assert ids(open_table().read()) == [0, 3, 4]
    assert set(original_files) <= set(open_table().read().inputFiles())


def test_versions_and_commit_metadata_are_persisted(spark, open_table):
    for version in range(1, 8):
        open_table().append(spark.range(version, version + 1), {"last": version})
        assert (open_table().version, open_table().notes) == (
            version,
            {"last": version},
        )
    table = open_table()
    assert [ids(table.read(parts)) for parts in table.split_at(5)] == [
        [1, 2, 3, 4, 5],
        [6, 7],
    ]


def test_reading_missing_table_raises(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_compaction_preserves_keyed_table_contents(spark, open_table, monkeypatch):
    table = keyed.KeyedTable(
        open_table(),
        ["id"],
        lambda df, keys: df.groupBy(*keys).agg(F.sum("n").alias("n")),
    )
    for batch_df in (spark.range(100), spark.range(2), spark.range(-1, 1)):
        table.merge(batch_df.withColumn("n", F.lit(1)))
        table.compact_if_due()
    expected = sorted({**dict.fromkeys(range(-1, 100), 1), 0: 3, 1: 2}.items())
    assert (len(table.table.parts), sorted(table.read().collect())) == (3, expected)

    monkeypatch.setattr(keyed, "MAX_PENDING_BATCHES", 1)
    table.compact_if_due()
    assert (len(open_table().parts), sorted(open_table().read().collect())) == (
        1,
        expected,
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_scope_transfers_retained_results_to_parent_and_cleans_up_on_failure(
    spark,
):
    def list_scratch_folders() -> set[Path]:
        return set(Path(get_application_folder(spark)).glob("*"))

    initial_folders = list_scratch_folders()
    with pytest.raises(OSError), ScratchScope():
        with ScratchScope() as inner_scope:
            retained_df = inner_scope.keep(materialize(spark.range(3)))
        assert (ids(retained_df), len(list_scratch_folders() - initial_folders)) == (
            [0, 1, 2],
            1,
        )
        raise OSError("made-up failure")
    assert list_scratch_folders() == initial_folders


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(session, "step")
