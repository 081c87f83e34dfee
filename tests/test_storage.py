"""Tests for the shared folder, versioned outputs and upserts."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fieldcast.jobs.vocabulary_store import VocabularyStore
from fieldcast.operators.upsert import MergedTable, latest_by_key
from fieldcast.sources.tables import create_local_dataframe
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.workspace import SHARED_FOLDER_SETTING, materialize, shared_folder


@pytest.fixture
def table(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


def test_write_replaces_table_and_retains_previous_version(spark, table):
    first_version_df = table.write(spark.range(3))
    table.write(spark.range(5))
    assert (
        first_version_df.count(),
        table.read().count(),
        table.read_all().count(),
    ) == (3, 5, 8)


def test_failed_write_is_not_visible_to_readers(spark, table):
    def write_then_fail(folder):
        spark.range(9).write.parquet(folder)
        raise OSError("lost")

    table.write(spark.range(3))
    with pytest.raises(OSError, match="lost"):
        table.publish(write_then_fail)
    assert table.read().count() == 3
    assert table.write(spark.range(4)).count() == table.read().count() == 4


def test_latest_version_is_found_without_listing_all_versions(table, listed_folders):
    for version in range(40):
        assert table.next_version() == version
        latest_path = table.publish(lambda folder: None, version)
    listed_folders.clear()
    assert table.latest() == latest_path
    assert len(listed_folders) < 16
    assert all(folder.rpartition("/")[2].isdigit() for folder in listed_folders)


@pytest.mark.parametrize("version", [0, 2])
def test_publish_rejects_existing_or_non_consecutive_version(table, version):
    table.publish(lambda folder: None)
    with pytest.raises(ValueError, match="not the next one"):
        table.publish(lambda folder: None, version)


def test_small_upserts_do_not_rewrite_base_files(spark, table, tmp_path):
    def make_batch(num_keys, sequence):
        return spark.range(num_keys, numPartitions=1).withColumn(
            "sequence", lit(sequence)
        )

    keep_latest = partial(latest_by_key, key=["id"], sequence="sequence")
    merged_table = MergedTable(table, keep_latest, small_bytes=0)
    merged_table.upsert(make_batch(50_000, 0))
    base_file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for sequence in range(1, 9):
        merged_table.upsert(make_batch(10 - sequence, sequence))

    new_files = set(tmp_path.rglob("*.parquet")) - set(base_file_mtimes)
    assert base_file_mtimes == {
        path: path.stat().st_mtime_ns for path in base_file_mtimes
    }
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < 80
    assert len({Path(name).parent for name in merged_table.read().inputFiles()}) <= 4
    counts = dict(merged_table.read().groupBy("sequence").count().collect())
    assert counts == {0: 49_991, **dict.fromkeys(range(1, 8), 1), 8: 2}


def test_read_before_first_write_raises(table):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        table.read()


def test_intermediate_results_are_checkpointed_to_shared_folder(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(3))
    assert checkpoint_dir.is_relative_to(shared_dir)
    assert set(checkpoint_dir.iterdir()) - paths_before
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_vocabulary_merge_is_idempotent_and_preserves_indices(spark, table):
    def make_batch(first_id, values):
        return create_local_dataframe(
            spark, enumerate(values, first_id), "id int, kind string"
        )

    store = VocabularyStore(table)
    store.fit(make_batch(0, "bba"), ["kind"])
    merge_results = [
        store.merge(df, "id") for df in (make_batch(10, "aaddc"), make_batch(20, "ccc"))
    ]
    assert merge_results == [True, True]
    assert not store.merge(make_batch(10, "aaddc").orderBy("kind"), "id")
    entries_df = store.entries().select(
        "category_index", "category", "frequency", "is_new"
    )
    assert sorted(entries_df.collect()) == [
        (0, "b", 2, False),
        (1, "a", 3, False),
        (2, "d", 2, True),
        (3, "c", 4, True),
    ]
