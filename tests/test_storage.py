"""Tests for storing intermediate results and cleaning up shuffle files."""

import os
import time
from types import SimpleNamespace

import pytest

from citydesk import storage


def make_stub_session(master, shared_dir):
    """Build a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={storage.SHARED_FOLDER_SETTING: shared_dir}
    )


def test_cluster_uses_configured_shared_dir():
    spark = make_stub_session("yarn", "hdfs:///shared")
    assert storage.new_scratch_folder(spark).startswith("hdfs:///shared/")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session("yarn", None))


def test_local_mode_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_stub_session("local[2]", None)
    assert storage.get_shared_folder(spark) == storage.get_shared_folder(spark)
    assert len(list(tmp_path.iterdir())) == 1


def test_create_json_does_not_overwrite_existing_file(spark, output):
    folder = storage.Folder(spark, output)
    folder.create_json("state.json", {"name": "é"})
    with pytest.raises(FileExistsError):
        folder.create_json("state.json", {})
    assert folder.read_json("state.json") == {"name": "é"}


def test_scratch_table_releases_shuffle_files_and_stays_readable(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [local_dir.getPath() for local_dir in disk_block_manager.localDirs()]

    def list_shuffle_files():
        names = (
            name
            for local_dir in local_dirs
            for _, _, names in os.walk(local_dir)
            for name in names
        )
        return {name for name in names if name.startswith("shuffle_")}

    files_before = list_shuffle_files()
    with storage.releasing_shuffles(spark):
        stored_df = storage.scratch_table(spark.range(1_000).repartition("id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert stored_df.count() == 1_000


def test_shuffle_cleanup_setting_is_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), storage.releasing_shuffles(spark):
        raise ZeroDivisionError
    assert spark.conf.get(storage.SHUFFLE_CLEANUP_SETTING) == "false"
