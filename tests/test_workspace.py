"""Tests for scratch file locations and safe cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from flightmart.concurrency import run_concurrently
from flightmart.storage import Folder, ManagedFolder
from flightmart.workspace import scratch_copy, get_shared_root


def test_scratch_copy_uses_checkpoint_dir_and_cleans_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_copy(spark.range(3)) as scratch_df:
        files = [Path(path.removeprefix("file://")) for path in scratch_df.inputFiles()]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in files
        )
        raise ZeroDivisionError
    assert files and not any(path.exists() for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(Mock(sparkContext=spark_context, conf={}))


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "first")


def test_remove_is_restricted_to_managed_folder(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    folder = ManagedFolder(spark, str(tmp_path), "own-")
    folder.publish_text("note", "text")
    with pytest.raises(ValueError):
        folder.remove("../other")
    folder.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
