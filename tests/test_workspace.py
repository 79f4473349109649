"""Tests for work directory and checkpoint locations, and for checkpoint cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from ordersieve.workspace import (
    checkpoint,
    disposable_checkpoints,
    new_work_dir,
    get_shared_dir,
)


def test_work_dirs_and_checkpoints_use_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    first_dir, second_dir = (Path(new_work_dir(spark, "job")) for _ in range(2))
    assert (
        first_dir != second_dir and first_dir.parent == second_dir.parent == shared_dir
    )

    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
        and checkpointed_df.count() == 3
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    assert Path(get_shared_dir(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


def test_disposable_checkpoints_removes_only_its_own_checkpoints_on_error(spark):
    existing_df = checkpoint(spark.range(3))
    with pytest.raises(RuntimeError, match="stopped"), disposable_checkpoints(spark):
        checkpoint(spark.range(4))
        scoped_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        assert list(scoped_dir.glob("rdd-*"))
        raise RuntimeError("stopped")
    assert not scoped_dir.exists()
    assert (existing_df.count(), checkpoint(spark.range(5)).count()) == (3, 5)
