"""Scratch space: under the checkpoint folder, and only its own folders are ever removed."""

from __future__ import annotations

import os

import pytest

from parley.plans.scratch import checkpoint_root, new_scratch_path, remove_own_path


def test_scratch_lives_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    path = new_scratch_path(spark, "probe")
    assert path.startswith(root) and path != new_scratch_path(spark, "probe")


def test_only_own_folders_are_removed(spark, tmp_path):
    keep = tmp_path / "user-data"
    keep.mkdir()
    with pytest.raises(ValueError):
        remove_own_path(spark, str(keep))
    assert keep.exists()
    own = new_scratch_path(spark, "probe")
    spark.range(3).write.parquet(own)
    remove_own_path(spark, own)
    assert not os.path.exists(own.replace("file:", ""))
