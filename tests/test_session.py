"""Work folders: only those made here are ever removed."""

import os

import pytest

from moundkit.session import new_work_dir, passing_work_dirs, remove_work_dir


def test_only_own_work_folders_are_removed(spark, scratch):
    kept = new_work_dir(spark, "kept")
    with passing_work_dirs(spark):
        passing = new_work_dir(spark, "passing")
        for path in (kept, passing):
            spark.range(3).write.parquet(path)
    local = [path.removeprefix("file:") for path in (kept, passing)]
    assert [os.path.exists(path) for path in local] == [True, False]
    with pytest.raises(ValueError):
        remove_work_dir(spark, scratch)
    remove_work_dir(spark, kept)
    assert not os.path.exists(local[0]) and os.path.exists(scratch)
