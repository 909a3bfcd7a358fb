"""Where jobs write: the configured shared folder, one fresh sub-folder per run."""

from __future__ import annotations

import pytest

from tessera import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _NoContextSession:
    """A session stand-in with no checkpoint folder configured and no SparkContext."""

    conf = _Conf({})

    @property
    def sparkContext(self):
        raise RuntimeError("no context")


def test_missing_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_dir(_NoContextSession())


def test_each_run_gets_its_own_folder(spark):
    base = workspace.shared_dir(spark)
    first, second = workspace.run_dir(spark, "job"), workspace.run_dir(spark, "job")
    assert first != second and first.startswith(base) and second.startswith(base)


def test_write_and_reload_returns_the_stored_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    stored = workspace.write_and_reload(df, workspace.run_dir(spark, "reload"))
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "a"), (2, None)]
    assert stored.schema == df.schema
