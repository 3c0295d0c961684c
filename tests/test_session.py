"""Choosing the scratch folder and measured broadcasts."""

import pytest

from tidemark.session import broadcast_if_small, scratch_root


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master, self._dir, self.set_to = master, checkpoint_dir, None

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self.set_to = self._dir = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in exposing only what the scratch folder choice reads."""

    def __init__(self, master, checkpoint_dir=None, conf=None):
        self.sparkContext = _Context(master, checkpoint_dir)
        self.conf = _Conf(conf or {})


def test_cluster_session_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError):
        scratch_root(_Session("spark://cluster:7077"))


def test_configured_checkpoint_dir_is_used_and_never_replaced():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert scratch_root(s) == "hdfs://shared/ckpt"
    assert scratch_root(_Session("yarn", checkpoint_dir="s3a://bucket/ckpt/")) == "s3a://bucket/ckpt"


def test_local_session_without_one_gets_a_local_folder():
    s = _Session("local[2]")
    assert scratch_root(s) == s.sparkContext.set_to


def test_broadcast_only_below_the_row_limit(spark):
    small = spark.range(10)
    assert broadcast_if_small(small, max_rows=10).count() == 10
    hinted = broadcast_if_small(small, max_rows=10)._jdf.queryExecution().analyzed().toString()
    plain = broadcast_if_small(small, max_rows=9)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in hinted and "ResolvedHint" not in plain
