"""Checkpoint folder: read from the session, supplied through the
SparkContext only when the session names none."""

from __future__ import annotations

import pytest

from marketlake import session as S


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == S.CHECKPOINT_CONF and self.value else default

    def set(self, key, value):
        raise RuntimeError("core settings cannot change on a running session")


class _Context:
    def __init__(self, master="local[2]"):
        self.dir, self.master = None, master

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path + "/run"


class _Session:
    def __init__(self, value):
        self.conf = _Conf(value)
        self.sparkContext = _Context()


def test_configured_folder_is_used():
    s = _Session("hdfs://cluster/checkpoints")
    assert S.checkpoint_root(s) == "hdfs://cluster/checkpoints"
    assert S.scratch_path(s, "job").startswith("hdfs://cluster/checkpoints/marketlake/job/")


def test_unset_folder_falls_back_without_changing_settings():
    s = _Session(None)
    root = S.checkpoint_root(s)
    assert root.startswith("file:") and root == s.sparkContext.getCheckpointDir()
    assert S.checkpoint_root(s) == root


def test_cluster_needs_a_shared_folder():
    s = _Session(None)
    s.sparkContext = _Context("spark://head:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        S.checkpoint_root(s)
